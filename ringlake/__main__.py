"""CLI entry point for `python -m ringlake` and `spark-submit`."""

from ringlake.cli import main

if __name__ == "__main__":
    main()
