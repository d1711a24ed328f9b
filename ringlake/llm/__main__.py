"""Run a corpus operator on a directory of tables: `python -m ringlake.llm --help`."""

from ringlake.cli import main
from ringlake.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
