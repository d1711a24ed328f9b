"""Reference SQL for the datasets and reports, in the DuckDB dialect.

The `sql` directories next to the code define each result as an unoptimized query over the raw
tables. Tests compare the Spark output against them. `{{name}}` references another statement.
"""

import re
from pathlib import Path

_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def load_statements(*extra_roots: Path) -> dict[str, str]:
    """Load all statements from the library and `extra_roots` by name, expanding placeholders."""
    templates = {
        file.stem: file.read_text(encoding="utf-8")
        for root in (Path(__file__).parent, *extra_roots)
        for file in root.glob("**/sql/*.sql")
    }

    def render(name: str) -> str:
        return _PLACEHOLDER.sub(
            lambda match: f"(\n{render(match[1])})", templates[name]
        )

    return {name: render(name) for name in templates}
