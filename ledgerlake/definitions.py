"""Reference SQL definitions of the built-in queries.

Each package keeps them in its ``sql`` folder, in DuckDB's dialect. They favour readability over
scalability, and the tests compare every query with its definition. ``{{name}}`` expands to another
definition as a subquery; an enclosing WITH clause can override that definition's input.
"""

import re
from pathlib import Path


def load(*extra_folders: Path) -> dict[str, str]:
    """Load all definitions by name, each as a self-contained SELECT over the input tables."""
    folders = [Path(__file__).parent, *extra_folders]
    files = {file.stem: file for folder in folders for file in folder.rglob("*.sql")}

    def render_sql(name: str) -> str:
        template = files[name].read_text(encoding="utf-8")
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{render_sql(match[1])})", template
        )

    return {name: render_sql(name) for name in files}
