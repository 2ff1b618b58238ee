"""Reference SQL definitions of the job outputs, in DuckDB's dialect.

Each is stored in a ``sql`` folder next to the code it describes and favors clarity over speed.
The tests validate the Spark jobs against them. ``${name}`` references another definition.
"""

import re
from pathlib import Path

_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_sql_definitions(*extra_files: Path) -> dict[str, str]:
    """Load all definitions by name, each expanded to a standalone query over the input tables.

    ``extra_files`` may add definitions that reference the built-in ones.
    """
    files = [*sorted(Path(__file__).parent.rglob("*.sql")), *extra_files]
    templates = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def expand(name: str) -> str:
        return _PLACEHOLDER_PATTERN.sub(
            lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in templates}
