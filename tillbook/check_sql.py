"""DuckDB reference SQL for validating query results on small datasets.

Each statement is a file in the ``sql`` directory of its query's package. It is written for clarity,
not for scale, and shares no code with the Spark version. ``${name}`` expands to another statement
as a subquery, and an enclosing ``WITH`` clause can override the table that it reads.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_reference_sql_names() -> list[str]:
    """Return the sorted names of all reference SQL statements."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def load_reference_sql(name: str) -> str:
    """Load statement ``name`` and recursively expand its placeholders.

    The statement reads from views named after the extracts.
    """
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    statement = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_reference_sql(match[1])})", statement
    )
