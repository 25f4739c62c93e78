"""Reference SQL definitions of job outputs, in the DuckDB dialect.

Each file is named after its job and stored in the ``sql`` directory next to the jobs. The queries
favour simplicity over scalability, because the tests use them to validate the Spark plans.
A ``{name}`` placeholder expands to the contents of ``name.sql``, which is another job's definition
or one of the shared fragments in ``parts``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/**/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether reference SQL exists. Estimates, random draws and fitted models have none."""
    return name in _SQL_FILES


def get_sql_definition(name: str) -> str:
    """Return the query with placeholders expanded. It reads views named after the source tables."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: get_sql_definition(match[1]), template
    )
