"""Reference DuckDB SQL that defines each query's expected result for the tests.

The statements are stored in the `sql` folder of each query's package. A `{{ name }}` placeholder
expands to the statement with that name.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+) \}\}")


@cache
def _find_spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_spec(name: str) -> bool:
    """Return whether a query has a SQL spec."""
    return name in _find_spec_files()


def load_sql_spec(name: str) -> str:
    """Return a query's SQL with placeholders expanded, so it reads only source tables."""
    sql = _find_spec_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql_spec(match[1])})", sql)
