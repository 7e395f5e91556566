"""Comparison of a query's result with what DuckDB computes from the same files."""

import math
from collections.abc import Iterable
from datetime import datetime
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.functions.clock import to_micros
from tallyhouse.schemas import SOURCE_TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with the folder's source tables as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SOURCE_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Require the same column names, types and rows. Doubles may differ by rounding."""
    expected = run_sql(sql, data_dir)
    types = [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert result.dtypes == types, f"{result.dtypes} != {types}"

    found = _sorted_rows(result.toArrow())
    wanted = _sorted_rows(expected)
    assert len(found) == len(
        wanted
    ), f"{data_dir}: {len(found)} rows instead of {len(wanted)}"
    for ours, theirs in zip(found, wanted, strict=True):
        assert ours == theirs or all(
            map(_values_match, ours, theirs)
        ), f"{data_dir}: {ours} != {theirs}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(zip(*columns, strict=True), key=_sort_key)


def _normalize_value(value: Any) -> Any:
    return to_micros(value) if isinstance(value, datetime) else value


def _sort_key(row: Iterable[Any]) -> tuple[list[str], list[str]]:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(ours: Any, theirs: Any) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
