"""Test helpers for building small tables, collecting results and injecting job failures."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import Any
from unittest.mock import patch
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.errors import JobError
from tallyhouse.schemas import SOURCE_TABLES
from tallyhouse.sources import files, store

Record = dict[str, Any]


def at(iso_string: str) -> datetime:
    """Parse an ISO date or timestamp as UTC."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def _to_arrow_table(table: str, rows: Sequence[Record]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SOURCE_TABLES[table]))


def make_source_df(spark: SparkSession, table: str, *rows: Record) -> DataFrame:
    """Build a DataFrame with a source table's schema. Omitted columns default to null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), SOURCE_TABLES[table])


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Record]]) -> str:
    """Write source tables to a directory as Parquet and return its path."""
    for table, rows in tables.items():
        pq.write_table(_to_arrow_table(table, rows), data_dir / f"{table}.parquet")
    return str(data_dir)


def read_records(data_dir: str, table: str) -> list[Record]:
    """Read a source table without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_all_parquet_rows(root_dir: str) -> list[Record]:
    """Read every Parquet file under a directory, including files that no table references."""
    paths = Path(root_dir).rglob("*.parquet")
    return [row for path in paths for row in pq.ParquetFile(path).read().to_pylist()]


def write_feed_file(feed_dir: Path, table: str, rows: Sequence[Record]) -> None:
    """Atomically add a Parquet file to a feed directory."""
    feed_dir.mkdir(exist_ok=True)
    temp_path = feed_dir / f".{uuid4().hex}"
    pq.write_table(_to_arrow_table(table, rows), temp_path)
    temp_path.rename(feed_dir / f"{uuid4().hex}.parquet")


def records(df: DataFrame) -> list[Record]:
    """Collect rows in order as dicts, with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def listed(df: DataFrame, *columns: str) -> list[Any]:
    """Collect one column as values, or several (default: all) as tuples, preserving row order."""
    rows = [tuple(row.values()) for row in records(df.select(*columns or ["*"]))]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_sorted(df: DataFrame, *columns: str) -> list[Any]:
    """Collect like `listed`, but in ascending order with nulls first."""
    return listed(df.orderBy(*columns or df.columns), *columns)


@contextmanager
def later_run() -> Iterator[None]:
    """Simulate a new process that has not written any of the existing directories."""
    with patch.object(store, "_own_writes", set()):
        yield


@contextmanager
def stopped_at_commit(number: int = 1) -> Iterator[None]:
    """Fail the enclosed job at its n-th commit, after writing files but before publishing them."""
    original_publish, commits = files.publish_text, []

    def publish_or_fail(spark: SparkSession, path: str, text: str) -> bool:
        commits.append(path)
        if len(commits) == number:
            raise JobError("stopped by the test")
        return original_publish(spark, path, text)

    with patch.object(files, "publish_text", publish_or_fail), pytest.raises(JobError):
        yield
    assert len(commits) >= number, "the job failed before it reached that commit"
