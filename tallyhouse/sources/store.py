"""Parquet table store with atomic multi-table commits.

An interrupted overwrite of a plain Parquet folder leaves the table empty. Instead, jobs write to
new folders and then publish a small JSON manifest that lists the folders of every table::

    <root>/<table>/write_id=<id>/[<partition column>=<value>/]part-*.parquet
    <root>/_commits/0000000007.json

Readers see only committed folders. A commit also records job progress, such as a watermark, so
data and progress stay consistent. A store supports one writer at a time; a concurrent writer fails
on commit.

A run deletes only folders that it wrote itself. Orphaned folders from earlier runs are reported
and left for storage-level cleanup.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from threading import RLock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.errors import ConcurrentWriteError, MissingInputError
from tallyhouse.functions.clock import utc_now
from tallyhouse.session import create_empty_df, parallel_map
from tallyhouse.sources import files
from tallyhouse.sources.scratch import new_scratch_path

WRITE_ID = "write_id"

PartitionValue = date | int | bool | None

# Output paths of the writes started by this process.
_own_writes: set[str] = set()


def format_partition_value(value: PartitionValue | str) -> str:
    """Format a partition value as it appears in a Spark partition folder name."""
    return "__HIVE_DEFAULT_PARTITION__" if value is None else str(value).lower()


@dataclass(frozen=True)
class TableEntry:
    """Metadata for one table in a commit."""

    schema: dict[str, Any]
    partition_by: str | None
    folders: list[str]
    written_at: str


@dataclass
class Snapshot:
    """A store's tables as of one commit, plus any changes an unfinished job staged in `draft`."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: dict[str, TableEntry] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)
    draft: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def table_names(self) -> list[str]:
        """Return the sorted table names, excluding system tables (prefixed with `_`)."""
        return sorted(name for name in self.tables if not name.startswith("_"))

    def entry(self, name: str) -> TableEntry:
        """Return a table's metadata, or raise `MissingInputError` if it does not exist."""
        if name not in self.tables:
            raise MissingInputError(f"no table {name!r} in {self.root}")
        return self.tables[name]

    def schema(self, name: str) -> StructType:
        """Return a table's schema without reading its data files."""
        return StructType.fromJson(self.entry(name).schema)

    def read(
        self, name: str, partitions: Collection[PartitionValue] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned to the given partitions."""
        return self.scan(name, self.folders(name, partitions)).drop(WRITE_ID)

    def folders(
        self, name: str, partitions: Collection[PartitionValue] | None = None
    ) -> list[str]:
        """Return a table's folders, optionally pruned to the given partitions."""
        folders = self.entry(name).folders
        if partitions is None:
            return folders
        partition_values = {format_partition_value(value) for value in partitions}
        return [
            folder
            for folder in folders
            if folder.rpartition("=")[2] in partition_values
        ]

    def days(self, name: str) -> list[date]:
        """Return the sorted dates of a date-partitioned table, or `[]` if it does not exist."""
        folders = self.folders(name) if name in self else []
        values = {folder.rpartition("=")[2] for folder in folders} - {
            format_partition_value(None)
        }
        return sorted(map(date.fromisoformat, values))

    def scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Read the given folders of a table, including the `write_id` column."""
        schema = self.schema(name).add(WRITE_ID, "string")
        if not folders:
            return create_empty_df(self.spark, schema)
        base_path = f"{self.root}/{name}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            *schema.names
        )

    def folders_up_to(self, name: str, version: int) -> list[str]:
        """Return a table's folders that were written at or before commit `version`."""
        next_version_prefix = f"{WRITE_ID}=v{version + 1:010d}"
        return [folder for folder in self.folders(name) if folder < next_version_prefix]

    def with_draft(self) -> "Snapshot":
        """Return a snapshot with the staged changes applied."""
        staged = _parse_table_entries(self.draft.get("tables", {}))
        progress = self.progress | self.draft.get("progress", {})
        return Snapshot(
            self.spark, self.root, self.version, self.tables | staged, progress
        )

    def used_folders(self, name: str) -> set[str]:
        """Return the folders referenced by the current or staged version of a table."""
        snapshots = (
            snapshot for snapshot in (self, self.with_draft()) if name in snapshot
        )
        return {folder for snapshot in snapshots for folder in snapshot.folders(name)}

    def unused_folders(self, name: str) -> list[str]:
        """Return a table's orphaned folders, left by earlier commits or failed runs."""
        base_path, on_disk = f"{self.root}/{name}", set()
        for write_folder in files.list_names(
            self.spark, base_path, prefix=f"{WRITE_ID}="
        ):
            partitions = files.list_names(
                self.spark, f"{base_path}/{write_folder}", prefix="*="
            )
            on_disk.update(
                [f"{write_folder}/{partition}" for partition in partitions]
                or [write_folder]
            )
        return sorted(on_disk - self.used_folders(name))


class Transaction(Snapshot):
    """Pending changes to a snapshot, visible only within the transaction until it commits.

    Each write returns the rows it wrote, read back from the output files.
    """

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        """Overwrite a table with `df`.

        A partitioned table is rebalanced first, which avoids small files while splitting skewed
        partitions across tasks. Pass `rebalance=False` if the data is already well distributed.
        """
        return self._write(name, df, partition_by, keep=[], rebalance=rebalance)

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables in parallel."""
        written_dfs = parallel_map(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs, strict=True))

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        instead_of: Collection[str] = (),
        rebalance: bool = True,
    ) -> DataFrame:
        """Append to a table, creating it if needed. `df` replaces any folders in `instead_of`."""
        if name not in self:
            return self.replace(name, df, partition_by, rebalance)
        entry = self.entry(name)
        schema = self.schema(name)
        if dict(df.dtypes) != {f.name: f.dataType.simpleString() for f in schema}:
            raise ValueError(
                f"cannot add {df.schema.simpleString()} to {name} {schema.simpleString()}"
            )
        keep = sorted(set(entry.folders) - set(instead_of))
        return self._write(
            name, df.select(*schema.names), entry.partition_by, keep, rebalance
        )

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        partitions: Collection[PartitionValue],
    ) -> DataFrame:
        """Overwrite the given partitions with `df`."""
        replaced_folders = self.folders(name, partitions) if name in self else []
        return self.append(name, df, partition_by, instead_of=replaced_folders)

    def drop_partitions(
        self, name: str, partitions: Collection[PartitionValue]
    ) -> None:
        """Drop partitions from a table. This is a metadata-only operation."""
        remaining_folders = sorted(
            set(self.folders(name)) - set(self.folders(name, partitions))
        )
        self.tables[name] = replace(self.entry(name), folders=remaining_folders)

    @contextmanager
    def drafting(self) -> Iterator["Transaction"]:
        """Stage changes that are saved in this commit but hidden from readers until `publish_draft`.

        This lets a multi-step job resume after any step and still publish its tables atomically.
        """
        staged = Transaction(**vars(self.with_draft()))
        yield staged
        tables = {
            n: asdict(e) for n, e in staged.tables.items() if e != self.tables.get(n)
        }
        progress = {
            k: v for k, v in staged.progress.items() if v != self.progress.get(k)
        }
        self.draft = {"tables": tables, "progress": progress}

    def publish_draft(self) -> None:
        """Apply the staged tables and progress, and clear the draft."""
        staged = self.with_draft()
        self.tables, self.progress, self.draft = staged.tables, staged.progress, {}

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        keep: list[str],
        rebalance: bool,
    ) -> DataFrame:
        if partition_by and rebalance:
            df = df.hint("rebalance", partition_by)
        write_folder = f"{WRITE_ID}=v{self.version + 1:010d}-{uuid4().hex[:16]}"
        path = f"{self.root}/{name}/{write_folder}"
        _own_writes.add(path)
        df.write.parquet(path, partitionBy=partition_by)
        new_folders = [write_folder]
        if partition_by:
            partitions = files.list_names(self.spark, path, prefix=f"{partition_by}=")
            new_folders = [f"{write_folder}/{partition}" for partition in partitions]
        self.tables[name] = TableEntry(
            df.schema.jsonValue(),
            partition_by,
            keep + new_folders,
            utc_now().isoformat(),
        )
        return self.scan(name, new_folders).drop(WRITE_ID)


class TableStore:
    """A transactional store for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Serializes writes from threads sharing this store, such as a stream and its maintenance.
        self._turn = RLock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "TableStore":
        """Return an empty store in shared scratch storage, scoped to this application."""
        return cls(spark, new_scratch_path(spark, "store"))

    def latest(self) -> Snapshot:
        """Return the latest snapshot, which is empty before the first commit."""
        version = self._latest_version()
        if version == 0:
            return Snapshot(self.spark, self.root)
        commit = json.loads(files.read_text(self.spark, self._commit_path(version)))
        state = (
            _parse_table_entries(commit["tables"]),
            commit["progress"],
            commit.get("draft", {}),
        )
        return Snapshot(self.spark, self.root, version, *state)

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.latest().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction and commit it if the block exits without an exception."""
        with self._turn:
            txn = Transaction(**vars(self.latest()))
            yield txn
            commit = {
                "tables": {name: asdict(entry) for name, entry in txn.tables.items()},
                "progress": txn.progress,
                "draft": txn.draft,
            }
            path = self._commit_path(txn.version + 1)
            if not files.publish_text(self.spark, path, json.dumps(commit)):
                raise ConcurrentWriteError(f"{self.root} was changed by another job")

    def free(self, name: str) -> list[str]:
        """Delete a table's unused folders that this run wrote, and return the other unused ones.

        Frames that were read from the deleted folders can no longer be computed.
        """
        base_path = f"{self.root}/{name}"
        remaining_orphans = []
        with self._turn:
            snapshot = self.latest()
            referenced_writes = {
                folder.partition("/")[0] for folder in snapshot.used_folders(name)
            }
            for folder in snapshot.unused_folders(name):
                write_folder = folder.partition("/")[0]
                if f"{base_path}/{write_folder}" in _own_writes:
                    to_delete = (
                        folder if write_folder in referenced_writes else write_folder
                    )
                    files.delete_folder(self.spark, f"{base_path}/{to_delete}")
                else:
                    remaining_orphans.append(folder)
        return remaining_orphans

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        """Overwrite one table in its own commit and return the written data."""
        with self.transaction() as txn:
            return txn.replace(name, df, partition_by, rebalance)

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables in a single commit and return the written data."""
        with self.transaction() as txn:
            return txn.replace_tables(tables)

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest commit version by exponential search.

        A stream creates thousands of commits a day, too many to list on every call.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _parse_table_entries(
    raw_entries: Mapping[str, dict[str, Any]],
) -> dict[str, TableEntry]:
    return {name: TableEntry(**entry) for name, entry in raw_entries.items()}
