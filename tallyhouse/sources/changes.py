"""Row-level table operations. Each rewrites only the folders that contain affected rows."""

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    expr,
    floor,
    lit,
    unix_micros,
    unix_seconds,
)

from tallyhouse.functions.clock import HOUR, timestamp_lit
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.session import cached, collect_single_row
from tallyhouse.sources.store import (
    WRITE_ID,
    PartitionValue,
    Snapshot,
    TableStore,
    Transaction,
    format_partition_value,
)

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]


def get_partition_values(df: DataFrame, column: str) -> list[PartitionValue]:
    """Collect a partition column's distinct values. Cardinality is low (days or months)."""
    return [row[0] for row in df.select(column).distinct().collect()]


def get_pruning_filters(
    df: DataFrame, partition_by: str, time: str
) -> tuple[set[PartitionValue], Column]:
    """Return the partition values in `df` and a predicate for the time ranges it covers.

    Ranges are split at hours with no rows, so a single late-arriving row doesn't widen them. Scans
    use the predicate to skip row groups outside these ranges.
    """
    micros = unix_micros(time)
    hourly_bounds = df.groupBy(floor(unix_seconds(time) / HOUR.total_seconds())).agg(
        F.min(micros), F.max(micros), collect_set(partition_by)
    )
    partitions, ranges_by_last_hour = set(), {}
    for hour, min_micros, max_micros, hour_partitions in sorted(
        hourly_bounds.collect()
    ):
        partitions.update(hour_partitions)
        start, _ = ranges_by_last_hour.pop(hour - 1, (min_micros, None))
        ranges_by_last_hour[hour] = start, max_micros
    predicates = (
        f"{time} BETWEEN timestamp_micros({min_micros}) AND timestamp_micros({max_micros})"
        for min_micros, max_micros in ranges_by_last_hour.values()
    )
    return partitions, expr(" OR ".join(predicates) or "false")


def filter_new_records(
    snapshot: Snapshot,
    name: str,
    df: DataFrame,
    keys: Sequence[str],
    near: Sequence[str],
) -> DataFrame:
    """Return the rows whose keys are not yet in the table, using null-safe equality.

    `near` lists non-null columns on which a row always matches its stored copy, such as an
    increasing id. The table scan is limited to the min/max range of those columns in `df`.
    """
    if name not in snapshot:
        return df
    ranges = collect_single_row(
        df.agg(*(array(F.min(c), F.max(c)).alias(c) for c in near))
    )
    existing_df = snapshot.read(name)
    for column, (min_value, max_value) in ranges.items():
        existing_df = existing_df.filter(col(column).between(min_value, max_value))
    return exclude_existing_keys(df, existing_df, keys)


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in `existing_df`, using null-safe equality."""
    # An anti join can broadcast only its right side. Reducing that side with a semi join first
    # lets a small batch be checked without shuffling the table.
    existing_keys = join_null_safe(
        existing_df.select(*keys), df.select(*keys).distinct(), keys, "left_semi"
    )
    return join_null_safe(df, existing_keys, keys, "left_anti")


def upsert(
    txn: Transaction,
    name: str,
    updates: DataFrame,
    keys: Sequence[str],
    resolve: Transform | None = None,
    partition_by: str | None = None,
    time: str | None = None,
) -> DataFrame:
    """Upsert rows into a table by key and return the rows that were written.

    By default, updates replace existing rows with the same keys. If given, `resolve` reduces the
    union of existing rows and updates to one row per key. Unpartitioned tables are rewritten in
    full. `updates` is read up to three times, so cache it if it is expensive to compute.
    If the keys include the partition column and `time`, only hours in `updates` are searched.
    """
    if name not in txn:
        return txn.replace(name, resolve(updates) if resolve else updates, partition_by)

    def join_update_keys(existing_df: DataFrame, how: str = "left_semi") -> DataFrame:
        return join_null_safe(existing_df, updates.select(*keys).distinct(), keys, how)

    partitions, time_filter = None, lit(True)
    if time:
        partitions, time_filter = get_pruning_filters(updates, partition_by, time)
    elif partition_by in keys:
        partitions = get_partition_values(updates, partition_by)
    affected_folders = txn.folders(name, partitions)
    if partition_by:
        affected_folders = find_matching_folders(
            txn,
            name,
            affected_folders,
            lambda df: join_update_keys(df.filter(time_filter)),
        )
    existing_df = txn.scan(name, affected_folders).drop(WRITE_ID)
    if resolve:
        merged_df = resolve(existing_df.unionByName(updates))
    else:
        merged_df = join_update_keys(existing_df, "left_anti").unionByName(updates)
    return txn.append(name, merged_df, instead_of=affected_folders)


def upsert_totals(
    txn: Transaction,
    name: str,
    totals: DataFrame,
    keys: Sequence[str],
    partition_by: str | None = None,
    derived: Mapping[str, Column] | None = None,
) -> None:
    """Add counts and sums (one row per key) to the stored totals for the same keys.

    `derived` defines additional columns, such as averages, that are recomputed from the sums.
    """

    def sum_by_key(df: DataFrame) -> DataFrame:
        measures = [column for column in totals.schema if column.name not in keys]
        sums = (F.sum(m.name).cast(m.dataType).alias(m.name) for m in measures)
        return df.groupBy(*keys).agg(*sums).withColumns(derived or {})

    if name not in txn:
        txn.replace(name, totals.withColumns(derived or {}), partition_by)
        return
    with cached(totals.withColumns(derived or {})) as updates:
        upsert(txn, name, updates, keys, sum_by_key, partition_by)


def delete_where(
    txn: Transaction,
    name: str,
    condition: Column,
    partitions: Sequence[PartitionValue] | None = None,
) -> None:
    """Delete rows where `condition` is true, optionally only in the given partitions."""
    candidates = txn.folders(name, partitions)
    if affected_folders := find_matching_folders(
        txn, name, candidates, lambda df: df.filter(condition)
    ):
        remaining_df = (
            txn.scan(name, affected_folders)
            .filter(~condition.eqNullSafe(True))
            .drop(WRITE_ID)
        )
        txn.append(name, remaining_df, instead_of=affected_folders, rebalance=False)


def expire_before(store: TableStore, name: str, time: str, cutoff: datetime) -> None:
    """Delete rows older than `cutoff` and clean up the unused folders this run may remove.

    The table must be unpartitioned or partitioned by the UTC date of `time`. If partitioned,
    earlier days are dropped without a scan and only the cutoff day is rewritten. Nothing is
    committed if no rows have expired.
    """
    snapshot = store.latest()
    cutoff_date = cutoff.astimezone(UTC).date()
    if name not in snapshot:
        return
    is_expired = col(time) < timestamp_lit(cutoff)
    cutoff_partitions = [cutoff_date] if snapshot.entry(name).partition_by else None
    expired_days = (
        [day for day in snapshot.days(name) if day < cutoff_date]
        if cutoff_partitions
        else []
    )
    if (
        expired_days
        or not snapshot.read(name, cutoff_partitions).filter(is_expired).isEmpty()
    ):
        with store.transaction() as txn:
            txn.drop_partitions(name, expired_days)
            delete_where(txn, name, is_expired, cutoff_partitions)
    if orphaned_folders := store.free(name):
        log.warning(
            "earlier runs left %d unused folders in %s/%s",
            len(orphaned_folders),
            store.root,
            name,
        )


def compact_partitions(txn: Transaction, name: str, leave: Collection[str] = ()) -> int:
    """Compact each partition's folders, except those in `leave`, and return the number replaced."""
    folders_by_partition = defaultdict(list)
    for folder in sorted(set(txn.folders(name)) - set(leave)):
        folders_by_partition[folder.partition("/")[2]].append(folder)
    folders_to_compact = [
        folder
        for group in folders_by_partition.values()
        if len(group) > 1
        for folder in group
    ]
    if folders_to_compact:
        df = txn.scan(name, folders_to_compact).drop(WRITE_ID)
        txn.append(name, df.hint("rebalance"), instead_of=folders_to_compact)
    return len(folders_to_compact)


def find_matching_folders(
    snapshot: Snapshot, name: str, candidates: Sequence[str], filter_rows: Transform
) -> list[str]:
    """Return the folders with rows that pass `filter_rows`. Collects at most one row per folder."""
    if not candidates:
        return []
    partition_column = snapshot.entry(name).partition_by
    folder_columns = [WRITE_ID, partition_column] if partition_column else [WRITE_ID]
    matches = (
        filter_rows(snapshot.scan(name, candidates))
        .select(*folder_columns)
        .distinct()
        .collect()
    )
    return [
        "/".join(
            f"{key}={format_partition_value(value)}"
            for key, value in row.asDict().items()
        )
        for row in matches
    ]
