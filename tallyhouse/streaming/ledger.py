"""Table-backed deduplication of redelivered rows across micro-batches.

Spark's `dropDuplicates` either keeps unbounded state, or evicts keys after a watermark and misses
later duplicates. Here, processed keys are stored in a regular table, partitioned by day and sorted
by time. Duplicates share a timestamp, so each batch scans only its own partitions and time range.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.functions.clock import utc_day
from tallyhouse.sources.changes import get_pruning_filters, exclude_existing_keys
from tallyhouse.sources.store import Snapshot, Transaction


@dataclass(frozen=True)
class DeduplicatedTable:
    """A table that is unique on `keys` and partitioned by `day`, the UTC date of `time`."""

    table: str
    keys: list[str]
    time: str
    day: str

    def unseen(self, snapshot: Snapshot, batch_df: DataFrame) -> DataFrame:
        """Return rows whose keys are not yet in the table. Duplicates within the batch remain."""
        dated_df = batch_df.withColumn(self.day, utc_day(self.time))
        if self.table not in snapshot:
            return dated_df
        days, time_filter = get_pruning_filters(dated_df, self.day, self.time)
        return exclude_existing_keys(
            dated_df, snapshot.read(self.table, days).filter(time_filter), self.keys
        )

    def record(self, txn: Transaction, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Append new, already deduplicated rows with `extra_columns` and return the written data."""
        columns = dict.fromkeys([*self.keys, self.time, *extra_columns, self.day])
        # Skip rebalancing: deduplication already spread the rows evenly, and a batch spans few days.
        sorted_df = df.select(*columns).sortWithinPartitions(self.day, self.time)
        return txn.append(self.table, sorted_df, self.day, rebalance=False)
