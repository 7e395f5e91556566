"""Time-based (TTL) expiry of documents and cache entries."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.functions.clock import shift_timestamp
from tallyhouse.sensors.series import READINGS_TABLE, RETENTION
from tallyhouse.serving.cache import ENTRIES_TABLE
from tallyhouse.session import collect_single_row, run_concurrently, create_small_df
from tallyhouse.sources.changes import expire_before
from tallyhouse.sources.store import TableStore

_REPORT_SCHEMA = "store string, swept_at timestamp, rows_expired bigint, rows_kept bigint, next_expiry timestamp"


def purge_expired(
    document_store: TableStore,
    cache_store: TableStore,
    now: datetime,
    table: str = READINGS_TABLE,
) -> DataFrame:
    """Delete rows that expired before `now` and return one report row per store.

    `rows_kept` and `next_expiry` are computed over all of a store's files, so they include expired
    rows in folders written by earlier runs until storage cleanup removes those folders.
    """
    spark = document_store.spark
    report_rows = run_concurrently(
        spark,
        lambda: (
            "documents",
            now,
            *_expire_rows(document_store, table, "event_time", RETENTION, now),
        ),
        lambda: (
            "cache",
            now,
            *_expire_rows(cache_store, ENTRIES_TABLE, "expires_at", timedelta(0), now),
        ),
    )
    return create_small_df(spark, report_rows, _REPORT_SCHEMA)


def _expire_rows(
    store: TableStore, table: str, time_col: str, ttl: timedelta, now: datetime
) -> tuple:
    count_before = store.read(table).count()
    expire_before(store, table, time_col, now - ttl)
    snapshot = store.latest()
    on_disk_df = snapshot.scan(
        table, snapshot.folders(table) + snapshot.unused_folders(table)
    )
    remaining_stats = collect_single_row(
        on_disk_df.agg(count("*"), shift_timestamp(F.min(time_col), ttl))
    )
    return count_before - snapshot.read(table).count(), *remaining_stats.values()
