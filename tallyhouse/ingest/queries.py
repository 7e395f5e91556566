"""Ingestion jobs that read a directory of source tables and write to scratch storage."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.defaults import JUNE_FIRST, MAY_FIRST, RUN_DATE
from tallyhouse.ingest import backfill, incremental, merges, order_files
from tallyhouse.ingest.extract import extract_shop
from tallyhouse.operators.joins import union_with_label
from tallyhouse.operators.loads import (
    build_cumulative_snapshots,
    split_incremental_loads,
)
from tallyhouse.sources.raw_zone import RawDay
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import ParquetFolder, read_table
from tallyhouse.warehouse.revenue import aggregate_orders


def raw_zone_extract(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Extract the shop tables to date-partitioned CSV files and reconcile them with the source.

    Returns one row per table, with metrics computed from the files. A nonzero `differing_rows`
    means the raw zone is not a faithful copy of the source.
    """
    partition = RawDay(spark, new_scratch_path(spark, "raw-zone"), run_date)
    return extract_shop(ParquetFolder(spark, data_dir), partition)


def raw_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every landed order file for a header mismatch or missing data, and save the report.

    Returns one row per file. Fields are read by position, so a changed header could silently
    populate the wrong columns. A load date is valid only if all its files are.
    """
    report = order_files.validate_order_files(
        read_table(spark, data_dir, "order_csv_lines")
    )
    return TableStore.scratch(spark).replace(order_files.FILE_REPORT, report)


def order_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed order files, quarantine malformed lines, and return the orders.

    Returns one row per eight-field line, with its file and line number. An invalid value never
    fails the load: it becomes null and counts toward `bad_cells`.
    """
    store = TableStore.scratch(spark)
    order_files.ingest_order_files(
        store, read_table(spark, data_dir, "order_csv_lines")
    )
    return store.read(order_files.FILE_ORDERS)


def incremental_extract(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = (MAY_FIRST, JUNE_FIRST),
) -> DataFrame:
    """Extract orders incrementally at each cutoff and on the full data, tagged by run number.

    The watermark is the latest order timestamp extracted so far. This avoids a full scan of the
    source, but misses late-arriving orders and those with a null timestamp.
    """
    raw_zone = TableStore.scratch(spark)
    for orders in build_cumulative_snapshots(
        read_table(spark, data_dir, "raw_orders"), cutoffs
    ):
        incremental.extract_new_orders(raw_zone, orders)
    return raw_zone.read(incremental.EXTRACTED_ORDERS)


def incremental_append(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = (JUNE_FIRST,)
) -> DataFrame:
    """Append orders by ID watermark at each cutoff and on the full data, tagged by run number.

    The table is append-only, so later versions of an order are ignored. Use `orders_upsert` to
    capture updates.
    """
    store = TableStore.scratch(spark)
    for orders in build_cumulative_snapshots(
        read_table(spark, data_dir, "raw_orders"), cutoffs
    ):
        incremental.append_new_orders(store, orders)
    return store.read(incremental.APPENDED_ORDERS)


def partition_backfill(
    spark: SparkSession,
    data_dir: str,
    loaded_before: date = JUNE_FIRST,
    first: date = MAY_FIRST,
    end: date = RUN_DATE,
) -> DataFrame:
    """Load orders as of an earlier date, backfill a date range, and return daily totals.

    Partitions in `[first, end)` pick up the rows that have landed since the initial load. All other
    partitions are unchanged.
    """
    orders = read_table(spark, data_dir, "raw_orders")
    store = TableStore.scratch(spark)
    backfill.load_orders_by_day(store, orders.filter(col("load_date") < loaded_before))
    backfill.restate_days(store, orders, first, end)
    is_restated = (col("order_day") >= first) & (col("order_day") < end)
    daily_totals = aggregate_orders(store.read(backfill.ORDERS_BY_DAY), "order_day")
    return daily_totals.select(
        "order_day", "row_count", "revenue", is_restated.alias("restated")
    )


def missing_partitions(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("raw_orders", "order_csv_lines", "customer_snapshots"),
) -> DataFrame:
    """List the ranges of missing load dates for each table.

    Only dates between a table's first and last load are checked. Each gap is a range to backfill.
    """
    source = ParquetFolder(spark, data_dir)
    gaps = {
        name: backfill.missing_days(source.read(name), "load_date") for name in tables
    }
    return union_with_label(gaps, "table_name")


def orders_upsert(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = (MAY_FIRST, JUNE_FIRST),
) -> DataFrame:
    """Upsert the landed orders batch by batch and return the latest version of each order.

    The version with the latest load date replaces the entire row, including nulls. Rows with a null
    ID are quarantined in a separate table.
    """
    store = TableStore.scratch(spark)
    for batch_df in split_incremental_loads(
        read_table(spark, data_dir, "raw_orders"), cutoffs
    ):
        merges.upsert_orders(store, batch_df)
    return merges.read_current_orders(store)


def daily_orders_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = (MAY_FIRST, JUNE_FIRST),
) -> DataFrame:
    """Refresh the daily order summary after each batch and return the final result.

    Returns one row per UTC order day. Each batch recomputes only the affected days, so a
    late-arriving order updates the day it was placed.
    """
    orders = read_table(spark, data_dir, "raw_orders")
    store = TableStore.scratch(spark)
    loads = zip(
        build_cumulative_snapshots(orders, cutoffs),
        split_incremental_loads(orders, cutoffs),
        strict=True,
    )
    for snapshot_df, batch_df in loads:
        merges.refresh_daily_orders(store, snapshot_df, batch_df)
    return store.read(merges.DAILY_ORDERS)
