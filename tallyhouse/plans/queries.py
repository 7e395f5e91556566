"""Run the scheduled pipelines on a source folder, using a temporary raw zone and warehouse."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.defaults import JUNE_FIRST, NOW, RUN_DATE
from tallyhouse.functions.clock import timestamp_lit, start_of_day
from tallyhouse.ingest.extract import land_shop
from tallyhouse.operators.joins import join_salted, union_all
from tallyhouse.plans.batch import run_batch_etl, run_daily_ingestion
from tallyhouse.plans.feed import DAILY_SUMMARY_TABLE, FeedRun
from tallyhouse.plans.nightly import NightlyRun, RefusedNight, summarize_last_load
from tallyhouse.plans.relocation import migrate_warehouse
from tallyhouse.sources.raw_zone import RawDay
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import (
    SnapshotSource,
    ParquetFolder,
    read_shop,
    read_table,
)
from tallyhouse.warehouse.orders import enrich_orders
from tallyhouse.warehouse.revenue import rebuild_warehouse
from tallyhouse.warehouse.star import write_order_star


def _create_temp_raw_day(spark: SparkSession, run_date: date) -> RawDay:
    return RawDay(spark, new_scratch_path(spark, "raw-zone"), run_date)


def batch_etl(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Extract for `run_date`, load two warehouse targets, and return the enriched orders.

    The job reads only that date's CSV files, so it can be rerun without querying the shop database.
    Cancelled orders and orders with a null status are excluded; orders with an unknown customer or
    product are kept.
    """
    raw = _create_temp_raw_day(spark, run_date)
    land_shop(ParquetFolder(spark, data_dir), raw)
    targets = [TableStore.scratch(spark), TableStore.scratch(spark)]
    run_batch_etl(raw, targets)
    return targets[-1].read("orders_enriched")


def daily_ingestion(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily ingestion and return the row count and revenue of each output table.

    An empty source table fails the run before it can overwrite the warehouse. Orders with a null
    status are kept; revenue groups with a null key are dropped.
    """
    source = ParquetFolder(spark, data_dir)
    raw = _create_temp_raw_day(spark, run_date)
    return run_daily_ingestion(source, raw, TableStore.scratch(spark))


def nightly_warehouse_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the nightly pipeline and return the row count and revenue of each output table.

    Every enriched order goes to either the fact table or the quarantine table, so the totals
    reconcile. Revenue is null for dimension tables.
    """
    source = ParquetFolder(spark, data_dir)
    raw = _create_temp_raw_day(spark, run_date)
    lineage_df = NightlyRun(
        source, raw, TableStore.scratch(spark), may_start_empty=True
    ).run()
    return lineage_df.select(
        col("target_table").alias("table_name"),
        col("records_out").alias("row_count"),
        "revenue",
    )


def nightly_extract_guard(
    spark: SparkSession,
    data_dir: str,
    nights: Sequence[date] = (date(2025, 6, 1), date(2025, 6, 2), date(2025, 6, 30)),
) -> DataFrame:
    """Replay past nightly loads into one warehouse and return a summary after each.

    A load with an empty customer extract or no valid orders is rejected, and the warehouse retains
    the last successful load.
    """
    source = ParquetFolder(spark, data_dir)
    warehouse = TableStore.scratch(spark)
    raw_zone = new_scratch_path(spark, "raw-zone")
    reports = []
    for run_date in nights:
        try:
            NightlyRun(
                SnapshotSource(source, run_date),
                RawDay(spark, raw_zone, run_date),
                warehouse,
            ).run()
            outcome = "loaded"
        except RefusedNight as error:
            outcome = error.outcome
        labels = lit(run_date).alias("run_date"), lit(outcome).alias("outcome")
        reports.append(summarize_last_load(warehouse.latest()).select(*labels, "*"))
    return union_all(reports)


def order_feed_warehouse_run(
    spark: SparkSession, data_dir: str, first_run: date = JUNE_FIRST
) -> DataFrame:
    """Load the order feed in two incremental runs and return the daily summary.

    The first run reads batches completed before `first_run`; the second reads all batches. Invalid
    batches are quarantined, and late-arriving rows update the summary for their own date.
    """
    feed_df = read_table(spark, data_dir, "order_batches")
    warehouse = TableStore.scratch(spark)
    is_at_or_after_cutoff = col("processed_timestamp") >= timestamp_lit(
        start_of_day(first_run)
    )
    incomplete_batch_ids = (
        feed_df.filter(is_at_or_after_cutoff).select("batch_id").distinct()
    )
    FeedRun(
        join_salted(feed_df, incomplete_batch_ids, "batch_id", "anti"),
        warehouse,
        start_of_day(first_run),
    ).run()
    FeedRun(feed_df, warehouse, NOW).run()
    return warehouse.read(DAILY_SUMMARY_TABLE)


def warehouse_migration(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the six warehouse tables, migrate them, and return the reconciliation report.

    The report has one row per migrated table, with the number of rows that differ from the source.
    """
    source_store = TableStore.scratch(spark)
    with source_store.transaction() as txn:
        tables = rebuild_warehouse(
            txn, enrich_orders(read_shop(spark, data_dir)), run_date
        )
        write_order_star(txn, tables["orders_enriched"])
    return migrate_warehouse(source_store.latest(), TableStore.scratch(spark))
