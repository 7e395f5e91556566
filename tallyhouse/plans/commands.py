"""Scheduler entry points. A source is a Parquet folder or a JDBC URL."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.batch import run_batch_etl, run_daily_ingestion
from tallyhouse.plans.feed import FeedRun
from tallyhouse.plans.nightly import NightlyRun
from tallyhouse.plans.relocation import migrate_warehouse
from tallyhouse.sources.locations import open_source, open_target
from tallyhouse.sources.raw_zone import RawDay
from tallyhouse.sources.store import TableStore


def batch_etl(
    spark: SparkSession, raw_zone: str, targets: Sequence[str], run_date: date
) -> None:
    """Load enriched orders and revenue from a raw zone partition into table stores or databases."""
    opened_targets = [open_target(spark, target) for target in targets]
    run_batch_etl(RawDay(spark, raw_zone, run_date), opened_targets)


def daily(
    spark: SparkSession, source: str, raw_zone: str, warehouse: str, run_date: date
) -> DataFrame:
    """Extract the shop tables, fail if any is empty, and rebuild the three warehouse tables."""
    raw = RawDay(spark, raw_zone, run_date)
    return run_daily_ingestion(
        open_source(spark, source), raw, TableStore(spark, warehouse)
    )


def nightly(
    spark: SparkSession,
    source: str,
    raw_zone: str,
    warehouse: str,
    run_date: date,
    resume: bool = True,
) -> DataFrame:
    """Run the nightly star schema and revenue pipeline, skipping completed steps by default.

    If the extract is empty or has no valid orders, the run fails and leaves the tables unchanged.
    """
    raw = RawDay(spark, raw_zone, run_date)
    pipeline = NightlyRun(open_source(spark, source), raw, TableStore(spark, warehouse))
    if not resume:
        pipeline.reset()
    return pipeline.run()


def order_feed(
    spark: SparkSession, source: str, warehouse: str, now: datetime
) -> DataFrame:
    """Validate and stage new feed batches, then update the fact table and daily summary."""
    feed_df = open_source(spark, source).read("order_batches")
    return FeedRun(feed_df, TableStore(spark, warehouse), now).run()


def migrate(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Copy all tables to a new warehouse and publish them only if they all match the source."""
    return migrate_warehouse(TableStore(spark, old).latest(), TableStore(spark, new))
