"""Warehouse commands. A source is a Parquet directory or a JDBC URL."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.clock import timestamp_lit
from tallyhouse.quality.suites import assert_all_passed
from tallyhouse.sources.changes import compact_partitions
from tallyhouse.sources.locations import open_source
from tallyhouse.sources.store import TableStore
from tallyhouse.warehouse import clustering, history, models, staging, star
from tallyhouse.warehouse.marts import define_mart_models


def load_star(spark: SparkSession, warehouse: str) -> None:
    """Load the order star schema from the warehouse's enriched orders."""
    store = TableStore(spark, warehouse)
    star.load_order_star(store, store.read("orders_enriched"))


def load_sensor_star(
    spark: SparkSession, source: str, warehouse: str, since: datetime
) -> None:
    """Load readings stored at or after `since`, and their devices, into the sensor star schema."""
    readings = open_source(spark, source).read("sensor_readings")
    new_readings = readings.filter(col("stored_at") >= timestamp_lit(since))
    star.load_sensor_star(TableStore(spark, warehouse), new_readings)


def build_marts(
    spark: SparkSession,
    warehouse: str,
    marts: str,
    run_date: date,
    only: Sequence[str] = (),
) -> None:
    """Build all mart models from the enriched orders, or only selected ones and their dependencies."""
    mart_models = define_mart_models(
        TableStore(spark, warehouse).read("orders_enriched"), run_date
    )
    selected_models = (
        models.select_with_upstream(mart_models, *only) if only else mart_models
    )
    models.build_models(TableStore(spark, marts), selected_models)


def check_marts(
    spark: SparkSession, warehouse: str, marts: str, run_date: date
) -> None:
    """Run data tests on the built marts and raise an error if any test fails."""
    mart_models = define_mart_models(
        TableStore(spark, warehouse).read("orders_enriched"), run_date
    )
    model_dfs = models.read_models(TableStore(spark, marts).latest(), mart_models)
    assert_all_passed(models.run_model_tests(mart_models, model_dfs))


def cluster_facts(spark: SparkSession, source: str, warehouse: str) -> None:
    """Write the order facts clustered by date and customer."""
    orders = open_source(spark, source).read("raw_orders")
    clustering.write_clustered_facts(TableStore(spark, warehouse), orders)


def stage_feed(spark: SparkSession, source: str, warehouse: str, now: datetime) -> None:
    """Overwrite the staging table with the order feed, using `now` as the load timestamp."""
    feed = open_source(spark, source).read("order_batches")
    staging.load_staging(TableStore(spark, warehouse), feed, now)


def merge_feed_customers(spark: SparkSession, warehouse: str) -> None:
    """Insert staged customers that are not yet in the customer dimension."""
    staging.merge_staged_customers(TableStore(spark, warehouse))


def merge_extracts(
    spark: SparkSession, source: str, warehouse: str, since: date
) -> None:
    """Merge the customer extracts since a date into newest values, history and versions."""
    extracts = open_source(spark, source).read("customer_snapshots")
    for merge in (
        history.merge_latest_values,
        history.merge_history,
        history.commit_versions,
    ):
        merge(TableStore(spark, warehouse), extracts.filter(col("load_date") >= since))


def read(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Read a table from any store."""
    return TableStore(spark, store).read(table)


def compact(spark: SparkSession, store: str, table: str) -> str:
    """Compact the small folders that appends and micro-batches create in a table."""
    with TableStore(spark, store).transaction() as txn:
        return f"merged {compact_partitions(txn, table)} folders"


def unused_folders(spark: SparkSession, store: str) -> str:
    """List the folders that are no longer referenced by a store's latest snapshot."""
    snapshot = TableStore(spark, store).latest()
    unused = (
        (name, folder)
        for name in snapshot.tables
        for folder in snapshot.unused_folders(name)
    )
    return "\n".join(f"{snapshot.root}/{name}/{folder}" for name, folder in unused)
