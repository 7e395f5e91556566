"""Data quality commands. Each persists its results before raising on any failures."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.errors import QualityError
from tallyhouse.quality import batches, declared, migration
from tallyhouse.quality.quarantine import screen_orders
from tallyhouse.quality.suites import Suite, assert_all_passed, load_suite
from tallyhouse.quality.validation import POSITIVE_AMOUNTS, Audit, validate_tables
from tallyhouse.sources.locations import open_source
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import Shop
from tallyhouse.warehouse.orders import stage_orders


def _load_tables(
    spark: SparkSession, warehouse: str, *required: str
) -> dict[str, DataFrame]:
    snapshot = TableStore(spark, warehouse).latest()
    tables = {name: snapshot.read(name) for name in snapshot.table_names()}
    if "orders_enriched" in tables:
        tables["stg_orders_enriched"] = stage_orders(tables["orders_enriched"])
    return {
        name: snapshot.read(name) for name in required if name not in tables
    } | tables


def _enforce_suite(
    warehouse: str, report_store: TableStore, name: str, suite: Suite, today: date
) -> None:
    tables = _load_tables(report_store.spark, warehouse, *suite)
    assert_all_passed(validate_tables(report_store, name, suite, tables, today))


def validate(spark: SparkSession, warehouse: str, reports: str, run_date: date) -> None:
    """Run the completeness, validity and freshness checks on the three warehouse tables."""
    suite = declared.WAREHOUSE_CHECKS
    _enforce_suite(
        warehouse, TableStore(spark, reports), "warehouse_checks", suite, run_date
    )


def expect(
    spark: SparkSession,
    warehouse: str,
    reports: str,
    run_date: date,
    suite_file: str | None = None,
) -> None:
    """Validate the warehouse against its declared expectations or a suite loaded from JSON."""
    suite = (
        load_suite(spark, suite_file) if suite_file else declared.WAREHOUSE_EXPECTATIONS
    )
    _enforce_suite(
        warehouse, TableStore(spark, reports), "warehouse_expectations", suite, run_date
    )


def audit(
    spark: SparkSession,
    warehouse: str,
    reports: str,
    name: str = POSITIVE_AMOUNTS.name,
    model: str = POSITIVE_AMOUNTS.model,
    sql: str = POSITIVE_AMOUNTS.sql,
) -> None:
    """Run an audit query on a model, save the rows it returns, and fail if there are any."""
    tables = _load_tables(spark, warehouse, model)
    if (
        failure_count := Audit(name, model, sql)
        .run(TableStore(spark, reports), tables)
        .count()
    ):
        raise QualityError([f"{name} ({failure_count} rows)"])


def gate_feed(spark: SparkSession, source: str, warehouse: str) -> DataFrame:
    """Load only the feed batches that pass validation, and show the open alerts."""
    feed = open_source(spark, source).read("order_batches")
    return batches.load_valid_batches(TableStore(spark, warehouse), feed)


def quarantine(spark: SparkSession, source: str, warehouse: str) -> None:
    """Split the raw orders into clean and quarantined rows."""
    screen_orders(TableStore(spark, warehouse), Shop.read(open_source(spark, source)))


def baseline(spark: SparkSession, warehouse: str, reports: str, name: str) -> DataFrame:
    """Save the warehouse's column, row, orphan and null counts as a named baseline."""
    audit_df = migration.audit_warehouse(TableStore(spark, warehouse).latest())
    return TableStore(spark, reports).replace(name, audit_df)


def compare(spark: SparkSession, reports: str, before: str, after: str) -> DataFrame:
    """Compare two saved baselines, and fail if any metric differs."""
    snapshot = TableStore(spark, reports).latest()
    join_keys = ["table_name", "item"]
    comparison = migration.compare_audits(
        snapshot.read(before), snapshot.read(after), join_keys
    ).orderBy(*join_keys)
    if mismatches := comparison.filter(col("outcome") != "same").collect():
        raise QualityError(
            [f"{row.table_name}.{row.item} ({row.delta:+})" for row in mismatches]
        )
    return comparison


def compare_rows(
    spark: SparkSession, before: str, after: str, table: str, key: str, reports: str
) -> None:
    """Compare a table in two stores by key, save the differences, and fail if there are any."""
    dfs = (TableStore(spark, store_path).read(table) for store_path in (before, after))
    differences = migration.compare_rows(*dfs, key)
    if (
        count := TableStore(spark, reports)
        .replace(f"{table}_differences", differences)
        .count()
    ):
        raise QualityError([f"{table} ({count} differing keys)"])
