"""Data quality jobs on a folder of source tables. Failed checks are returned, never raised."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, isnotnull, lit, try_divide, when

from tallyhouse.defaults import JUNE_FIRST, RUN_DATE
from tallyhouse.functions.clock import utc_day
from tallyhouse.operators.joins import union_with_label, union_all
from tallyhouse.quality import batches, declared, migration, profiles, quarantine
from tallyhouse.quality.suites import Suite, run_suite
from tallyhouse.quality.validation import POSITIVE_AMOUNTS, validate_tables
from tallyhouse.schemas import SOURCE_TABLES
from tallyhouse.session import parallel_map
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import ParquetFolder, Shop, read_shop, read_table
from tallyhouse.warehouse.orders import enrich_orders, stage_orders
from tallyhouse.warehouse.revenue import (
    category_revenue,
    customer_revenue,
    rebuild_warehouse,
)
from tallyhouse.warehouse.star import write_order_star

# (child table, foreign key, parent table)
FOREIGN_KEYS = [
    ("raw_orders", "customer_id", "shop_customers"),
    ("raw_orders", "product_id", "shop_products"),
    ("order_batches", "customer_id", "shop_customers"),
]

KEY_COLUMNS = {
    "raw_orders": ["order_id", "customer_id", "product_id"],
    "sensor_readings": ["reading_id", "sensor_id", "location"],
}


def _validate_warehouse(shop: Shop, suite: Suite, today: date) -> DataFrame:
    tables = {
        "orders_enriched": enrich_orders(shop),
        "revenue_by_customer": customer_revenue(shop, today),
        "revenue_by_category": category_revenue(shop, today),
    }
    report_store = TableStore.scratch(shop.orders.sparkSession)
    return validate_tables(report_store, "report", suite, tables, today)


def warehouse_validation(
    spark: SparkSession, data_dir: str, today: date = RUN_DATE
) -> DataFrame:
    """Run the fourteen completeness, validity and freshness checks on the warehouse tables.

    Returns one row per check. `actual` is the observed value: the total row count, the failing row
    count, or an age in days.
    """
    report = _validate_warehouse(
        read_shop(spark, data_dir), declared.WAREHOUSE_CHECKS, today
    )
    return report.select("table_name", "column_name", "rule", "actual", "passed")


def warehouse_expectations(
    spark: SparkSession, data_dir: str, today: date = RUN_DATE
) -> DataFrame:
    """Validate enriched orders and customer revenue, with a pass/fail result per table.

    Returns one row per expectation, with its failing row count. The suite and a Markdown report
    are saved alongside the results.
    """
    report = _validate_warehouse(
        read_shop(spark, data_dir), declared.WAREHOUSE_EXPECTATIONS, today
    )
    return report.select(
        "table_name",
        "column_name",
        "rule",
        when(isnotnull("column_name"), col("actual")).alias("unexpected_count"),
        "passed",
        bool_and("passed").over(Window.partitionBy("table_name")).alias("suite_passed"),
    )


def extended_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the regex, column-pair and unique-ratio checks on the source tables.

    Returns one row per check. `evaluated` is the non-null row count, and `matching` is the number
    of passing rows or, for unique-ratio checks, of distinct values.
    """
    shop = read_shop(spark, data_dir)
    tables = shop.with_orders(
        shop.orders.withColumn("order_day", utc_day("order_date"))
    ).tables()
    actual = col("actual")
    evaluated = col("evaluated")
    matching = when(col("rule").endswith("unique_ratio"), actual).otherwise(
        evaluated - actual
    )
    return run_suite(declared.SOURCE_EXPECTATIONS, tables).select(
        col("rule").alias("check_name"),
        evaluated,
        matching.alias("matching"),
        try_divide(matching, evaluated).alias("ratio"),
        "passed",
    )


def positive_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged orders with an amount of zero or less.

    This is a SQL audit, which passes if the query returns no rows.
    """
    staged = stage_orders(enrich_orders(read_shop(spark, data_dir)))
    return POSITIVE_AMOUNTS.run(
        TableStore.scratch(spark), {"stg_orders_enriched": staged}
    )


def batch_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each batch of the order feed against eleven expectations, and save the results.

    Returns one row per batch with the names of its failed expectations. A single invalid row is
    enough to fail an expectation.
    """
    results = batches.validate_batches(read_table(spark, data_dir, "order_batches"))
    return TableStore.scratch(spark).replace(batches.BATCH_RESULTS_TABLE, results)


def batch_quick_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four quick checks on each batch of the order feed.

    Returns one row per batch with its error messages. Intended as a single-scan sanity check
    before the full suite runs.
    """
    return batches.quick_check_batches(read_table(spark, data_dir, "order_batches"))


def quality_gate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the feed batches that pass validation, and return the loaded rows.

    Loading is all-or-nothing per batch. Each rejected batch triggers an alert listing its failed
    rules.
    """
    store = TableStore.scratch(spark)
    batches.load_valid_batches(store, read_table(spark, data_dir, "order_batches"))
    return store.read(batches.LOADED_ORDERS_TABLE)


def order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw orders into clean and quarantined rows, and return the quarantined rows.

    Files don't enforce the source database's constraints, so they are checked again. `reasons`
    lists every constraint that a row violates.
    """
    store = TableStore.scratch(spark)
    quarantine.screen_orders(store, read_shop(spark, data_dir))
    return quarantine.read_quarantined_orders(store)


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphaned child rows for each foreign key.

    `strict_passed` treats null keys as orphans; `relationship_passed` allows them.
    """
    source = ParquetFolder(spark, data_dir)
    return union_all(
        profiles.count_orphans(source.read(child), key, source.read(parent)).select(
            lit(child).alias("child_table"),
            lit(key).alias("child_column"),
            lit(parent).alias("parent_table"),
            "*",
        )
        for child, key, parent in FOREIGN_KEYS
    )


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate order IDs, including both exact duplicates and conflicting versions.

    `versions` is 1 for harmless exact duplicates. A higher value means that the rows differ in a
    column other than `load_date`.
    """
    return profiles.find_duplicate_keys(
        read_table(spark, data_dir, "raw_orders"), "order_id"
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and null rate of every column in the shop's tables.

    Only SQL nulls are counted, not empty strings, zeros or 'Unknown'.
    """
    tables = read_shop(spark, data_dir).tables()
    return union_with_label(
        {name: profiles.count_nulls(df) for name, df in tables.items()}, "table_name"
    )


def approx_unique_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for the key columns of the two largest tables.

    The estimates are accurate to about 1%, and cheap enough for every run because only sketches
    are shuffled.
    """
    estimates = {
        name: profiles.estimate_distinct(read_table(spark, data_dir, name), columns)
        for name, columns in KEY_COLUMNS.items()
    }
    return union_with_label(estimates, "table_name")


def table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source table's column, row and file counts, size in bytes and last write time.

    Useful for sizing a migration and finding tables that are stale or split into too many files.
    """
    source = ParquetFolder(spark, data_dir)

    def profile_table(name: str) -> tuple[str, DataFrame]:
        return name, profiles.storage_statistics(source.read(name), source.path(name))

    return union_with_label(
        dict(parallel_map(spark, profile_table, SOURCE_TABLES)), "table_name"
    )


def migration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six warehouse tables, and save a baseline of their sizes, orphans and nulls.

    Returns one row per table and metric, plus the total row count. Run it before and after a
    migration.
    """
    warehouse = TableStore.scratch(spark)
    with warehouse.transaction() as txn:
        tables = rebuild_warehouse(
            txn, enrich_orders(read_shop(spark, data_dir)), RUN_DATE
        )
        write_order_star(txn, tables["orders_enriched"])
    audit_df = migration.audit_warehouse(warehouse.latest())
    return (
        TableStore.scratch(spark).replace("baseline", audit_df).drop("last_written_at")
    )


def audit_diff(
    spark: SparkSession, data_dir: str, baseline_day: date = JUNE_FIRST
) -> DataFrame:
    """Save an audit of orders loaded before `baseline_day`, and compare it with a full audit.

    Returns one row per metric in either audit, with both counts and their delta. After a correct
    migration, every outcome is 'same'.
    """
    shop = read_shop(spark, data_dir)
    report_store = TableStore.scratch(spark)
    baseline_shop = shop.with_orders(
        shop.orders.filter(col("load_date") < baseline_day)
    )
    report_store.replace("baseline", migration.audit_orders(baseline_shop))
    current_audit = migration.audit_orders(shop)
    return migration.compare_audits(
        report_store.read("baseline"), current_audit, ["item"]
    )


def migration_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest customer snapshot with the customer master table, row by row.

    Returns one row per customer that differs or exists on only one side, with any changed columns.
    """
    snapshots = read_table(spark, data_dir, "customer_snapshots")
    latest_snapshot = snapshots.filter(
        col("load_date") == snapshots.agg(F.max("load_date")).scalar()
    )
    customers = read_table(spark, data_dir, "shop_customers")
    return migration.compare_rows(
        latest_snapshot.drop("load_date").distinct(), customers, "customer_id"
    )
