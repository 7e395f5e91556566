"""Warehouse jobs that read a directory of source tables and write to a temporary store."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.defaults import JUNE_FIRST, MAY_FIRST, NOW, RUN_DATE
from tallyhouse.functions.clock import HOUR, timestamp_lit, start_of_day
from tallyhouse.operators.joins import union_with_label
from tallyhouse.operators.loads import (
    build_cumulative_snapshots,
    split_incremental_loads,
)
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_shop, read_table
from tallyhouse.warehouse import clustering, history, revenue, staging, star
from tallyhouse.warehouse.marts import facts_by_name, define_mart_models
from tallyhouse.warehouse.models import (
    build_models,
    run_model_tests,
    select_with_upstream,
)
from tallyhouse.warehouse.orders import enrich_orders, stage_orders


def revenue_by_customer(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Write revenue by customer name and country, and return it in descending revenue order.

    Customers with the same name and country share a row, and orders from unknown customers are
    grouped under null. Cancelled orders and orders without a status are excluded.
    """
    revenue_df = revenue.customer_revenue(read_shop(spark, data_dir), as_of)
    return revenue.sort_by_revenue_desc(
        TableStore.scratch(spark).replace("revenue_by_customer", revenue_df)
    )


def revenue_by_category(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Write revenue by product category, and return it in descending revenue order.

    Orders for unknown or uncategorised products are grouped under null. Cancelled orders and orders
    without a status are excluded.
    """
    revenue_df = revenue.category_revenue(read_shop(spark, data_dir), as_of)
    return revenue.sort_by_revenue_desc(
        TableStore.scratch(spark).replace("revenue_by_category", revenue_df)
    )


def staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view that all marts are built on.

    The view has one row per enriched order with a non-null ID. It drops the email, fills missing
    countries with a default, lowercases the status and converts the timestamp to a UTC date.
    """
    return stage_orders(enrich_orders(read_shop(spark, data_dir)))


def _build_marts(
    spark: SparkSession, data_dir: str, *model_names: str, as_of: date = RUN_DATE
) -> dict[str, DataFrame]:
    shop = read_shop(spark, data_dir)
    models = define_mart_models(enrich_orders(shop), as_of, shop)
    return build_models(
        TableStore.scratch(spark), select_with_upstream(models, *model_names)
    )


def dimension_keys_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both mart dimensions with sequential keys in name order, and return their members.

    The surrogate keys depend only on the members, so builds are deterministic. Adding a member
    shifts all subsequent keys.
    """
    dimension_names = ["dim_customer", "dim_product"]
    tables = _build_marts(spark, data_dir, *dimension_names)
    columns = ["member_key", "member_name", "attribute"]
    return union_with_label(
        {name: tables[name].toDF(*columns) for name in dimension_names}, "dimension"
    )


def fact_orders_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart fact table, joined to its dimensions on name only.

    Duplicate names fan an order out into multiple rows, and a null name yields a null key.
    Use `star_schema_load` for one fact row per order.
    """
    tables = _build_marts(spark, data_dir, "dim_customer", "dim_product")
    return facts_by_name(
        tables["stg_orders_enriched"], tables["dim_customer"], tables["dim_product"]
    )


def mart_build(spark: SparkSession, data_dir: str, as_of: date = RUN_DATE) -> DataFrame:
    """Build all models in dependency order, and return the union of both revenue marts.

    `mart` identifies each row's source mart; the other mart's key columns are null. Duplicate names
    fan out the fact rows and therefore inflate these totals.
    """
    tables = _build_marts(spark, data_dir, *revenue.REVENUE_KEYS, as_of=as_of)
    by_customer, by_category = (
        tables[name].withColumn("mart", lit(name)) for name in revenue.REVENUE_KEYS
    )
    measures = ["order_count", "total_revenue", "avg_order_value", "as_of_date"]
    marts = by_customer.unionByName(by_category, allowMissingColumns=True)
    return marts.select("mart", "customer_name", "country", "category", *measures)


def mart_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models and run their 28 data tests.

    Returns one row per test, even if some fail. `failures` counts distinct values for the unique
    and accepted-values tests, and rows for the others.
    """
    store = TableStore.scratch(spark)
    enriched = store.replace(
        "orders_enriched", enrich_orders(read_shop(spark, data_dir))
    )
    models = define_mart_models(enriched, RUN_DATE)
    return run_model_tests(models, build_models(store, models)).select(
        col("table_name").alias("model"),
        "column_name",
        col("rule").alias("test"),
        col("actual").alias("failures"),
        "passed",
    )


def star_schema_load(
    spark: SparkSession, data_dir: str, cutoff: date = JUNE_FIRST
) -> DataFrame:
    """Load the order star schema as of `cutoff`, then in full, and return the facts with keys.

    Each order has one fact row, with 'Unknown' for missing attributes. Surrogate keys are stable
    across loads, so reports can safely persist them.
    """
    shop = read_shop(spark, data_dir)
    store = TableStore.scratch(spark)
    for orders in build_cumulative_snapshots(shop.orders, [cutoff]):
        shop_snapshot = shop.with_orders(orders)
        star.load_order_star(store, enrich_orders(shop_snapshot), shop_snapshot)
    return star.read_order_facts(store.latest())


def sensor_star_load(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 6, 28)
) -> DataFrame:
    """Load the sensor star schema in two batches: readings stored before `cutoff`, then the rest.

    Returns one fact row per reading, joined to its device (a sensor at a specific location).
    """
    readings = read_table(spark, data_dir, "sensor_readings")
    store = TableStore.scratch(spark)
    for batch in split_incremental_loads(
        readings, [start_of_day(cutoff)], arrival="stored_at"
    ):
        star.load_sensor_star(store, batch)
    return star.read_sensor_facts(store.latest())


def clustered_fact_write(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 3, 1),
    end_date: date = date(2025, 3, 31),
) -> DataFrame:
    """Write a clustered fact table, then aggregate a date range by day and customer.

    Most reports filter on a date range, so clustering lets them skip the rest of the table.
    """
    store = TableStore.scratch(spark)
    clustering.write_clustered_facts(store, read_table(spark, data_dir, "raw_orders"))
    group_keys = ["date_key", "customer_id"]
    totals = revenue.aggregate_orders(
        clustering.read_date_range(store, start_date, end_date), *group_keys
    )
    return totals.select(*group_keys, "row_count", "revenue")


def staging_load(
    spark: SparkSession, data_dir: str, loaded_at: datetime = NOW
) -> DataFrame:
    """Load the full order feed into the staging table, and return that table.

    No data cleaning is applied. Column names are uppercased to follow cloud warehouse conventions,
    and every row gets the load timestamp.
    """
    store = TableStore.scratch(spark)
    staging.load_staging(store, read_table(spark, data_dir, "order_batches"), loaded_at)
    return store.read(staging.STAGED_ORDERS)


def customer_dim_merge(
    spark: SparkSession, data_dir: str, cutoff: date = JUNE_FIRST
) -> DataFrame:
    """Merge the order feed into the customer dimension: recent orders first, then the rest.

    The merge is insert-only, so `join_date` comes from the customer's earliest order in the first
    batch that contains them.
    """
    orders = read_table(spark, data_dir, "order_batches")
    store = TableStore.scratch(spark)
    is_recent = (
        col("processed_timestamp") >= timestamp_lit(start_of_day(cutoff))
    ).eqNullSafe(True)
    for batch in (orders.filter(is_recent), orders.filter(~is_recent)):
        staging.load_staging(store, batch, NOW)
        staging.merge_staged_customers(store)
    return store.read(staging.FEED_CUSTOMERS)


def customer_scd1_merge(
    spark: SparkSession, data_dir: str, cutoff: date = MAY_FIRST
) -> DataFrame:
    """Merge the customer extracts, in two loads, into a dimension of newest values.

    One row per customer ever seen, with the dates of the first and the last extract that held them.
    """
    store = TableStore.scratch(spark)
    for batch in split_incremental_loads(
        read_table(spark, data_dir, "customer_snapshots"), [cutoff]
    ):
        history.merge_latest_values(store, batch)
    return store.read(history.CUSTOMERS_LATEST)


def customer_scd2_history(
    spark: SparkSession, data_dir: str, cutoff: date = MAY_FIRST
) -> DataFrame:
    """Merge the customer extracts into an SCD Type 2 dimension in two batches.

    A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive). It is closed when
    the name, email or country changes, or when the customer is missing from an extract.
    """
    store = TableStore.scratch(spark)
    for batch in split_incremental_loads(
        read_table(spark, data_dir, "customer_snapshots"), [cutoff]
    ):
        history.merge_history(store, batch)
    return store.read(history.CUSTOMER_HISTORY)


def customer_snapshot_read(
    spark: SparkSession, data_dir: str, day: date = JUNE_FIRST, now: datetime = NOW
) -> DataFrame:
    """Version the customer table, and return three time travel reads of it.

    The reads are at the start of `day`, just before that, and one hour before `now`. Each sees only
    the complete extract that was current at that time.
    """
    store = TableStore.scratch(spark)
    history.commit_versions(store, read_table(spark, data_dir, "customer_snapshots"))
    state = store.latest()
    snapshots = {
        "at": history.read_customers_as_of(state, start_of_day(day)),
        "before": history.read_customers_as_of(
            state, start_of_day(day), inclusive=False
        ),
        "hour_ago": history.read_customers_as_of(state, now - HOUR),
    }
    return union_with_label(snapshots, "read_name")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers added, removed or changed in each extract.

    Each extract is compared with the previous one. For changed customers, `changed_columns` lists
    the columns that differ.
    """
    return history.diff_extracts(read_table(spark, data_dir, "customer_snapshots"))


def orders_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum monthly revenue by the customer's country at order time.

    Unlike a join to current customers, a point-in-time join doesn't reattribute past revenue when a
    customer moves. The country is 'Unknown' if it is missing from the extract valid at that time.
    """
    return history.revenue_by_country_at_order_time(
        read_table(spark, data_dir, "raw_orders"),
        read_table(spark, data_dir, "customer_snapshots"),
    )
