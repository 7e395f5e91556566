"""Tests for query plan scalability, including predicate pushdown and data skew handling."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_name,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
    xxhash64,
)

from tallyhouse.defaults import NOW, RUN_DATE
from tallyhouse.governance import lineage
from tallyhouse.operators import graph
from tallyhouse.operators.joins import find_hot_keys, join_many_to_many, join_salted
from tallyhouse.operators.ordering import sort_rows, with_rank
from tallyhouse.quality.batches import load_valid_batches
from tallyhouse.quality.declared import WAREHOUSE_CHECKS
from tallyhouse.quality.quarantine import with_quarantine_reasons
from tallyhouse.quality.suites import run_suite
from tallyhouse.reports.trends import running_spend
from tallyhouse.sensors import queries as sensor_queries
from tallyhouse.sensors.readings import find_temperature_anomalies
from tallyhouse.serving.orders import look_up_orders
from tallyhouse.session import settings
from tallyhouse.sources.scratch import materialize
from tallyhouse.warehouse.dimensions import DIM_CUSTOMER, DIM_PRODUCT
from tallyhouse.warehouse.marts import facts_by_name
from tallyhouse.warehouse.orders import enrich_orders
from tallyhouse.warehouse.revenue import category_revenue
from tallyhouse.warehouse.star import load_order_star
from tests.rows import collect_sorted, listed

pytestmark = pytest.mark.usefixtures("production_plans")

ROWS = 24_000

# Scale down Spark's thresholds so the small test data is treated as too large to broadcast.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed_shop(spark, shop):
    """Yield a shop where a third of the orders share one order ID, customer, product and timestamp."""

    def add_skew(key):
        return when(col("id") % 3 == 0, 1).otherwise(key)

    orders = spark.range(ROWS, numPartitions=8).select(
        add_skew(col("id")).alias("order_id"),
        add_skew(col("id") % 4001).alias("customer_id"),
        add_skew(col("id") % 2003).alias("product_id"),
        F.hash("id").alias("quantity"),
        (col("id") / 100).cast("decimal(10,2)").alias("unit_price"),
        (col("id") / 50).cast("decimal(10,2)").alias("total_amount"),
        lit("pending").alias("status"),
        timestamp_seconds(add_skew(col("id"))).alias("order_date"),
        lit(RUN_DATE).alias("load_date"),
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield shop.with_orders(orders)


@pytest.fixture
def hub_links(spark):
    """Yield edges with paths through two hubs: a third leave node -1 and a third enter node -2."""
    source = "CASE WHEN id = 2 THEN -2 WHEN id % 3 = 0 THEN -1 ELSE id END AS source_id"
    target = f"CASE WHEN id = 5 THEN -1 WHEN id % 3 = 1 THEN -2 ELSE id + {ROWS} END AS target_id"
    with settings(
        spark, LARGE_TABLE_SETTINGS | {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        yield spark.range(ROWS, numPartitions=8).selectExpr(source, target)


def anomalies(shop, store):
    readings = shop.orders.select(
        xxhash64("quantity").alias("reading_id"),
        col("customer_id").cast("string").alias("sensor_id"),
        col("quantity").cast("double").alias("temperature"),
        lit(NOW).alias("event_time"),
    )
    return find_temperature_anomalies(readings, deviations=1)


def lookups(shop, store):
    return look_up_orders(shop, shop.orders)


def get_max_partition_rows(df):
    """Return the row count of the DataFrame's largest output partition."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist(), default=0)


def named(shop):
    """Materialize enriched orders with a distinct name for each customer ID and product ID."""
    source_columns = {"customer_name": "customer_id", "product_name": "product_id"}
    source_columns |= {"country": "status", "category": "status"}
    string_columns = {
        name: col(source).cast("string") for name, source in source_columns.items()
    }
    return materialize(shop.orders.withColumns(string_columns), "named")


def facts_of_marts(shop, store):
    staged_df = named(shop)
    return facts_by_name(
        staged_df, DIM_CUSTOMER.renumbered(staged_df), DIM_PRODUCT.renumbered(staged_df)
    )


def gated_feed(shop, store):
    renames = dict(
        product_id="batch_id", total_amount="amount", order_date="processed_timestamp"
    )
    feed = shop.orders.withColumnsRenamed(renames).select(
        "order_id", "customer_id", *renames.values()
    )
    return load_valid_batches(store, feed)


@pytest.mark.parametrize(
    ("module", "job", "joins"),
    [
        ("warehouse.orders", lambda shop, store: enrich_orders(shop), 2),
        ("warehouse.marts", facts_of_marts, 2),
        ("warehouse.star", lambda shop, store: load_order_star(store, named(shop)), 2),
        ("quality.batches", gated_feed, 2),
        ("quality.quarantine", lambda shop, store: with_quarantine_reasons(shop), 3),
        ("sensors.readings", anomalies, 1),
        ("serving.orders", lookups, 1),
    ],
)
def test_joins_split_hot_keys_without_aqe_skew_join(
    spark, skewed_shop, store, module, job, joins
):
    max_partition_rows = []

    def join_and_measure(*args, **kwargs):
        joined_df = join_salted(*args, **kwargs)
        max_partition_rows.append(get_max_partition_rows(joined_df))
        return joined_df

    with settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        with patch(f"tallyhouse.{module}.join_salted", join_and_measure):
            job(skewed_shop, store)
    assert len(max_partition_rows) == joins and max(max_partition_rows) < ROWS / 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_with_null_skew_and_mixed_key_types(
    spark, skewed_shop, how
):
    left = spark.range(ROWS).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END key", "id"
    )
    right = spark.range(0, 4000).selectExpr(
        "int(nullif(id DIV 2, 0)) AS key", "-id AS value"
    )
    assert len(find_hot_keys(left, xxhash64("key"))) == 2
    assert collect_sorted(join_salted(left, right, "key", how)) == collect_sorted(
        left.join(right, "key", how)
    )


def test_paths_through_fan_in_and_fan_out_hubs_are_spread_across_partitions(hub_links):
    in_edges = hub_links.toDF("source_id", "via")
    out_edges = hub_links.toDF("via", "target_id")
    joined_df = join_many_to_many(in_edges, out_edges, "via")
    assert collect_sorted(joined_df) == collect_sorted(in_edges.join(out_edges, "via"))
    assert (
        get_max_partition_rows(joined_df)
        < ROWS / 4
        < get_max_partition_rows(in_edges.join(out_edges, "via"))
    )

    path_counts = graph.shortest_paths(hub_links).groupBy("hops").count()
    assert collect_sorted(path_counts) == [(1, ROWS), (2, 2 * ROWS // 3)]


def test_join_with_hot_key_on_both_sides_returns_each_pair_once(spark, hub_links):
    skewed_df = spark.range(600).selectExpr("if(id % 2 = 0, -1, id) AS key", "id")
    left = skewed_df.toDF("key", "left")
    right = skewed_df.toDF("key", "right")
    assert find_hot_keys(skewed_df, xxhash64("key"))
    assert collect_sorted(join_many_to_many(left, right, "key")) == collect_sorted(
        left.join(right, "key")
    )


def test_label_propagation_spreads_hub_across_partitions(spark, hub_links):
    max_partition_rows = []

    def join_and_measure(*args, **kwargs):
        joined_df = join_salted(*args, **kwargs)
        max_partition_rows.append(get_max_partition_rows(joined_df))
        return joined_df

    with patch("tallyhouse.operators.graph.join_salted", join_and_measure):
        reachable_nodes = graph.find_nearest_origins(
            hub_links, spark.range(5, 6).toDF("node_id")
        )
    assert collect_sorted(reachable_nodes.groupBy("hops").count()) == [
        (0, 1),
        (1, 1),
        (2, ROWS // 3),
    ]
    assert max(max_partition_rows) < ROWS / 4


def test_lineage_name_lookup_spreads_hub_across_partitions(spark, hub_links):
    run_columns = [
        "process_name",
        "process_type",
        "records_in",
        "records_out",
        "executed_at",
    ]
    runs = hub_links.withColumns(dict.fromkeys(run_columns, lit(1)))
    datasets = spark.range(-2, 2 * ROWS).selectExpr(
        "id AS dataset_id", "string(id) AS name"
    )
    steps = lineage.summarize_lineage_steps(datasets, runs)
    assert get_max_partition_rows(steps) < ROWS / 4
    assert (
        steps.filter("source_name = source_id AND target_name = target_id").count()
        == ROWS
    )


@pytest.mark.parametrize(
    "job",
    [
        running_spend,
        lambda df: running_spend(
            df.withColumn("order_date", timestamp_seconds("quantity"))
        ),
        lambda df: with_rank(df, "customer_id", "rank"),
        lambda df: sort_rows(df, "order_date"),
    ],
    ids=["running totals of ties", "running totals", "ranks", "sorting"],
)
def test_ordering_operators_split_hot_key_across_partitions(skewed_shop, job):
    result_df = job(skewed_shop.orders).withColumn("task", spark_partition_id())
    rows_per_partition = (
        result_df.toArrow()["task"].value_counts().field("counts").to_pylist()
    )
    assert sum(rows_per_partition) == ROWS
    assert max(rows_per_partition) < ROWS / 4


def test_skewed_partition_is_written_by_multiple_tasks(skewed_shop, store):
    bucketed_df = skewed_shop.orders.withColumn("bucket", col("customer_id") % 16)
    stored_df = store.replace("orders", bucketed_df, "bucket")
    assert max(listed(stored_df.groupBy(input_file_name()).count(), "count")) < ROWS / 4


def test_category_revenue_prunes_columns_and_aggregates_before_join(shop, plan_of):
    revenue = category_revenue(shop, RUN_DATE)
    formatted_plan = plan_of(revenue, "formatted")
    assert "Not(EqualTo(status,cancelled))" in formatted_plan
    assert (
        "<order_id:bigint,product_id:bigint,total_amount:decimal(10,2),status:string>"
        in formatted_plan
    )
    assert re.search(
        r"Join.*HashAggregate\(keys=\[product_id", plan_of(revenue), re.DOTALL
    )


def test_time_range_filter_is_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(
        sensor_queries.mean_temperature_last_hour(spark, sample_dir), "formatted"
    )
    assert re.search(
        r"PushedFilters.*GreaterThanOrEqual\(event_time.*LessThan\(event_time", plan
    )


def test_latest_readings_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(sensor_queries.latest_readings(spark, sample_dir))
    assert re.search(
        r"Exchange hashpartitioning\(sensor_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_row_level_checks_share_one_table_scan(shop, plan_of):
    name = "orders_enriched"
    tables = {name: materialize(enrich_orders(shop), name)}
    report = run_suite({name: WAREHOUSE_CHECKS[name]}, tables, RUN_DATE)
    assert plan_of(report).count("FileScan") == 1
