"""Tests for star schemas, models, clustering, staging and customer history."""

from datetime import date, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.defaults import JUNE_FIRST, MAY_FIRST, NOW, RUN_DATE
from tallyhouse.errors import JobError, UsageError
from tallyhouse.functions.clock import start_of_day
from tallyhouse.sources.tables import read_shop, read_table
from tallyhouse.sql_specs import load_sql_spec
from tallyhouse.warehouse import clustering, history, models, queries, staging, star
from tallyhouse.warehouse.dimensions import DIM_CUSTOMER, DIM_DEVICE, DIM_PRODUCT
from tallyhouse.warehouse.marts import define_mart_models
from tallyhouse.warehouse.orders import enrich_orders
from tests.compare import assert_matches_sql
from tests.odd_tables import LOAD_DATES
from tests.rows import collect_sorted, make_source_df, listed, stopped_at_commit


def assert_keys_match_members(facts, dimension):
    members = listed(facts.select(dimension.key, *dimension.attributes).distinct())
    assert all(key > 0 for key, *_ in members)
    assert (
        len(members)
        == len({member[0] for member in members})
        == len({member[1:] for member in members})
    )


def test_order_star_loads_all_orders_with_one_surrogate_key_per_member(spark, data_dir):
    facts = queries.star_schema_load(spark, data_dir)
    assert_matches_sql(
        facts.drop(DIM_CUSTOMER.key, DIM_PRODUCT.key),
        load_sql_spec("star_orders"),
        data_dir,
    )
    assert_keys_match_members(facts, DIM_CUSTOMER)
    assert_keys_match_members(facts, DIM_PRODUCT)


def test_sensor_star_loads_all_readings_with_one_surrogate_key_per_device(
    spark, data_dir
):
    facts = queries.sensor_star_load(spark, data_dir)
    assert_matches_sql(
        facts.drop(DIM_DEVICE.key), load_sql_spec("star_readings"), data_dir
    )
    assert_keys_match_members(facts, DIM_DEVICE)


def test_surrogate_keys_are_stable_and_aborted_load_leaves_tables_unchanged(
    shop, store
):
    def get_customer_keys():
        return dict(
            listed(store.read(DIM_CUSTOMER.table), "customer_name", DIM_CUSTOMER.key)
        )

    enriched_df = enrich_orders(shop)
    star.load_order_star(store, enriched_df.filter("customer_name > 'B'"))
    initial_keys = get_customer_keys()
    with stopped_at_commit():
        star.load_order_star(store, enriched_df)
    assert (get_customer_keys(), store.read(star.FACT_ORDERS).count()) == (
        initial_keys,
        2,
    )

    for _ in range(2):
        row_counts = star.load_order_star(store, enriched_df)
        assert row_counts == {
            DIM_CUSTOMER.table: 3,
            DIM_PRODUCT.table: 3,
            star.FACT_ORDERS: 4,
        }
    assert get_customer_keys().items() > initial_keys.items()
    assert get_customer_keys()["Ann Lee"] > max(initial_keys.values())


def test_overlapping_sensor_loads_do_not_duplicate_readings(spark, odd_dir, store):
    readings = read_table(spark, odd_dir, "sensor_readings")
    star.load_sensor_star(store, readings.filter("reading_id % 2 = 0"))
    star.load_sensor_star(store, readings)
    facts = star.read_sensor_facts(store.latest())
    assert_matches_sql(
        facts.drop(DIM_DEVICE.key), load_sql_spec("star_readings"), odd_dir
    )


def test_model_builds_with_upstream_dependencies_and_views_are_not_materialized(
    shop, store
):
    mart_models = define_mart_models(enrich_orders(shop), RUN_DATE)
    models.build_models(store, models.select_with_upstream(mart_models, "fact_orders"))
    assert store.latest().table_names() == [
        "dim_customer",
        "dim_product",
        "fact_orders",
    ]
    with pytest.raises(UsageError, match="unknown model"):
        models.select_with_upstream(mart_models, "dim_weather")


def test_dimensions_built_by_id_match_those_built_from_staged_orders(
    spark, odd_dir, store
):
    shop = read_shop(spark, odd_dir)
    table_names = [DIM_CUSTOMER.table, DIM_PRODUCT.table]

    def build_dimensions(**options):
        mart_models = define_mart_models(enrich_orders(shop), RUN_DATE, **options)
        tables = models.build_models(
            store, models.select_with_upstream(mart_models, *table_names)
        )
        return [collect_sorted(tables[name]) for name in table_names]

    assert build_dimensions(shop=shop) == build_dimensions()


def test_duplicate_customer_names_fan_out_mart_facts_but_not_star_facts(shop, store):
    enriched_df = enrich_orders(shop).replace("Bo Park", "Ann Lee")
    mart_models = models.select_with_upstream(
        define_mart_models(enriched_df, RUN_DATE), "fact_orders"
    )
    facts = models.build_models(store, mart_models)["fact_orders"]
    assert collect_sorted(facts, "order_id") == [1, 1, 2, 2, 3, 3, 5]
    assert star.load_order_star(store, enriched_df)[star.FACT_ORDERS] == 4


def test_clustered_files_hold_sorted_ranges_and_read_prunes_other_months(
    spark, sample_dir, store
):
    clustering.write_clustered_facts(
        store, read_table(spark, sample_dir, "raw_orders").dropna()
    )
    keys_per_file = []
    for path in Path(store.root).rglob("*.parquet"):
        columns = pq.ParquetFile(path).read(["date_key", "customer_id"]).to_pydict()
        keys_per_file.append(
            list(zip(columns["date_key"], columns["customer_id"], strict=True))
        )
    assert len(keys_per_file) > 1
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert all(
        prev_keys[-1] <= next_keys[0]
        for prev_keys, next_keys in pairwise(sorted(keys_per_file))
    )

    # Corrupt the other months' files so the read fails unless their partitions are pruned.
    for path in Path(store.root).rglob("*.parquet"):
        if path.parent.name != "order_month=2025-03-01":
            path.write_text("spoilt")
    in_range_df = clustering.read_date_range(store, date(2025, 3, 5), date(2025, 3, 20))
    date_keys = listed(in_range_df, "date_key")
    assert 20250305 <= min(date_keys) < max(date_keys) <= 20250320


def test_staging_load_overwrites_table_and_preserves_provided_loaded_at(spark, store):
    feed_df = make_source_df(spark, "order_batches", dict(batch_id=1), dict(batch_id=2))
    assert staging.load_staging(store, feed_df, NOW) == 2
    timestamped_df = feed_df.filter("batch_id = 2").withColumn(
        "loaded_at", lit(start_of_day(MAY_FIRST))
    )
    assert staging.load_staging(store, timestamped_df, NOW) == 1
    assert listed(store.read(staging.STAGED_ORDERS), "LOADED_AT") == [
        start_of_day(MAY_FIRST)
    ]


def test_staged_customer_is_inserted_unless_current_row_exists(spark, store):
    staging.load_staging(
        store, make_source_df(spark, "order_batches", dict(customer_id=1)), NOW
    )
    staging.merge_staged_customers(store)
    expired_df = store.read(staging.FEED_CUSTOMERS).withColumn("is_current", lit(False))
    store.replace(staging.FEED_CUSTOMERS, expired_df)
    for _ in range(2):
        staging.merge_staged_customers(store)
    assert collect_sorted(store.read(staging.FEED_CUSTOMERS), "is_current") == [
        False,
        True,
    ]


@pytest.mark.parametrize(
    ("merge", "table", "spec"),
    [
        (history.merge_latest_values, history.CUSTOMERS_LATEST, "customer_scd1_merge"),
        (history.merge_history, history.CUSTOMER_HISTORY, "customer_scd2_history"),
    ],
    ids=["newest values", "versions"],
)
def test_scd_merges_are_incremental_and_idempotent(
    spark, odd_dir, store, merge, table, spec
):
    *earlier_extracts, last_extract = split_extracts(spark, odd_dir)
    for extract in earlier_extracts:
        merge(store, extract)
    with stopped_at_commit():
        merge(store, last_extract)
    merge(store, last_extract)
    merge(store, last_extract)
    assert_matches_sql(store.read(table), load_sql_spec(spec), odd_dir)


def split_extracts(spark, data_dir):
    extracts = read_table(spark, data_dir, "customer_snapshots")
    return [extracts.filter(col("load_date") == load_date) for load_date in LOAD_DATES]


def test_scd2_merge_rejects_out_of_order_extract(spark, odd_dir, store):
    older_extract, newer_extract, *_ = split_extracts(spark, odd_dir)
    history.merge_history(store, newer_extract)
    with pytest.raises(JobError, match="older"):
        history.merge_history(store, older_extract)


def test_versions_are_immutable_and_uncommitted_versions_are_not_visible(spark, store):
    def make_extract(load_date, name):
        return make_source_df(
            spark,
            "customer_snapshots",
            dict(customer_id=1, name=name, load_date=load_date),
        )

    history.commit_versions(store, make_extract(MAY_FIRST, "first"))
    history.commit_versions(store, make_extract(MAY_FIRST, "rewritten"))
    with stopped_at_commit():
        history.commit_versions(store, make_extract(JUNE_FIRST, "half written"))

    snapshot = store.latest()
    assert listed(history.read_customers_as_of(snapshot, NOW), "name") == ["first"]
    assert history.read_customers_as_of(
        snapshot, start_of_day(MAY_FIRST) - timedelta(seconds=1)
    ).isEmpty()
