"""Tests for scheduled pipelines: target writes, validation failures, and restart recovery."""

from datetime import timedelta
from decimal import Decimal
from unittest.mock import MagicMock, patch

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.defaults import NOW, RUN_DATE
from tallyhouse.errors import MissingInputError, QualityError
from tallyhouse.ingest.extract import land_shop
from tallyhouse.plans import feed, nightly, relocation
from tallyhouse.plans.batch import RUN_SUMMARY, run_batch_etl, run_daily_ingestion
from tallyhouse.plans.nightly import LINEAGE_TABLE, NightlyRun, RefusedNight
from tallyhouse.sources.raw_zone import RawDay
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import ParquetFolder
from tallyhouse.sql_specs import load_sql_spec
from tallyhouse.warehouse import star
from tests.compare import assert_matches_sql
from tests.rows import at, collect_sorted, make_source_df, listed, stopped_at_commit

ROW_COUNTS = {"orders_enriched": 4, "revenue_by_customer": 3, "revenue_by_category": 2}


@pytest.fixture
def raw(spark, tmp_path):
    return RawDay(spark, str(tmp_path / "raw"), RUN_DATE)


def test_batch_etl_writes_same_data_to_all_targets_and_is_idempotent(
    spark, source, raw, store
):
    replica = TableStore.scratch(spark)
    database = MagicMock()
    land_shop(source, raw)
    for _ in range(2):
        assert run_batch_etl(raw, [database, store, replica]) == ROW_COUNTS

    assert database.replace_tables.call_args.args[0].keys() == ROW_COUNTS.keys()
    for name in ROW_COUNTS:
        assert collect_sorted(replica.read(name)) == collect_sorted(store.read(name))
    assert collect_sorted(replica.read("revenue_by_category")) == [
        ("Garden Tools", 2, Decimal("445.50"), Decimal("222.75"), RUN_DATE),
        ("Kitchen", 2, Decimal("45.00"), Decimal("22.50"), RUN_DATE),
    ]


def test_batch_etl_fails_when_raw_partition_is_missing(raw, store):
    with pytest.raises(MissingInputError):
        run_batch_etl(raw, [store])
    assert store.latest().version == 0


def test_empty_or_interrupted_daily_run_leaves_warehouse_unchanged(
    spark, source, raw, store, empty_dir
):
    summary = collect_sorted(run_daily_ingestion(source, raw, store))
    tables = store.latest().tables

    with pytest.raises(MissingInputError, match="no data rows"):
        run_daily_ingestion(ParquetFolder(spark, empty_dir), raw, store)
    with stopped_at_commit():
        run_daily_ingestion(source, raw, store)
    assert store.latest().tables == tables
    assert {name: store.read(name).count() for name in ROW_COUNTS} == ROW_COUNTS

    run_daily_ingestion(source, raw, store)
    assert collect_sorted(store.read(RUN_SUMMARY)) == summary


def test_nightly_run_resumes_correctly_after_each_step(spark, odd_dir, raw, store):
    run = NightlyRun(ParquetFolder(spark, odd_dir), raw, store)
    for finished_steps in range(1, 6):
        with stopped_at_commit(2):
            run.run()
        assert store.latest().version == finished_steps

    result_df = run.run().selectExpr(
        "target_table table_name", "records_out row_count", "revenue"
    )
    assert_matches_sql(result_df, load_sql_spec("nightly_warehouse_run"), odd_dir)
    assert store.read("orders_quarantine").filter("size(reasons) = 0").isEmpty()


def test_next_nightly_run_preserves_surrogate_keys_and_appends_lineage(
    spark, source, raw, store
):
    NightlyRun(source, raw, store).run()
    customers = collect_sorted(store.read("dim_customer"))
    next_day = RUN_DATE + timedelta(days=1)
    NightlyRun(source, RawDay(spark, raw.root, next_day), store).run()

    assert collect_sorted(store.read("dim_customer")) == customers
    enrichments = (
        store.read(LINEAGE_TABLE).filter("process_name = 'enrich'").orderBy("run_date")
    )
    assert listed(enrichments, "run_date", "records_in", "records_out") == [
        (RUN_DATE, 5, 4),
        (next_day, 5, 4),
    ]


def test_nightly_run_reextracts_after_reset(spark, source, odd_dir, raw, store):
    with stopped_at_commit(2):
        NightlyRun(ParquetFolder(spark, odd_dir), raw, store).run()
    run = NightlyRun(source, raw, store)
    run.reset()
    with stopped_at_commit(2):
        run.run()
    assert raw.read("raw_orders").count() == 5


@pytest.mark.parametrize(
    ("spoil", "outcome"),
    [
        (lambda df: df.limit(0), "empty_extract"),
        (lambda df: df.withColumn("name", lit(None).cast("string")), "no_facts"),
    ],
)
def test_rejected_extract_preserves_previous_tables(
    spark, source, raw, store, spoil, outcome
):
    NightlyRun(source, raw, store).run()
    previous_tables = store.latest().tables
    next_raw = RawDay(spark, raw.root, RUN_DATE + timedelta(days=1))

    def read(name):
        return (
            spoil(source.read(name)) if name == "shop_customers" else source.read(name)
        )

    with pytest.raises(RefusedNight):
        NightlyRun(MagicMock(read=read), next_raw, store, may_start_empty=True).run()
    assert {
        name: store.latest().tables[name] for name in previous_tables
    } == previous_tables
    assert collect_sorted(store.read("fact_orders"), "order_id") == [1, 2, 3, 5]
    assert collect_sorted(store.read(nightly.ALERTS_TABLE), "outcome", "run_date") == [
        (outcome, next_raw.day)
    ]


@pytest.mark.parametrize(
    ("damage", "cause"),
    [
        (lambda facts: facts.filter("order_id > 1"), "don't add up"),
        (
            lambda facts: facts.withColumn("product_key", -col("product_key")),
            "product_key",
        ),
    ],
)
def test_invalid_facts_are_not_published(source, raw, store, damage, cause):
    keyed_orders = star.keyed_orders
    with patch.object(star, "keyed_orders", lambda *args: damage(keyed_orders(*args))):
        with pytest.raises(RefusedNight, match=cause):
            NightlyRun(source, raw, store).run()
    assert store.latest().table_names() == []


def test_feed_resumes_after_each_step_and_late_rows_update_daily_summary(spark, store):
    def make_batches(*rows):
        columns = [
            "batch_id",
            "order_id",
            "customer_id",
            "amount",
            "processed_timestamp",
        ]
        return make_source_df(
            spark, "order_batches", *(dict(zip(columns, row)) for row in rows)
        )

    timestamp = at("2025-06-01T23:59")
    initial_rows = [
        (1, 1, 7, Decimal("0.01"), timestamp),
        (1, 2, 8, 5, None),
        (2, 3, 0, 9, timestamp),
    ]
    for _ in range(4):
        with stopped_at_commit(2):
            feed.FeedRun(make_batches(*initial_rows), store, NOW).run()
    lineage = feed.FeedRun(
        make_batches(*initial_rows, (3, 1, 7, Decimal("0.02"), timestamp)), store, NOW
    ).run()

    amounts = Decimal("0.03"), Decimal("0.02")
    assert collect_sorted(store.read(feed.DAILY_SUMMARY_TABLE)) == [
        (None, 1, 1, 5, 5),
        (20250601, 2, 1, *amounts),
    ]
    assert len(set(listed(store.read(feed.FACT_TABLE), "order_key"))) == 3
    assert listed(store.read("feed_alerts"), "batch_id") == [2]
    staging_lineage = lineage.filter(col("target_table") == feed.STAGING_TABLE)
    assert listed(staging_lineage, "run", "records_in", "records_out") == [(2, 4, 1)]


def test_migration_resumes_and_publishes_tables_only_on_completion(spark, shop, store):
    times = [
        at("1969-12-31T23:59:59.999999"),
        at("2025-03-09T02:30"),
        at("2025-11-02T08:30"),
    ]
    orders = make_source_df(
        spark, "raw_orders", {}, *(dict(order_date=time) for time in times)
    )
    store.replace_tables({"orders": orders, "products": shop.products})
    snapshot = store.latest()
    target_store = TableStore.scratch(spark)
    for _ in range(3):
        with stopped_at_commit(2):
            relocation.migrate_warehouse(snapshot, target_store)
        assert target_store.latest().table_names() == []

    report = relocation.migrate_warehouse(snapshot, target_store)
    assert collect_sorted(report) == [("ORDERS", 4, 0, 0), ("PRODUCTS", 3, None, 0)]
    naive_times = [time.replace(tzinfo=None) for time in times]
    assert collect_sorted(target_store.read("ORDERS"), "ORDER_DATE") == [
        None,
        *naive_times,
    ]
    assert (store.latest().version, target_store.latest().version) == (1, 4)


def test_migration_fails_on_value_mismatch(spark, shop, store):
    store.replace("orders", shop.orders)
    target_store = TableStore.scratch(spark)
    convert = relocation.in_new_terms
    replacements = {"pending": "Pending"}
    with patch.object(
        relocation, "in_new_terms", lambda df: convert(df.replace(replacements))
    ):
        with pytest.raises(QualityError, match="2 differing rows"):
            relocation.migrate_warehouse(store.latest(), target_store)
    assert target_store.latest().table_names() == []
    assert listed(
        relocation.migrate_warehouse(store.latest(), target_store), "differing_rows"
    ) == [0]
