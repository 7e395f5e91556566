"""Test data quality checks on valid and invalid rows, and the results that gates and audits record."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.defaults import RUN_DATE
from tallyhouse.errors import QualityError
from tallyhouse.quality import (
    batches,
    checks,
    declared,
    migration,
    quarantine,
    queries,
    suites,
)
from tallyhouse.quality.profiles import estimate_distinct
from tallyhouse.quality.validation import Audit, validate_tables
from tallyhouse.schemas import SOURCE_TABLES
from tallyhouse.session import create_small_df
from tallyhouse.sources.tables import read_shop
from tallyhouse.warehouse.orders import enrich_orders
from tallyhouse.warehouse.revenue import rebuild_warehouse
from tallyhouse.warehouse.star import write_order_star
from tests.rows import (
    collect_sorted,
    make_source_df,
    listed,
    read_records,
    records,
    stopped_at_commit,
)

# Each case is (check, passing values, failing values, metric reported for the failing values).
CASES = [
    (checks.RowCount(minimum=1, maximum=2), [1, 1], [1, 1, 1], 3),
    (checks.NotNull("value"), [0], [None, None, 1], 2),
    (checks.Between("value", minimum=1, maximum=5), [1, 5, None], [0, 3, 6], 2),
    (checks.Between("value", minimum=0), [0, 10**9], [-1], 1),
    (checks.Positive("value"), [1, None], [0], 1),
    (checks.GreaterThan("value", "two"), [3, None], [2, 1], 2),
    (checks.Matches("value", r"\d\d"), [10, None], [100], 1),
    (checks.InSet("value", [1, 2]), [1, None], [3, 3], 2),
    (checks.AcceptedValues("value", [1, 2]), [1, None], [3, 3], 1),
    (checks.Unique("value"), [1, None, None], [1, 1, 1, 2], 3),
    (checks.UniqueValues("value"), [1, None, None], [1, 1, 1, 2], 1),
    (checks.UniqueRatio("value", 0.5), [1, 1, None], [1, 1, 1], 1),
    (checks.References("value", "parent", "id"), [0, 1, None], [0, 7, 7], 2),
    (checks.References("value", "parent", "id", allow_null=False), [0], [None], 1),
]


@pytest.mark.parametrize(
    ("check", "good", "bad", "actual"),
    CASES,
    ids=[type(case[0]).__name__ for case in CASES],
)
def test_check_fails_only_on_invalid_data(spark, check, good, bad, actual):
    rows = [
        *(("good", value, 2) for value in good),
        *(("bad", value, 2) for value in bad),
    ]
    tables = {
        "child": create_small_df(spark, rows, "kind string, value bigint, two int"),
        "parent": spark.range(2).union(spark.range(2)),
    }
    report = suites.run_suite({"child": [check]}, tables, by=["kind"])
    failed, passed = records(report.orderBy("kind"))
    assert (failed["passed"], failed["actual"], passed["passed"]) == (
        False,
        actual,
        True,
    )


def test_freshness_check_fails_on_stale_or_null_dates(spark):
    days = [
        ("fresh", RUN_DATE - timedelta(2)),
        ("old", RUN_DATE - timedelta(3)),
        ("undated", None),
    ]
    tables = {"days": create_small_df(spark, days, "kind string, day date")}
    report = suites.run_suite(
        {"days": [checks.Fresh("day", 2)]}, tables, RUN_DATE, by=["kind"]
    )
    results = collect_sorted(report, "kind", "actual", "passed")
    assert results == [("fresh", 2, True), ("old", 3, False), ("undated", None, False)]


def test_missing_column_fails_expectations_without_raising(spark):
    batch = make_source_df(
        spark, "order_batches", dict(batch_id=1, customer_id=1, amount=Decimal(1))
    )
    failed = listed(
        batches.validate_batches(batch.drop("order_id")), "failed_expectations"
    )
    assert failed == [["order_id_exists", "order_id_not_null", "order_id_unique"]]


def test_suite_round_trips_through_json(spark, tmp_path):
    suite = {**declared.WAREHOUSE_CHECKS, "other": [case[0] for case in CASES]}
    suites.save_suite(spark, suite, str(tmp_path / "suite.json"))
    assert suites.load_suite(spark, str(tmp_path / "suite.json")) == suite


def test_validation_reports_all_checks_before_failing(shop, store):
    with store.transaction() as txn:
        tables = rebuild_warehouse(txn, enrich_orders(shop), RUN_DATE)
    suites.assert_all_passed(
        suites.run_suite(declared.WAREHOUSE_CHECKS, tables, RUN_DATE)
    )

    tables["orders_enriched"] = tables["orders_enriched"].replace("pending", "lost")
    later_date = RUN_DATE + timedelta(days=8)
    report = validate_tables(
        store, "checks", declared.WAREHOUSE_CHECKS, tables, later_date
    )
    with pytest.raises(QualityError) as exc_info:
        suites.assert_all_passed(report)
    assert exc_info.value.failed == [
        "orders_enriched.status.allowed_values",
        "revenue_by_customer.as_of_date.freshness",
    ]
    assert (
        Path(store.root, "checks.md").read_text().startswith("# 12 of 14 checks passed")
    )


def test_audit_saves_query_results(shop, store):
    audit = Audit(
        "bulk_orders", "orders", "SELECT order_id FROM {model} WHERE quantity > 1"
    )
    audit.run(store, {"orders": shop.orders})
    assert collect_sorted(store.read("bulk_orders"), "order_id") == [2, 3]


def test_quality_gate_quarantines_invalid_batch_until_fixed_and_loads_exactly_once(
    spark, store
):
    def make_batches(last_amount):
        amounts = {(1, 1): 5, (2, 2): 5, (2, 3): last_amount}
        rows = (
            dict(
                batch_id=batch_id,
                order_id=order_id,
                customer_id=1,
                amount=Decimal(amount),
            )
            for (batch_id, order_id), amount in amounts.items()
        )
        return make_source_df(spark, "order_batches", *rows)

    def get_order_ids(table):
        return collect_sorted(store.read(table), "order_id")

    with stopped_at_commit():
        batches.load_valid_batches(store, make_batches(-5))
    alerts = batches.load_valid_batches(store, make_batches(-5))
    assert listed(alerts) == [(2, 2, ["amount_between"])]
    assert (
        get_order_ids(batches.LOADED_ORDERS_TABLE),
        get_order_ids(batches.HELD_ORDERS_TABLE),
    ) == ([1], [2, 3])

    assert batches.load_valid_batches(store, make_batches(5)).isEmpty()
    assert (
        get_order_ids(batches.LOADED_ORDERS_TABLE),
        get_order_ids(batches.HELD_ORDERS_TABLE),
    ) == ([1, 2, 3], [])


def test_union_of_clean_and_quarantined_orders_equals_input(spark, sample_dir, store):
    shop = read_shop(spark, sample_dir)
    reason_counts = quarantine.screen_orders(store, shop)
    quarantined_df = quarantine.read_quarantined_orders(store)
    assert collect_sorted(
        quarantine.read_clean_orders(store).union(quarantined_df.drop("reasons"))
    ) == collect_sorted(shop.orders)
    assert (
        sum(reason_counts.values())
        == sum(map(len, listed(quarantined_df, "reasons")))
        > 0
    )


def test_audit_continues_past_unreadable_tables_and_finds_orphan_keys(shop, store):
    with store.transaction() as txn:
        star_tables = write_order_star(txn, enrich_orders(shop))
        txn.replace(
            "dim_customer", star_tables["dim_customer"].filter("country = 'UK'")
        )
        txn.replace_tables(
            {"orders_enriched": enrich_orders(shop), "_system": shop.orders}
        )
    # Deliberately corrupt the Parquet files to make the table unreadable.
    for path in Path(store.root, "orders_enriched").rglob("*.parquet"):
        path.write_text("spoilt")

    audit = migration.audit_warehouse(store.latest())
    metrics = {(table, item): value for table, item, value, _ in listed(audit)}
    assert metrics["orders_enriched", "row_count"] == migration.UNREADABLE_COUNT
    assert metrics["revenue_by_category", "row_count"] == migration.UNREADABLE_COUNT
    assert metrics["fact_orders", "orphan_customer_key"] == 1
    assert metrics["all", "row_count"] == 4 + 2 + 3
    assert ("_system", "row_count") not in metrics
    self_comparison = migration.compare_audits(audit, audit, ["table_name", "item"])
    assert set(listed(self_comparison, "outcome")) == {"same"}


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    for table, column, non_null_count, estimate, ratio in listed(
        queries.approx_unique_profile(spark, data_dir)
    ):
        values = [
            row[column]
            for row in read_records(data_dir, table)
            if row[column] is not None
        ]
        assert estimate <= non_null_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)
        assert ratio == (estimate / non_null_count if non_null_count else None)


def test_approx_distinct_counts_are_within_tolerance_at_high_cardinality(spark):
    df = spark.range(1_000_000, numPartitions=4).selectExpr("id % 400000 AS key")
    estimates = listed(estimate_distinct(df, ["key"]), "approx_distinct")
    assert estimates == [pytest.approx(400_000, rel=0.03)]


def test_table_statistics_match_file_metadata(spark, data_dir):
    statistics = {
        name: rest for name, *rest in listed(queries.table_statistics(spark, data_dir))
    }
    assert statistics.keys() == SOURCE_TABLES.keys()
    for name, (*counts, written_at) in statistics.items():
        path = Path(data_dir, f"{name}.parquet")
        footer = pq.ParquetFile(path)
        file_stat = path.stat()
        assert counts == [
            len(footer.schema_arrow),
            footer.metadata.num_rows,
            1,
            file_stat.st_size,
        ]
        assert abs(
            written_at - datetime.fromtimestamp(file_stat.st_mtime, UTC)
        ) < timedelta(seconds=1)


def test_compare_rows_handles_duplicate_and_null_keys(spark):
    def make_orders(*rows):
        row_dicts = (dict(order_id=key, status=status) for key, status in rows)
        return make_source_df(spark, "raw_orders", *row_dicts)

    before = make_orders((None, "a"), (1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, "a"))
    after = make_orders((None, "a"), (1, "b"), (1, "a"), (2, "a"), (2, None), (4, "a"))
    assert migration.compare_rows(before, before, "order_id").isEmpty()
    assert collect_sorted(migration.compare_rows(before, after, "order_id")) == [
        (2, "changed", ["status"]),
        (3, "only_before", []),
        (4, "only_after", []),
    ]
    with_duplicate = before.union(make_orders((None, "a")))
    assert collect_sorted(
        migration.compare_rows(before, with_duplicate, "order_id"), "order_id"
    ) == [None]
