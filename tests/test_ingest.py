"""Tests that interrupted, repeated and out-of-order loads give the same result as a clean run."""

from datetime import date
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import lit

from tallyhouse.defaults import JUNE_FIRST, MAY_FIRST, RUN_DATE
from tallyhouse.errors import UsageError
from tallyhouse.ingest import backfill, incremental, merges, order_files
from tallyhouse.ingest.extract import extract_shop
from tallyhouse.operators.loads import split_incremental_loads
from tallyhouse.sources.raw_zone import RawDay
from tallyhouse.sources.tables import read_table
from tallyhouse.sql_specs import load_sql_spec
from tests.compare import assert_matches_sql
from tests.rows import collect_sorted, make_source_df, listed, stopped_at_commit


def test_extract_detects_mismatch_between_source_and_written_files(
    spark, shop, tmp_path
):
    reads = {name: iter([df, df]) for name, df in shop.tables().items()}
    reads["raw_orders"] = iter([shop.orders, shop.orders.replace("pending", "shipped")])
    changing_source = MagicMock(read=lambda name: next(reads[name]))

    report = extract_shop(changing_source, RawDay(spark, str(tmp_path), RUN_DATE))
    mismatch_counts = dict(listed(report, "table_name", "differing_rows"))
    assert mismatch_counts == {"raw_orders": 2, "shop_customers": 0, "shop_products": 0}


@pytest.mark.parametrize(
    ("load", "table", "runs"),
    [
        (incremental.extract_new_orders, incremental.EXTRACTED_ORDERS, [1, 1, 1, 2, 2]),
        (incremental.append_new_orders, incremental.APPENDED_ORDERS, [1, 1, 1, 2]),
    ],
    ids=["by time", "by id"],
)
def test_interrupted_incremental_load_writes_rows_exactly_once(
    shop, store, load, table, runs
):
    assert load(store, shop.orders.filter("order_id <= 3")) == 3
    initial_dirs = store.latest().folders(table)
    with stopped_at_commit():
        load(store, shop.orders)

    assert load(store, shop.orders) == runs.count(2)
    assert load(store, shop.orders) == 0
    assert listed(store.read(table).orderBy("order_id"), "run_no") == runs
    assert set(initial_dirs) <= set(store.latest().folders(table))


def test_interrupted_backfill_resumes_with_remaining_days(shop, store):
    def with_quantity(quantity):
        return shop.orders.withColumn("quantity", lit(quantity))

    backfill.load_orders_by_day(store, with_quantity(0))
    backfill_kwargs = dict(first=JUNE_FIRST, end=date(2025, 6, 4), days_per_commit=2)
    with stopped_at_commit(2):
        backfill.restate_days(store, with_quantity(1), **backfill_kwargs)
    backfill.restate_days(store, with_quantity(2), **backfill_kwargs)

    stored_orders = store.read(backfill.ORDERS_BY_DAY)
    assert collect_sorted(stored_orders, "order_id", "quantity") == [
        (1, 0),
        (2, 1),
        (3, 1),
        (5, 2),
    ]


def test_backfill_clears_partitions_with_no_source_orders(shop, store):
    backfill.load_orders_by_day(store, shop.orders)
    backfill.restate_days(
        store, shop.orders.filter("order_id = 5"), JUNE_FIRST, RUN_DATE
    )
    assert collect_sorted(store.read(backfill.ORDERS_BY_DAY), "order_id") == [1, 5]


def test_backfill_missing_days_skips_existing_partitions(shop, store):
    backfill.load_orders_by_day(store, shop.orders.filter("order_id = 2"))
    backfilled_days = backfill.backfill_missing_days(
        store, shop.orders, MAY_FIRST, RUN_DATE
    )
    assert backfilled_days == [date(2025, 5, 30), date(2025, 6, 3)]
    assert backfill.backfill_missing_days(store, shop.orders, MAY_FIRST, RUN_DATE) == []
    assert collect_sorted(store.read(backfill.ORDERS_BY_DAY), "order_id") == [1, 2, 5]


def test_backfill_rejects_reversed_date_range(shop, store):
    with pytest.raises(UsageError):
        backfill.restate_days(store, shop.orders, RUN_DATE, JUNE_FIRST)


def test_upsert_is_idempotent_and_handles_out_of_order_batches(spark, odd_dir, store):
    orders = read_table(spark, odd_dir, "raw_orders")
    oldest, middle, newest = split_incremental_loads(orders, [MAY_FIRST, JUNE_FIRST])
    for batch in (newest, oldest, middle, oldest):
        merges.upsert_orders(store, batch)

    assert_matches_sql(
        merges.read_current_orders(store), load_sql_spec("orders_upsert"), odd_dir
    )
    assert collect_sorted(store.read(merges.ORDERS_WITHOUT_ID)) == collect_sorted(
        orders.filter("order_id IS NULL")
    )


def test_daily_refresh_recomputes_only_days_in_batch(shop, store):
    merges.refresh_daily_orders(store, shop.orders, shop.orders)
    duplicated_orders = shop.orders.union(shop.orders)
    batch = shop.orders.filter("order_id IN (1, 5)")
    for _ in range(2):
        merges.refresh_daily_orders(store, duplicated_orders, batch)

    summary = store.read(merges.DAILY_ORDERS).orderBy("order_day")
    assert listed(summary, "order_count", "customer_count") == [(2, 1), (2, 2), (2, 1)]


def test_order_file_ingest_reports_counts_and_overwrites_only_its_load_date(
    spark, store
):
    def make_lines_df(load_date, *lines):
        numbered_lines = enumerate([order_files.HEADER, *lines], start=1)
        rows = (
            dict(file_id=1, line_no=n, load_date=load_date, line=line)
            for n, line in numbered_lines
        )
        return make_source_df(spark, "order_csv_lines", *rows)

    # The malformed lines are intentional test data.
    lines_df = make_lines_df(MAY_FIRST, "1,x,y,,,,,", "cut,off").union(
        make_lines_df(JUNE_FIRST, "2,,,,,,,", "?")
    )
    counts = order_files.ingest_order_files(store, lines_df)
    assert counts == {"typed_lines": 2, "rejected_lines": 2, "nulled_cells": 2}

    order_files.ingest_order_files(store, make_lines_df(JUNE_FIRST, "3,,,,,,,"))
    assert collect_sorted(store.read(order_files.FILE_ORDERS), "order_id") == [1, 3]
    assert listed(store.read(order_files.REJECTED_LINES)) == [
        (1, 3, MAY_FIRST, "cut,off")
    ]
