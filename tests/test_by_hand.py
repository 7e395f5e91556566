"""Query tests on small datasets with hand-computed results, covering nulls, ties and boundaries."""

import math
from datetime import date, timedelta

import pytest

from tallyhouse.cli import get_all_queries
from tallyhouse.defaults import NOW
from tallyhouse.schemas import SOURCE_TABLES
from tests.rows import at, collect_sorted, write_tables

ONE_MICROSECOND = timedelta(microseconds=1)


def table(columns, *rows, **defaults):
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


def day(day_of_month, month=6):
    return date(2025, month, day_of_month)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query by name on the given tables. All other source tables are empty."""

    def run_query(name, **tables):
        query = next(query for query in get_all_queries() if query.__name__ == name)
        return query(
            spark, write_tables(tmp_path, dict.fromkeys(SOURCE_TABLES, []) | tables)
        )

    return run_query


def test_monthly_trend_compares_with_previous_month_with_orders(run):
    timestamps = [
        at("2025-02-01") - ONE_MICROSECOND,
        at("2025-02-01"),
        at("2025-05-09"),
        None,
    ]
    orders = table(
        "order_date total_amount", *zip(timestamps, [None, -50, 25, 999]), status="x"
    )
    assert collect_sorted(run("monthly_revenue_trend", raw_orders=orders)) == [
        ("Unknown", day(1, 1), 0, None, None, None, None),
        ("Unknown", day(1, 2), -50, day(1, 1), 0, -50, None),
        ("Unknown", day(1, 5), 25, day(1, 2), -50, 75, 150),
    ]


def test_snapshot_diff_compares_consecutive_snapshots(run):
    rows = [(1, None, day(1)), (1, None, day(3)), (1, None, day(3)), (1, "", day(9))]
    snapshots = table(
        "customer_id name load_date", *rows, (2, "a", day(1)), (2, "a", day(9))
    )
    assert collect_sorted(run("snapshot_diff", customer_snapshots=snapshots)) == [
        (day(3), 2, day(1), "removed", []),
        (day(9), 1, day(3), "changed", ["name"]),
        (day(9), 2, day(3), "added", []),
    ]


def test_point_in_time_join_uses_country_as_of_order_date(run):
    rows = [(1, "UK", day(2)), (1, "UK", day(2)), (1, "NL", day(5)), (2, "IS", day(8))]
    timestamps = [
        at("2025-06-01"),
        at("2025-06-05") - ONE_MICROSECOND,
        at("2025-06-05"),
        at("2025-06-09"),
    ]
    order_rows = zip(timestamps, [1, 2, None, 8])
    orders = table("order_date total_amount", *order_rows, status="x", customer_id=1)
    snapshots = table("customer_id country load_date", *rows)
    assert collect_sorted(
        run("orders_point_in_time", raw_orders=orders, customer_snapshots=snapshots)
    ) == [
        (day(1), "NL", 1, None),
        (day(1), "UK", 1, 2),
        (day(1), "Unknown", 2, 9),
    ]


def test_missing_partitions_are_limited_to_each_tables_date_range(run):
    orders = table("load_date", *zip([day(29, 5), day(2), day(2), day(3), day(5)]))
    gaps = run(
        "missing_partitions",
        raw_orders=orders,
        customer_snapshots=[{"load_date": day(20)}],
    )
    assert collect_sorted(gaps) == [
        ("raw_orders", day(30, 5), day(1), 3),
        ("raw_orders", day(4), day(4), 1),
    ]


def test_duplicate_order_ids_distinguishes_duplicates_from_versions(run):
    rows = [(1, None, day(1)), (1, None, day(4)), (2, "a", day(2)), (2, "A", day(2))]
    orders = table(
        "order_id status load_date", *rows, (3, "a", day(1)), *[(None, "a", day(1))] * 2
    )
    assert collect_sorted(run("duplicate_order_ids", raw_orders=orders)) == [
        (1, 2, 1, day(1), day(4)),
        (2, 2, 2, day(2), day(2)),
    ]


def test_null_profile_does_not_count_blanks_or_placeholders_as_null(run):
    profile = run(
        "null_profile", shop_customers=table("name", *zip([None, "", " ", "Unknown"]))
    )
    assert collect_sorted(profile.filter("column_name = 'name'")) == [
        ("shop_customers", "name", 4, 1, 0.25),
        ("shop_products", "name", 0, 0, None),
    ]


def test_extended_expectations_handle_boundary_values(run):
    customers = table(
        "email country", ("a+b@c.de", "UK"), ("a@c.de\n", "UKK"), (None, "ÜK")
    )
    orders = table("order_id", *zip([*range(19), 0, None]), load_date=day(2))
    orders[0]["order_date"], orders[1]["order_date"] = (
        at("2025-06-02"),
        at("2025-06-02") - ONE_MICROSECOND,
    )
    assert collect_sorted(
        run("extended_expectations", shop_customers=customers, raw_orders=orders)
    ) == [
        ("country_pattern", 3, 1, 1 / 3, False),
        ("email_pattern", 2, 1, 0.5, False),
        ("landed_after_order", 2, 1, 0.5, False),
        ("name_unique_ratio", 0, 0, None, True),
        ("order_id_unique_ratio", 20, 19, 0.95, True),
    ]


def test_source_revenue_excludes_unmatched_products_and_keeps_null_categories(run):
    rows = [
        (1, 1, 5, "x"),
        (None, 1, -4, "Cancelled"),
        (2, 1, None, "x"),
        (3, 1, 9, "cancelled"),
    ]
    rows += [(4, 1, 9, None), (5, 2, None, "x"), (6, 3, 9, "x"), (7, None, 9, "x")]
    orders = table("order_id product_id total_amount status", *rows)
    products = table("product_id category", (1, None), (2, "Toys"))
    revenue = run("source_category_revenue", raw_orders=orders, shop_products=products)
    assert collect_sorted(revenue) == [(None, 2, 1, 0.5), ("Toys", 1, None, None)]


def test_latest_readings_breaks_ties_by_highest_id(run):
    rows = [
        (0, None, NOW + ONE_MICROSECOND),
        *((n, "a", NOW) for n in range(1, 7)),
        (7, "A", NOW - ONE_MICROSECOND),
    ]
    latest = run(
        "latest_readings",
        sensor_readings=table("reading_id sensor_id event_time", *rows),
    )
    ranks = collect_sorted(latest, "reading_id", "sensor_position", "overall_position")
    sensor_a_ranks = [(2, 5, None), (3, 4, 5), (4, 3, 4), (5, 2, 3), (6, 1, 2)]
    assert ranks == [(0, 1, 1), *sensor_a_ranks, (7, 1, None)]


def test_last_hour_window_includes_start_and_excludes_end(run):
    start = NOW - timedelta(hours=1)
    rows = [
        (start - ONE_MICROSECOND, 50),
        (start, -999),
        (NOW - ONE_MICROSECOND, 1),
        (NOW, 50),
    ]
    rows += [(start, value) for value in (None, math.nan, math.inf)]
    readings = table("event_time temperature", *rows)
    assert collect_sorted(
        run("mean_temperature_last_hour", sensor_readings=readings)
    ) == [(None, 2, -499)]


def test_anomalies_exceed_three_stddevs_with_outlier_included_in_stats(run):
    # A single outlier among n identical values is sqrt(n) standard deviations from the overall mean.
    rows = (
        [("far", 0)] * 16
        + [("far", -17), ("far", math.nan)]
        + [("near", 0)] * 8
        + [("near", 9)]
    )
    rows += [(None, 0)] * 16 + [(None, 17)] + [("stuck", 0.1)] * 20
    anomalies = run(
        "reading_anomalies", sensor_readings=table("sensor_id temperature", *rows)
    )
    assert collect_sorted(anomalies.drop("reading_id", "event_time")) == [
        pytest.approx(("far", -17, -1, 4, -4))
    ]


def test_daily_mean_uses_raw_readings_not_hourly_means(run):
    timestamps = [
        at("2025-06-01"),
        at("2025-06-01T01:00") - ONE_MICROSECOND,
        at("2025-06-01T01:00"),
        NOW,
    ]
    readings = table("event_time humidity", *zip(timestamps, [1, 3, 8, math.nan]))
    series = run("readings_downsample", sensor_readings=readings).drop(
        "sensor_id", "location"
    )
    assert collect_sorted(series) == [
        ("day", "humidity", timestamps[0], 3, 1, 8, 4),
        ("hour", "humidity", timestamps[0], 2, 1, 3, 2),
        ("hour", "humidity", timestamps[2], 1, 8, 8, 8),
    ]


def test_dashboard_counters_handle_resets_and_window_bounds(run):
    def make_samples(metric_name, status, values_by_age):
        rows = (
            (NOW - timedelta(minutes=age), value)
            for age, value in values_by_age.items()
        )
        labels = dict(metric_name=metric_name, status=status, instance="a")
        return table("scraped_at sample_value", *rows, **labels)

    hits = {70: 1, 60: 5, 30: 9, 20: math.nan, 0: 2, -1: 50}
    samples = make_samples("api_cache_hits_total", None, hits)
    samples += make_samples("api_cache_misses_total", None, {10: 7})
    for status in ("503", "5000", "200"):
        samples += make_samples("api_requests_total", status, {9: 0, 5: 10, 4: 13})
    assert collect_sorted(run("dashboard_counters", metric_samples=samples)) == [
        ("a", 4 + 2, 0, 3)
    ]


def test_lineage_run_summary_deduplicates_runs(run):
    step = dict(source_id=1, target_id=2, process_name="load", process_type="export")
    runs = table(
        "records_in executed_at",
        (None, NOW),
        (None, NOW),
        (5, NOW - ONE_MICROSECOND),
        **step
    )
    datasets = table("dataset_id name", (1, "raw"))
    summary = run("lineage_run_summary", lineage_runs=runs, catalog_datasets=datasets)
    assert collect_sorted(summary) == [
        (1, 2, "load", "export", "raw", None, 2, 5, None, NOW)
    ]


def test_pii_audit_reports_only_flagged_columns(run):
    pii_column = dict(name="note", is_pii=True)
    columns = [
        None,
        dict(name="email", pii_type="email"),
        pii_column,
        dict(is_pii=False),
        pii_column,
    ]
    datasets = table(
        "dataset_id column_list", (1, columns), (2, None), name="t", tags=["pii"]
    )
    audit = run("pii_audit", catalog_datasets=datasets)
    assert collect_sorted(audit) == [
        (1, position, "t", None, None, "note", None) for position in (3, 5)
    ]


def test_order_lookup_breaks_ties_by_load_date_then_status_then_amount(run):
    rows = [(1, day(2), "a", 1), (1, day(1), "z", 9), (1, day(3), "cancelled", 9)]
    rows += [(2, day(1), "Z", 9), (2, day(1), "a", None), (2, day(1), "a", -1)]
    rows += [(3, day(1), None, 9)]
    orders = table("order_id load_date status total_amount", *rows)
    requests = table("order_id", *zip([1, 1, 2, 3, None]))
    result = run("order_lookup", raw_orders=orders, api_requests=requests)
    assert collect_sorted(result, "order_id", "found", "status", "total_amount") == [
        (1, True, "a", 1),
        (2, True, "a", -1),
        (3, False, None, None),
    ]
