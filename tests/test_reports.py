"""Tests for report values on a small, hand-checkable dataset and for report sort order."""

from decimal import Decimal

import pytest

from tallyhouse.errors import UsageError
from tallyhouse.reports import queries, rankings, trends
from tallyhouse.sensors.queries import readings_per_sensor
from tallyhouse.warehouse.orders import enrich_orders
from tallyhouse.warehouse.queries import revenue_by_category, revenue_by_customer
from tallyhouse.warehouse.star import load_order_star, read_star_as_shop
from tests.rows import collect_sorted, listed


def test_heatmap_matches_between_source_tables_and_star_schema(shop, store):
    load_order_star(store, enrich_orders(shop))
    expected = [
        ("Garden Tools", "NL", 1, Decimal("400.50"), Decimal("400.50"), 2, 1),
        ("Garden Tools", "UK", 1, Decimal("45.00"), Decimal("45.00"), 0, 2),
        ("Kitchen", "UK", 2, Decimal("45.00"), Decimal("22.50"), 0, 1),
    ]
    assert collect_sorted(rankings.heatmap(shop)) == expected
    assert (
        collect_sorted(rankings.heatmap(read_star_as_shop(store.latest()))) == expected
    )


def test_customers_with_equal_spend_share_a_rank(shop):
    ranks = collect_sorted(rankings.rank_customers(shop), "spend_rank", "customer_name")
    assert ranks == [(1, "Bo Park"), (2, "Ann Lee"), (2, "Cy Diaz")]


def test_pivot_has_one_column_per_selected_country(shop):
    pivot = rankings.country_pivot(shop, ["NL"])
    assert pivot.columns == ["category", "revenue_nl", "revenue_other", "revenue_total"]
    assert collect_sorted(pivot) == [
        ("Garden Tools", 400.5, 45, 445.5),
        ("Kitchen", None, 45, 45),
    ]
    with pytest.raises(UsageError):
        rankings.country_pivot(shop, ["NL", "nl"])


def test_calendar_includes_days_without_revenue(shop):
    calendar = trends.calendar_revenue(shop.orders)
    assert collect_sorted(calendar, "date_key", "day_of_week", "running_revenue") == [
        (20250530, 5, 30),
        (20250531, 6, 30),
        (20250601, 7, 445.5),
        (20250602, 1, 445.5),
        (20250603, 2, 490.5),
    ]


@pytest.mark.parametrize(
    ("report", "column", "descending"),
    [
        (queries.order_list, "order_day", False),
        (queries.open_orders, "order_day", False),
        (revenue_by_customer, "total_revenue", True),
        (revenue_by_category, "total_revenue", True),
        (readings_per_sensor, "reading_count", True),
    ],
)
def test_report_rows_are_sorted(spark, sample_dir, report, column, descending):
    values = [
        value
        for value in listed(report(spark, sample_dir), column)
        if value is not None
    ]
    assert len(set(values)) > 1
    assert values == sorted(values, reverse=descending)
