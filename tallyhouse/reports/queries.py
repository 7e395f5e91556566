"""Business reports run on a folder of source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.summary import report_row_counts, row_counts
from tallyhouse.reports import orders, rankings, trends
from tallyhouse.sources.tables import read_shop, read_table


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the shop's three source tables."""
    return row_counts(read_shop(spark, data_dir).tables())


def order_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all orders with their customer and product, oldest first, and log table row counts.

    Includes every status, but only orders whose customer and product both exist.
    """
    shop = read_shop(spark, data_dir)
    report_row_counts(shop.tables())
    return orders.list_orders(shop)


def open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending and shipped orders with the customer email for notifications, oldest first.

    Raw rows are not deduplicated, so a later version of an order doesn't close an earlier one.
    """
    return orders.list_open_orders(read_shop(spark, data_dir))


def source_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by category for known products, with an unrounded average order value.

    This matches what analysts get from the source database, and is used to reconcile the
    warehouse.
    """
    return orders.known_category_revenue(read_shop(spark, data_dir))


def category_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the product categories by revenue.

    Ties share a rank and leave a gap. Orders without a category are grouped under 'Unknown'.
    """
    return rankings.rank_categories(read_shop(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by their spend.

    Returns one row per name and country, with no limit. Ties share a rank and leave a gap.
    """
    return rankings.rank_customers(read_shop(spark, data_dir))


def category_country_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by category and country, with each cell's rank and chart bar.

    `place` is the rank within the category, by descending revenue. A bar has one unit per 200 of
    revenue, rounded down.
    """
    return rankings.heatmap(read_shop(spark, data_dir))


def category_country_pivot(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] = ("UK", "IE", "NL", "ES", "IS"),
) -> DataFrame:
    """Pivot revenue into one row per category and one column per selected country.

    All other countries are grouped into one extra column, and the last column is the total. Cells
    with no amounts are null.
    """
    return rankings.country_pivot(read_shop(spark, data_dir), countries)


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-cancelled orders by status, with each status's percentage of the total.

    Statuses are matched exactly, so misspellings appear separately. Each percentage is rounded
    independently to one decimal place.
    """
    return rankings.status_shares(read_table(spark, data_dir, "raw_orders"))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category, with the month-over-month change.

    Months without orders have no row, and the comparison skips them.
    """
    return trends.monthly_trend(read_shop(spark, data_dir))


def running_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the running total of its customer's spend.

    Orders from the same checkout share a timestamp, so they have the same running total. Orders
    without a customer or a timestamp are excluded.
    """
    return trends.running_spend(read_table(spark, data_dir, "raw_orders"))


def date_spine_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and cumulative revenue for every calendar day, with or without orders.

    The date spine runs from the first order to the last. Days without orders are zero-filled so
    that charts don't interpolate across them.
    """
    return trends.calendar_revenue(read_table(spark, data_dir, "raw_orders"))
