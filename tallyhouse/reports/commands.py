"""Business reports on a loaded star schema. Use `query` to run them on the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, repeat

from tallyhouse.operators.ordering import sort_rows
from tallyhouse.reports import rankings, trends
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import Shop
from tallyhouse.warehouse.star import read_star_as_shop

_MAX_BAR_WIDTH = 60


def _read_star_schema(spark: SparkSession, warehouse: str) -> Shop:
    return read_star_as_shop(TableStore(spark, warehouse).latest())


def categories(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank the categories by revenue."""
    return rankings.rank_categories(_read_star_schema(spark, warehouse)).orderBy(
        "revenue_rank"
    )


def customers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank the customers by their spend."""
    return sort_rows(
        rankings.rank_customers(_read_star_schema(spark, warehouse)), "spend_rank"
    )


def heatmap(spark: SparkSession, warehouse: str) -> DataFrame:
    """Chart the revenue of each category by country. Long bars are scaled down to fit a line."""
    cells = rankings.heatmap(_read_star_schema(spark, warehouse))
    scale = greatest(cells.agg(F.max("bar_length")).scalar() / _MAX_BAR_WIDTH, lit(1))
    bar = repeat(lit("█"), (col("bar_length") / scale).cast("int"))
    return cells.withColumn("bar", bar).orderBy("category", "place")


def statuses(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the fact table rows by status, with each status's percentage of the total."""
    return rankings.status_shares(_read_star_schema(spark, warehouse).orders).orderBy(
        desc("order_count")
    )


def months(spark: SparkSession, warehouse: str) -> DataFrame:
    """Show monthly revenue per category, with the month-over-month change."""
    return trends.monthly_trend(_read_star_schema(spark, warehouse)).orderBy(
        "category", "order_month"
    )
