"""Revenue rankings and breakdowns by category, customer and country.

These reports label missing attributes 'Unknown', matching the star schema. They run on the source
tables, or on a stored star schema through `tallyhouse.warehouse.star.read_star_as_shop`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    greatest,
    lit,
    rank,
    row_number,
    when,
)

from tallyhouse.errors import UsageError
from tallyhouse.functions.measures import money_sum
from tallyhouse.functions.text import UNKNOWN
from tallyhouse.operators.joins import join_salted
from tallyhouse.operators.ordering import with_rank
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Shop
from tallyhouse.warehouse.orders import (
    select_product_attributes,
    with_customer,
    exclude_cancelled,
)
from tallyhouse.warehouse.revenue import (
    aggregate_by_customer,
    mean_order_amount,
    aggregate_by_product,
    roll_up_totals,
    aggregate_orders,
)

REVENUE_PER_BAR_UNIT = 200


def _aggregate_totals(subtotals: DataFrame, *keys: str) -> DataFrame:
    return roll_up_totals(subtotals.fillna(UNKNOWN, list(keys)), *keys)


def rank_categories(shop: Shop) -> DataFrame:
    """Rank categories by revenue. Their count doesn't grow with orders, so a global window is safe."""
    return _aggregate_totals(aggregate_by_product(shop), "category").select(
        "category",
        "order_count",
        col("revenue").alias("total_revenue"),
        mean_order_amount().alias("avg_order"),
        rank()
        .over(Window.orderBy(desc("revenue")))
        .cast("bigint")
        .alias("revenue_rank"),
    )


def rank_customers(shop: Shop) -> DataFrame:
    """Rank all customers by total spend."""
    totals = _aggregate_totals(
        aggregate_by_customer(shop), "customer_name", "country"
    ).select(
        "customer_name", "country", "order_count", col("revenue").alias("total_spend")
    )
    return with_rank(materialize(totals, "spend"), "total_spend", "spend_rank")


def _category_country_totals(shop: Shop) -> DataFrame:
    products = select_product_attributes(shop.products)
    orders = join_salted(exclude_cancelled(shop.orders), products, "product_id", "left")
    subtotals = with_customer(
        aggregate_orders(orders, "customer_id", "category"), shop.customers
    )
    return _aggregate_totals(subtotals, "category", "country")


def heatmap(shop: Shop) -> DataFrame:
    """Aggregate revenue by category and country, with bar length and rank within the category."""
    bar_length = greatest(floor(col("revenue") / REVENUE_PER_BAR_UNIT), lit(0))
    category_window = Window.partitionBy("category").orderBy(desc("revenue"), "country")
    return _category_country_totals(shop).select(
        "category",
        "country",
        "order_count",
        "revenue",
        mean_order_amount().alias("avg_order"),
        bar_length.cast("bigint").alias("bar_length"),
        row_number().over(category_window).alias("place"),
    )


def country_pivot(shop: Shop, countries: Sequence[str]) -> DataFrame:
    """Pivot category revenue into one column per given country, one for all others, and a total."""
    country = col("country")
    conditions = [(code.lower(), country == code) for code in countries]
    conditions += [("other", ~country.isin(*countries)), ("total", lit(True))]
    if len(dict(conditions)) < len(conditions):
        raise UsageError(
            f"the countries {list(countries)} give two columns the same name"
        )

    def sum_revenue_if(name: str, condition: Column) -> Column:
        return money_sum(when(condition, col("revenue"))).alias(f"revenue_{name}")

    return (
        _category_country_totals(shop)
        .groupBy("category")
        .agg(*(sum_revenue_if(*c) for c in conditions))
    )


def status_shares(orders: DataFrame) -> DataFrame:
    """Count non-cancelled orders by status, with each status's percentage of the total."""
    counts = (
        exclude_cancelled(orders).groupBy("status").agg(count("*").alias("order_count"))
    )
    total = counts.agg(F.sum("order_count")).scalar()
    share = (col("order_count") * 100).cast("decimal(18,0)") / total
    return counts.withColumn("pct", F.round(share, 1).cast("decimal(4,1)"))
