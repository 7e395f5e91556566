"""Revenue aggregates, and the three warehouse tables that the daily jobs rebuild.

Revenue is aggregated in two stages. Partial aggregates hold only counts and sums, so they can be
computed per ID before any join. This avoids skew: a customer with a third of all orders becomes one
row. The partial aggregates are then rolled up to each report's grouping keys.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from tallyhouse.functions.measures import money_mean, money_sum
from tallyhouse.operators.ordering import sort_rows
from tallyhouse.sources.store import Transaction
from tallyhouse.sources.tables import Shop
from tallyhouse.warehouse.orders import with_customer, with_product, exclude_cancelled

REVENUE_KEYS = {
    "revenue_by_customer": ["customer_name", "country"],
    "revenue_by_category": ["category"],
}


def aggregate_orders(orders: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rows, non-null order IDs and non-null amounts per key, and sum the amounts."""
    return orders.groupBy(*keys).agg(
        count("*").alias("row_count"),
        count("order_id").alias("order_count"),
        count("total_amount").alias("amount_count"),
        money_sum("total_amount").alias("revenue"),
    )


def roll_up_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll partial aggregates up to a coarser grain."""
    counts = (
        F.sum(column).alias(column)
        for column in ("row_count", "order_count", "amount_count")
    )
    return totals.groupBy(*keys).agg(*counts, money_sum("revenue").alias("revenue"))


def mean_order_amount() -> Column:
    """Return the mean order amount from aggregated totals, rounded to cents."""
    return money_mean("revenue", "amount_count")


def aggregate_by_customer(shop: Shop) -> DataFrame:
    """Aggregate non-cancelled orders by customer, and join the customer attributes."""
    return with_customer(
        aggregate_orders(exclude_cancelled(shop.orders), "customer_id"), shop.customers
    )


def aggregate_by_product(shop: Shop, *extra_keys: Column) -> DataFrame:
    """Aggregate non-cancelled orders by product, and join the product attributes."""
    totals = aggregate_orders(exclude_cancelled(shop.orders), "product_id", *extra_keys)
    return with_product(totals, shop.products)


def build_revenue_table(
    totals: DataFrame, keys: Sequence[str], as_of: date
) -> DataFrame:
    """Roll totals up into a revenue table. Null keys form groups, so no orders are dropped."""
    return roll_up_totals(totals, *keys).select(
        *keys,
        "order_count",
        col("revenue").alias("total_revenue"),
        mean_order_amount().alias("avg_order_value"),
        lit(as_of).alias("as_of_date"),
    )


def customer_revenue(shop: Shop, as_of: date) -> DataFrame:
    """Compute `revenue_by_customer` directly from the source tables."""
    return build_revenue_table(
        aggregate_by_customer(shop), REVENUE_KEYS["revenue_by_customer"], as_of
    )


def category_revenue(shop: Shop, as_of: date) -> DataFrame:
    """Compute `revenue_by_category` directly from the source tables."""
    return build_revenue_table(
        aggregate_by_product(shop), REVENUE_KEYS["revenue_by_category"], as_of
    )


def sort_by_revenue_desc(revenue_df: DataFrame) -> DataFrame:
    """Sort a revenue table by `total_revenue` in descending order."""
    return sort_rows(revenue_df, desc("total_revenue"))


def rebuild_warehouse(
    txn: Transaction, enriched: DataFrame, as_of: date, keep_null_groups: bool = True
) -> dict[str, DataFrame]:
    """Overwrite `orders_enriched` and both revenue tables, and return the three stored tables.

    The revenue tables are computed from the materialized orders, so the joins run only once.
    """
    stored_orders = txn.replace("orders_enriched", enriched)
    revenue_tables = {}
    for name, keys in REVENUE_KEYS.items():
        orders = (
            stored_orders if keep_null_groups else stored_orders.dropna(subset=keys)
        )
        revenue_tables[name] = build_revenue_table(
            aggregate_orders(orders, *keys), keys, as_of
        )
    return {"orders_enriched": stored_orders, **txn.replace_tables(revenue_tables)}
