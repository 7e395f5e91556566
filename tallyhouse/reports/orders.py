"""Reports built directly on the source tables. Unmatched customers and products are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide

from tallyhouse.functions.clock import utc_day
from tallyhouse.operators.ordering import sort_rows
from tallyhouse.sources.tables import Shop
from tallyhouse.warehouse.orders import (
    OPEN_STATUSES,
    with_attributes,
    with_product,
    exclude_cancelled,
)
from tallyhouse.warehouse.revenue import roll_up_totals, aggregate_orders


def _sort_by_order_date(orders: DataFrame, shop: Shop, *columns: str) -> DataFrame:
    enriched_df = with_attributes(orders, shop, "inner").withColumnsRenamed(
        {
            "customer_name": "customer",
            "customer_email": "email",
            "product_name": "product",
        }
    )
    sorted_df = sort_rows(
        enriched_df.select(*columns, "order_date"), "order_date", "order_id"
    )
    return sorted_df.select(
        *columns, utc_day("order_date").cast("string").alias("order_day")
    )


def list_orders(shop: Shop) -> DataFrame:
    """List the orders of every status with their customer and product, oldest first."""
    detail_columns = ["quantity", "unit_price", "total_amount", "status"]
    return _sort_by_order_date(
        shop.orders,
        shop,
        "order_id",
        "customer",
        "product",
        "category",
        *detail_columns
    )


def list_open_orders(shop: Shop) -> DataFrame:
    """List the open orders with the customer email for notifications, oldest first."""
    orders = shop.orders.filter(col("status").isin(OPEN_STATUSES))
    return _sort_by_order_date(
        orders, shop, "order_id", "customer", "email", "product", "status"
    )


def known_category_revenue(shop: Shop) -> DataFrame:
    """Aggregate revenue by category for known products, with an unrounded average order value."""
    product_totals = aggregate_orders(exclude_cancelled(shop.orders), "product_id")
    return roll_up_totals(
        with_product(product_totals, shop.products, "inner"), "category"
    ).select(
        "category",
        "order_count",
        col("revenue").alias("total_revenue"),
        try_divide("revenue", "amount_count").cast("double").alias("avg_order_value"),
    )
