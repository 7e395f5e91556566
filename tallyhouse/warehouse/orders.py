"""Orders joined with their customer and product. Nearly every other table derives from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower

from tallyhouse.functions.clock import utc_day
from tallyhouse.functions.text import coalesce_unknown
from tallyhouse.operators.joins import join_salted
from tallyhouse.sources.tables import Shop

# Order statuses, in lifecycle order.
OPEN_STATUSES = ["pending", "shipped"]
ACTIVE_STATUSES = [*OPEN_STATUSES, "delivered"]
CANCELLED = "cancelled"

ORDER_DETAIL_COLUMNS = [
    "quantity",
    "unit_price",
    "total_amount",
    "status",
    "order_date",
]


def exclude_cancelled(orders: DataFrame, keep_null_status: bool = False) -> DataFrame:
    """Filter out orders whose status is exactly 'cancelled' or, by default, null."""
    status = col("status")
    return orders.filter(
        ~status.eqNullSafe(CANCELLED) if keep_null_status else status != CANCELLED
    )


def get_revenue_orders(orders: DataFrame) -> DataFrame:
    """Return non-cancelled orders with a non-null `order_date`, adding its UTC date as `order_day`."""
    revenue_orders = exclude_cancelled(orders).filter(col("order_date").isNotNull())
    return revenue_orders.withColumn("order_day", utc_day("order_date"))


def select_customer_attributes(customers: DataFrame) -> DataFrame:
    renamed_columns = col("name").alias("customer_name"), col("email").alias(
        "customer_email"
    )
    return customers.select("customer_id", *renamed_columns, "country")


def select_product_attributes(products: DataFrame) -> DataFrame:
    return products.select("product_id", col("name").alias("product_name"), "category")


def with_customer(
    totals: DataFrame, customers: DataFrame, how: str = "left"
) -> DataFrame:
    """Add `customer_name`, `customer_email` and `country` to totals per `customer_id`."""
    return totals.join(select_customer_attributes(customers), "customer_id", how)


def with_product(
    totals: DataFrame, products: DataFrame, how: str = "left"
) -> DataFrame:
    """Add `product_name` and `category` to totals per `product_id`."""
    return totals.join(select_product_attributes(products), "product_id", how)


def with_attributes(orders: DataFrame, shop: Shop, how: str = "left") -> DataFrame:
    """Add customer and product attributes to individual orders, using salted joins to handle skew."""
    orders_with_customer = join_salted(
        orders, select_customer_attributes(shop.customers), "customer_id", how
    )
    return join_salted(
        orders_with_customer,
        select_product_attributes(shop.products),
        "product_id",
        how,
        like=orders,
    )


def enrich_orders(
    shop: Shop, keep_null_status: bool = False, further: Sequence[str] = ()
) -> DataFrame:
    """Return `orders_enriched`: non-cancelled orders with attributes in place of foreign keys.

    Orders with no matching customer or product are kept with null attributes. `further` lists
    additional order columns to include.
    """
    return with_attributes(
        exclude_cancelled(shop.orders, keep_null_status), shop
    ).select(
        "order_id",
        "customer_name",
        "customer_email",
        "country",
        "product_name",
        "category",
        *ORDER_DETAIL_COLUMNS,
        *further,
    )


def stage_orders(enriched: DataFrame) -> DataFrame:
    """Clean enriched orders for the marts.

    Drop the email column and rows with a null `order_id`, and normalize country, status and date.
    """
    normalized_columns = {
        "country": coalesce_unknown("country"),
        "status": lower("status"),
        "order_date": utc_day("order_date"),
    }
    return (
        enriched.filter(col("order_id").isNotNull())
        .drop("customer_email")
        .withColumns(normalized_columns)
    )
