"""Load the order feed into a staging table and merge it into the customer dimension."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from tallyhouse.functions.clock import timestamp_lit
from tallyhouse.operators.summary import report_row_counts
from tallyhouse.sources.store import TableStore

STAGED_ORDERS = "STG_ORDERS"
FEED_CUSTOMERS = "DIM_CUSTOMERS"


def prepare_for_staging(orders: DataFrame, loaded_at: datetime) -> DataFrame:
    """Uppercase the column names, and add a `LOADED_AT` timestamp column if it is missing."""
    staged = orders.toDF(*(column.upper() for column in orders.columns))
    if "LOADED_AT" in staged.columns:
        return staged
    return staged.withColumn("LOADED_AT", timestamp_lit(loaded_at))


def load_staging(store: TableStore, orders: DataFrame, loaded_at: datetime) -> int:
    """Overwrite the staging table with `orders`, and return the row count."""
    staged = prepare_for_staging(orders, loaded_at)
    return report_row_counts(store.replace_tables({STAGED_ORDERS: staged}))[
        STAGED_ORDERS
    ]


def merge_staged_customers(store: TableStore) -> None:
    """Insert staged customers with no current dimension row. Existing rows are never updated."""
    with store.transaction() as txn:
        first_orders = (
            txn.read(STAGED_ORDERS)
            .filter(col("CUSTOMER_ID").isNotNull())
            .groupBy(col("CUSTOMER_ID").alias("customer_id"))
            .agg(F.min("PROCESSED_TIMESTAMP").alias("join_date"))
        )
        if FEED_CUSTOMERS in txn:
            current_customers = txn.read(FEED_CUSTOMERS).filter("is_current")
            first_orders = first_orders.join(
                current_customers, "customer_id", "left_anti"
            )
        name = concat(lit("Customer_"), col("customer_id").cast("string"))
        new_customers = first_orders.select(
            "customer_id",
            name.alias("customer_name"),
            "join_date",
            lit(True).alias("is_current"),
        )
        txn.append(FEED_CUSTOMERS, new_customers)
