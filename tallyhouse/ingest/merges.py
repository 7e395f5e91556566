"""Merge batches of landed orders into the current orders and daily summary tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, trunc

from tallyhouse.functions.clock import DAY, within_days
from tallyhouse.functions.measures import money_sum
from tallyhouse.operators.dedup import keep_last_per_key
from tallyhouse.session import run_concurrently
from tallyhouse.sources.changes import get_partition_values, upsert
from tallyhouse.sources.store import TableStore, Transaction
from tallyhouse.warehouse.orders import get_revenue_orders
from tallyhouse.warehouse.revenue import mean_order_amount

CURRENT_ORDERS = "orders_current"
ORDERS_WITHOUT_ID = "orders_without_id"
DAILY_ORDERS = "daily_orders"

# The latest load date takes precedence. The other columns are deterministic tie-breakers.
_VERSION_ORDER = [
    "load_date",
    "status",
    "order_date",
    "total_amount",
    "quantity",
    "unit_price",
    "customer_id",
    "product_id",
]


def upsert_orders(store: TableStore, batch_df: DataFrame) -> None:
    """Upsert a batch, keeping each order's latest version and quarantining rows with a null ID.

    The table is partitioned by load week, so a batch rewrites only the partitions containing its
    orders. Batches can be replayed or arrive out of order.
    """
    has_id = col("order_id").isNotNull()
    updates = batch_df.filter(has_id).withColumn(
        "load_week", trunc("load_date", "week")
    )

    def get_latest_versions(df: DataFrame) -> DataFrame:
        return keep_last_per_key(df, ["order_id"], _VERSION_ORDER)

    with store.transaction() as txn:
        run_concurrently(
            store.spark,
            lambda: upsert(
                txn,
                CURRENT_ORDERS,
                updates,
                ["order_id"],
                get_latest_versions,
                "load_week",
            ),
            lambda: _quarantine_rejects(txn, batch_df.filter(~has_id)),
        )


def _quarantine_rejects(txn: Transaction, rejected_df: DataFrame) -> None:
    if ORDERS_WITHOUT_ID in txn:
        rejected_df = rejected_df.exceptAll(txn.read(ORDERS_WITHOUT_ID))
    txn.append(ORDERS_WITHOUT_ID, rejected_df)


def read_current_orders(store: TableStore) -> DataFrame:
    """Read the latest version of every order."""
    return store.read(CURRENT_ORDERS).drop("load_week")


def aggregate_daily_orders(orders: DataFrame) -> DataFrame:
    """Compute order count, distinct customers, revenue and average order value per UTC day."""
    grouped = get_revenue_orders(orders).groupBy("order_day")
    return grouped.agg(
        count("order_id").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
        count("total_amount").alias("amount_count"),
        money_sum("total_amount").alias("revenue"),
    ).select(
        "order_day",
        "order_count",
        "customer_count",
        col("revenue").alias("total_revenue"),
        mean_order_amount().alias("avg_order_value"),
    )


def refresh_daily_orders(
    store: TableStore, all_orders: DataFrame, batch_df: DataFrame
) -> None:
    """Refresh the summary for the days affected by `batch_df`, the latest batch of `all_orders`.

    Distinct customer counts aren't additive, so affected days are recomputed from all their rows.
    This also makes the refresh idempotent.
    """
    affected_days = get_partition_values(get_revenue_orders(batch_df), "order_day")
    is_affected = col("order_day").isin(affected_days)
    if affected_days:
        all_orders = all_orders.filter(
            within_days("order_date", min(affected_days), max(affected_days) + DAY)
        )
    summary = aggregate_daily_orders(all_orders).filter(is_affected)
    with store.transaction() as txn:
        if DAILY_ORDERS in txn:
            summary = txn.read(DAILY_ORDERS).filter(~is_affected).unionByName(summary)
        txn.replace(DAILY_ORDERS, summary.hint("rebalance"))
