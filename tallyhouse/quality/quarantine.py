"""Validate raw orders against the source database's constraints, and quarantine violations."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, isnotnull, isnull, lit, size

from tallyhouse.functions.text import true_condition_names
from tallyhouse.operators.joins import join_salted
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import Shop
from tallyhouse.warehouse.orders import ACTIVE_STATUSES, CANCELLED

log = logging.getLogger(__name__)

SCREENED_ORDERS_TABLE = "orders_screened"


def with_quarantine_reasons(shop: Shop) -> DataFrame:
    """Add a `reasons` column with the sorted names of all rules that each order violates."""
    id_counts = shop.orders.groupBy("order_id").count()
    duplicate_ids = materialize(
        id_counts.filter(col("count") > 1).select("order_id"), "repeated-ids"
    )
    flagged = shop.orders
    for key, lookup_df, flag in (
        ("order_id", duplicate_ids, "is_repeated"),
        ("customer_id", shop.customers, "has_customer"),
        ("product_id", shop.products, "has_product"),
    ):
        lookup_keys = lookup_df.select(key, lit(True).alias(flag))
        flagged = join_salted(
            flagged, lookup_keys, key, "left", like=shop.orders
        ).fillna({flag: False})

    def is_unmatched(key: str, flag: str) -> Column:
        return isnotnull(key) & ~col(flag)

    quantity = col("quantity")
    total = col("total_amount")
    rules = {
        "missing_value": greatest(*map(isnull, shop.orders.columns)),
        "duplicate_id": col("is_repeated"),
        "unknown_customer": is_unmatched("customer_id", "has_customer"),
        "unknown_product": is_unmatched("product_id", "has_product"),
        "bad_status": ~col("status").isin(*ACTIVE_STATUSES, CANCELLED),
        "negative_value": (quantity < 0) | (total < 0),
        "amount_mismatch": total != quantity * col("unit_price"),
    }
    return flagged.select(
        *shop.orders.columns, true_condition_names(rules).alias("reasons")
    )


def screen_orders(store: TableStore, shop: Shop) -> dict[str, int]:
    """Write the clean and quarantined orders, and return the quarantined row count per reason.

    Both are partitions of one table, so they are written in a single pass without a shuffle.
    """
    screened = with_quarantine_reasons(shop).withColumn(
        "is_clean", size("reasons") == 0
    )
    store.replace(SCREENED_ORDERS_TABLE, screened, "is_clean", rebalance=False)
    reasons = read_quarantined_orders(store).select(explode("reasons").alias("reason"))
    counts = dict(sorted(reasons.groupBy("reason").count().collect()))
    log.info("quarantined rows per reason: %s", counts)
    return counts


def read_clean_orders(store: TableStore) -> DataFrame:
    """Read the orders that passed every rule."""
    return (
        store.latest().read(SCREENED_ORDERS_TABLE, [True]).drop("is_clean", "reasons")
    )


def read_quarantined_orders(store: TableStore) -> DataFrame:
    """Read the orders that violated at least one rule, with their quarantine reasons."""
    return store.latest().read(SCREENED_ORDERS_TABLE, [False]).drop("is_clean")
