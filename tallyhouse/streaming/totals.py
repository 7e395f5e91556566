"""Streaming aggregations: request metrics per minute, and revenue per category and day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.clock import MINUTE, utc_day, window_start
from tallyhouse.monitoring.requests import is_server_error
from tallyhouse.sources.changes import upsert_totals
from tallyhouse.sources.store import TableStore, Transaction
from tallyhouse.streaming.ledger import DeduplicatedTable
from tallyhouse.streaming.runner import exactly_once_sink
from tallyhouse.warehouse.orders import with_product, exclude_cancelled
from tallyhouse.warehouse.revenue import roll_up_totals, aggregate_orders

REQUEST_METRICS = "request_metrics"
CATEGORY_REVENUE = "category_revenue_by_day"
SEEN_REQUESTS = DeduplicatedTable(
    "seen_requests", ["request_id"], time="requested_at", day="request_day"
)


def request_metrics_sink(requests: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain request, server error and cache hit/miss counts per endpoint and minute.

    Each request is counted once in its event-time window, even if its log line is late or duplicated.
    """
    detail_columns = ["endpoint", "status", "cache_result"]
    group_keys = ["endpoint", "minute_start", SEEN_REQUESTS.day]
    derived_columns = {
        "requests_per_second": col("request_count") / MINUTE.total_seconds()
    }

    def write_batch(txn: Transaction, batch: DataFrame) -> None:
        new_requests = SEEN_REQUESTS.record(
            txn, SEEN_REQUESTS.unseen(txn, batch).distinct(), *detail_columns
        )
        totals = (
            new_requests.withColumn(
                "minute_start", window_start("requested_at", MINUTE)
            )
            .groupBy(*group_keys)
            .agg(
                count("*").alias("request_count"),
                count_if(is_server_error()).alias("server_errors"),
                count_if(col("cache_result") == "hit").alias("cache_hits"),
                count_if(col("cache_result") == "miss").alias("cache_misses"),
            )
        )
        upsert_totals(
            txn,
            REQUEST_METRICS,
            totals,
            group_keys,
            SEEN_REQUESTS.day,
            derived=derived_columns,
        )

    return exactly_once_sink(
        requests.select("request_id", "requested_at", *detail_columns),
        store,
        write_batch,
    )


def category_revenue_sink(
    orders: DataFrame, products: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Maintain revenue per category and day. Late-arriving orders count toward their order date."""
    group_keys = ["category", "order_day"]

    def write_batch(txn: Transaction, batch: DataFrame) -> None:
        product_totals = with_product(
            aggregate_orders(batch, "product_id", "order_day"), products
        )
        totals = roll_up_totals(product_totals, *group_keys).select(
            *group_keys, "order_count", col("revenue").alias("total_revenue")
        )
        upsert_totals(txn, CATEGORY_REVENUE, totals, group_keys)

    active_orders = exclude_cancelled(orders).select(
        "order_id",
        "product_id",
        "total_amount",
        utc_day("order_date").alias("order_day"),
    )
    return exactly_once_sink(active_orders, store, write_batch)
