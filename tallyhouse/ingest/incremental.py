"""Incremental loads based on a stored high watermark.

Rows and watermark are committed atomically, so retrying an interrupted run neither loses nor
duplicates rows. Late-arriving rows at or below the watermark are never loaded.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from tallyhouse.session import collect_single_row
from tallyhouse.sources.store import TableStore
from tallyhouse.warehouse.orders import exclude_cancelled

log = logging.getLogger(__name__)

EXTRACTED_ORDERS = "order_increments"
APPENDED_ORDERS = "orders_appended"


def extract_new_orders(raw_zone: TableStore, orders: DataFrame) -> int:
    """Extract orders placed after the watermark, advance it, and return the row count."""
    return _append_above_watermark(raw_zone, EXTRACTED_ORDERS, orders, "order_date")


def append_new_orders(store: TableStore, orders: DataFrame) -> int:
    """Append non-cancelled orders above the highest loaded ID and return the row count."""
    return _append_above_watermark(
        store, APPENDED_ORDERS, exclude_cancelled(orders), "order_id"
    )


def _append_above_watermark(
    store: TableStore, table: str, df: DataFrame, watermark_col: str
) -> int:
    with store.transaction() as txn:
        state = txn.progress.setdefault(table, {"runs": 0, "mark": None})
        state["runs"] += 1
        watermark = lit(state["mark"]).cast(df.schema[watermark_col].dataType)
        is_new = (
            isnotnull(watermark_col)
            if state["mark"] is None
            else col(watermark_col) > watermark
        )
        new_df = df.filter(is_new).withColumn("run_no", lit(state["runs"]))
        written_df = txn.append(table, new_df)

        row_count, max_value = collect_single_row(
            written_df.agg(count("*"), F.max(watermark_col))
        ).values()
        if row_count:
            state["mark"] = (
                max_value.isoformat() if isinstance(max_value, datetime) else max_value
            )
    log.info(
        "%s: run %d took %d rows, up to %s",
        table,
        state["runs"],
        row_count,
        state["mark"],
    )
    return row_count
