"""Full loads, backfills and gap detection for date-partitioned tables."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, date_add, date_sub, datediff, lead

from tallyhouse.errors import UsageError
from tallyhouse.functions.clock import DAY, days_between, within_days
from tallyhouse.sources.store import TableStore
from tallyhouse.warehouse.orders import get_revenue_orders

ORDERS_BY_DAY = "orders_by_day"


def load_orders_by_day(store: TableStore, orders: DataFrame) -> None:
    """Overwrite the whole table, partitioned by UTC order day."""
    store.replace(ORDERS_BY_DAY, get_revenue_orders(orders), "order_day")


def restate_days(
    store: TableStore,
    orders: DataFrame,
    first: date,
    end: date,
    days_per_commit: int = 31,
) -> None:
    """Overwrite the daily partitions in `[first, end)`, leaving other partitions unchanged.

    Each commit checkpoints progress, so repeating an interrupted call resumes the backfill.
    Repeating a completed call restates the whole range again.
    """
    if end < first or days_per_commit < 1:
        raise UsageError(
            f"cannot backfill {first} to {end} in steps of {days_per_commit} days"
        )
    checkpoint_key = f"backfill of {ORDERS_BY_DAY} from {first} to {end}"
    batch_start = date.fromisoformat(
        store.latest().progress.get(checkpoint_key, first.isoformat())
    )
    while batch_start < end:
        batch_end = min(batch_start + DAY * days_per_commit, end)
        batch_df = get_revenue_orders(orders).filter(
            within_days("order_date", batch_start, batch_end)
        )
        with store.transaction() as txn:
            txn.replace_partitions(
                ORDERS_BY_DAY,
                batch_df,
                "order_day",
                days_between(batch_start, batch_end),
            )
            txn.progress[checkpoint_key] = batch_end.isoformat()
            if batch_end == end:
                del txn.progress[checkpoint_key]
        batch_start = batch_end


def backfill_missing_days(
    store: TableStore, orders: DataFrame, first: date, end: date
) -> list[date]:
    """Load the missing daily partitions in `[first, end)` and return the dates that had orders."""
    with store.transaction() as txn:
        existing_dates = txn.days(ORDERS_BY_DAY)
        if missing_dates := sorted(set(days_between(first, end)) - set(existing_dates)):
            in_range = within_days(
                "order_date", missing_dates[0], missing_dates[-1] + DAY
            )
            backfill_df = get_revenue_orders(orders).filter(
                in_range & col("order_day").isin(missing_dates)
            )
            txn.append(ORDERS_BY_DAY, backfill_df, "order_day")
        return sorted(set(txn.days(ORDERS_BY_DAY)) - set(existing_dates))


def missing_days(df: DataFrame, date_col: str) -> DataFrame:
    """Return each range of missing dates between a table's earliest and latest date."""
    dates = df.select(date_col).distinct()
    # The unpartitioned window sorts only one row per date, regardless of table size.
    next_date = lead(date_col).over(Window.orderBy(date_col))
    gaps = dates.select(
        date_add(date_col, 1).alias("gap_start"),
        date_sub(next_date, 1).alias("gap_end"),
        (datediff(next_date, date_col) - 1).alias("missing_days"),
    )
    return gaps.filter(col("missing_days") > 0)
