"""Order facts partitioned and clustered for data skipping on date range queries."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.functions.clock import date_key, utc_day, utc_month
from tallyhouse.operators.ordering import sort_rows
from tallyhouse.sources.store import TableStore
from tallyhouse.warehouse.orders import exclude_cancelled

CLUSTERED_FACTS = "fact_orders_clustered"


def write_clustered_facts(store: TableStore, orders: DataFrame) -> None:
    """Write non-cancelled orders partitioned by month and sorted by day, then customer."""
    facts = exclude_cancelled(orders).withColumns(
        {
            "date_key": date_key(utc_day("order_date")),
            "order_month": utc_month("order_date"),
        }
    )
    clustered = sort_rows(facts, "order_month", "date_key", "customer_id")
    store.replace(CLUSTERED_FACTS, clustered, "order_month", rebalance=False)


def read_date_range(store: TableStore, start_date: date, end_date: date) -> DataFrame:
    """Read the facts from `start_date` to `end_date`, inclusive.

    Partition pruning skips other months, and Parquet statistics skip other days.
    """
    partition_filter = col("order_month").between(start_date.replace(day=1), end_date)
    date_filter = col("date_key").between(
        date_key(lit(start_date)), date_key(lit(end_date))
    )
    return store.read(CLUSTERED_FACTS).filter(partition_filter & date_filter)
