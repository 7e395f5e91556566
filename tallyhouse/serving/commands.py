"""Serving commands."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.serving import orders
from tallyhouse.serving.access import DEFAULT_ROW_LIMIT, Workspace
from tallyhouse.serving.cache import Cache, CacheAccessLog, build_revenue_entries
from tallyhouse.session import create_small_df
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import ParquetFolder
from tallyhouse.warehouse.revenue import sort_by_revenue_desc

_READ_LOG = "_cache_reads"


def load_cache(spark: SparkSession, warehouse: str, cache: str, now: datetime) -> None:
    """Load the warehouse's revenue tables into the cache with a 24-hour TTL."""
    snapshot = TableStore(spark, warehouse).latest()
    entries = build_revenue_entries(
        snapshot.read("revenue_by_category"), snapshot.read("revenue_by_customer")
    )
    Cache(TableStore(spark, cache)).put(entries, now)


def category_revenue(
    spark: SparkSession,
    warehouse: str,
    cache: str,
    now: datetime,
    read_log: str | None = None,
) -> DataFrame:
    """Return revenue per category from the cache, falling back to the warehouse on a miss."""
    revenue = TableStore(spark, warehouse).read("revenue_by_category")
    access_log = CacheAccessLog(spark, read_log or f"{warehouse}/{_READ_LOG}")
    return Cache(TableStore(spark, cache), access_log).category_revenue(revenue, now)


def cache_reads(
    spark: SparkSession, warehouse: str, read_log: str | None = None
) -> DataFrame:
    """Count cache hits and misses per day."""
    return (
        CacheAccessLog(spark, read_log or f"{warehouse}/{_READ_LOG}")
        .counts()
        .orderBy("day", "result")
    )


def customer_revenue(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return revenue per customer, highest first."""
    return sort_by_revenue_desc(
        TableStore(spark, warehouse).read("revenue_by_customer")
    )


def _read_enriched_orders(spark: SparkSession, warehouse: str) -> DataFrame:
    return TableStore(spark, warehouse).read("orders_enriched")


def page(
    spark: SparkSession,
    warehouse: str,
    limit: int = orders.DEFAULT_PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return a page of the warehouse's enriched orders using limit/offset pagination."""
    return orders.get_page_by_offset(
        _read_enriched_orders(spark, warehouse), limit, offset
    )


def next_page(
    spark: SparkSession,
    warehouse: str,
    last_id: int,
    limit: int = orders.DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return the page of the warehouse's enriched orders after `last_id` (keyset pagination)."""
    return orders.get_page_after_id(
        _read_enriched_orders(spark, warehouse), last_id, limit
    )


def look_up(spark: SparkSession, warehouse: str, order_ids: Sequence[int]) -> DataFrame:
    """Look up orders in the warehouse by id."""
    requested_ids = create_small_df(
        spark, [(order_id,) for order_id in set(order_ids)], "order_id bigint"
    )
    matched = orders.get_first_row_per_order(
        _read_enriched_orders(spark, warehouse), requested_ids
    ).withColumn("found", lit(True))
    return (
        requested_ids.join(matched, "order_id", "left")
        .fillna({"found": False})
        .orderBy("order_id")
    )


def _build_workspace(
    spark: SparkSession, data_dir: str, as_of: date, warehouse: str | None
) -> Workspace:
    snapshot = TableStore(spark, warehouse).latest() if warehouse else None
    return Workspace(ParquetFolder(spark, data_dir), as_of, snapshot)


def tables(
    spark: SparkSession, data_dir: str, run_date: date, warehouse: str | None = None
) -> str:
    """List the tables that `select` and `sql` can read, grouped by schema."""
    tables_by_schema = _build_workspace(
        spark, data_dir, run_date, warehouse
    ).list_tables()
    return "\n".join(
        f"{schema}: {', '.join(names)}" for schema, names in tables_by_schema.items()
    )


def select(
    spark: SparkSession,
    data_dir: str,
    table: str,
    run_date: date,
    warehouse: str | None = None,
    columns: Sequence[str] = (),
    where: str | None = None,
    limit: int = DEFAULT_ROW_LIMIT,
) -> DataFrame:
    """Select columns from a table with an optional filter. A limit of 0 disables the row limit."""
    workspace = _build_workspace(spark, data_dir, run_date, warehouse)
    return workspace.select(table, columns, where, limit or None)


def sql(
    spark: SparkSession,
    data_dir: str,
    text: str,
    run_date: date,
    warehouse: str | None = None,
) -> DataFrame:
    """Run a SQL query over the source tables, models and warehouse tables."""
    return _build_workspace(spark, data_dir, run_date, warehouse).query(text)
