"""Serving queries over a directory of source tables. Their cache is kept in scratch storage."""

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.defaults import JUNE_FIRST, NOW, RUN_DATE
from tallyhouse.functions.clock import HOUR, timestamp_lit, start_of_day
from tallyhouse.operators.joins import union_all
from tallyhouse.serving import cache, orders
from tallyhouse.serving.access import Workspace
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import ParquetFolder, read_shop, read_table
from tallyhouse.warehouse.orders import enrich_orders
from tallyhouse.warehouse.revenue import category_revenue, customer_revenue

log = logging.getLogger(__name__)

# Compares each category's revenue with the revenue lost to cancellations in each country.
CANCELLATION_REPORT = """
WITH cancellations AS (
    SELECT p.category, c.country, count(*) AS placed_orders,
           count_if(o.status = 'cancelled') AS cancelled_orders,
           sum(o.total_amount) FILTER (WHERE o.status = 'cancelled') AS lost_revenue
    FROM raw_orders o
    JOIN shop_products p USING (product_id)
    LEFT JOIN shop_customers c USING (customer_id)
    GROUP BY p.category, c.country
)
SELECT category, country, placed_orders, cancelled_orders,
       CAST(lost_revenue AS DECIMAL(18, 2)) AS lost_revenue, total_revenue AS category_revenue
FROM cancellations LEFT JOIN revenue_by_category USING (category)
"""


def orders_page(
    spark: SparkSession, data_dir: str, limit: int = 200, offset: int = 400
) -> DataFrame:
    """Return one page of enriched orders sorted by id, using limit/offset pagination.

    Ties on id are broken by the remaining columns, so pages never overlap. `position` is the
    row number across all pages.
    """
    return orders.get_page_from_source(read_shop(spark, data_dir), limit, offset)


def order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every order id in the API request log and flag whether it was found.

    Returns one row per id, with the latest non-cancelled version of the order.
    """
    requests = read_table(spark, data_dir, "api_requests")
    return orders.look_up_orders(read_shop(spark, data_dir), requests)


def serve_from_warehouse(
    spark: SparkSession,
    data_dir: str,
    reloaded_at: datetime = datetime(2025, 6, 30, 21, tzinfo=UTC),
) -> DataFrame:
    """Replay logged page and lookup requests against the warehouse as of each request's time.

    Before the reload, the warehouse has only orders loaded before that day; afterwards it has all
    orders. Returns one row per request, with the response's row count, amount and last row.
    """
    shop = read_shop(spark, data_dir)
    warehouse = TableStore.scratch(spark)
    requests = read_table(spark, data_dir, "api_requests")
    is_before_reload = col("requested_at") < timestamp_lit(reloaded_at)
    shop_before_reload = shop.with_orders(
        shop.orders.filter(col("load_date") < reloaded_at.date())
    )
    responses = []
    for snapshot, request_filter in (
        (shop_before_reload, is_before_reload),
        (shop, ~is_before_reload),
    ):
        enriched_df = warehouse.replace("orders_enriched", enrich_orders(snapshot))
        responses.append(
            orders.answer_requests(enriched_df, requests.filter(request_filter))
        )
    return union_all(responses)


def revenue_cache_load(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Write category and customer revenue to the cache and read the entries back by key prefix.

    Entries hold strings and have a 24-hour TTL. Keys are derived from the name alone, so similar
    names can collide, in which case only the entry with the lowest revenue is kept.
    """
    shop = read_shop(spark, data_dir)
    revenue_cache = cache.Cache(TableStore.scratch(spark))
    tables = category_revenue(shop, now.date()), customer_revenue(shop, now.date())
    revenue_cache.put(cache.build_revenue_entries(*tables), now)

    fields = col("fields")
    output_fields = [
        "country",
        "order_count",
        "total_revenue",
        "avg_order_value",
        "as_of_date",
    ]
    name_field_by_prefix = {
        cache.CATEGORY_PREFIX: "category",
        cache.CUSTOMER_PREFIX: "customer_name",
    }
    return union_all(
        revenue_cache.scan(prefix, now).select(
            "cache_key",
            fields[name_field].alias("name"),
            *(fields[field].alias(field) for field in output_fields),
            "expires_at",
        )
        for prefix, name_field in name_field_by_prefix.items()
    )


def cache_aside_read(
    spark: SparkSession,
    data_dir: str,
    filled_on: date = JUNE_FIRST,
    hours_later: Sequence[int] = (12, 36),
) -> DataFrame:
    """Warm the cache at the start of a day, then read category revenue at each hour offset.

    Each read returns all unexpired cache entries or falls back to the full table, never a mix.
    `served_from` records which source was used.
    """
    shop = read_shop(spark, data_dir)
    access_log = cache.CacheAccessLog(spark, new_scratch_path(spark, "reads"))
    revenue_cache = cache.Cache(TableStore.scratch(spark), access_log)
    snapshot = shop.with_orders(shop.orders.filter(col("load_date") < filled_on))
    entries = cache.build_category_entries(category_revenue(snapshot, filled_on))
    revenue_cache.put(entries, start_of_day(filled_on))

    revenue_df = category_revenue(shop, RUN_DATE)
    return union_all(
        revenue_cache.category_revenue(revenue_df, read_at).select(
            timestamp_lit(read_at).alias("read_at"), "*"
        )
        for read_at in (start_of_day(filled_on) + hours * HOUR for hours in hours_later)
    )


def table_select(
    spark: SparkSession,
    data_dir: str,
    table: str = "raw_orders",
    columns: Sequence[str] = (
        "order_id",
        "customer_id",
        "quantity",
        "total_amount",
        "status",
    ),
    where: str = "quantity > 2 AND total_amount < 500",
    limit: int | None = None,
) -> DataFrame:
    """Select the given columns from a table, filtered by a SQL predicate.

    Unknown tables and columns are rejected before any data is read.
    """
    workspace = Workspace(ParquetFolder(spark, data_dir), RUN_DATE)
    log.info("available tables: %s", workspace.list_tables())
    return workspace.select(table, columns, where, limit)


def adhoc_sql(
    spark: SparkSession, data_dir: str, sql: str = CANCELLATION_REPORT
) -> DataFrame:
    """Run ad hoc SQL against the source tables and warehouse models.

    The default query compares each category's cancellations per country with its revenue.
    """
    return Workspace(ParquetFolder(spark, data_dir), RUN_DATE).query(sql)
