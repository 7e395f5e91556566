"""Pagination of enriched orders and lookups by order id."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    shiftright,
    struct,
    when,
)

from tallyhouse.errors import JobError, UsageError
from tallyhouse.operators.dedup import keep_last_per_key
from tallyhouse.operators.joins import join_salted
from tallyhouse.operators.ordering import nulls_last, with_running_totals
from tallyhouse.schemas import MONEY
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Shop
from tallyhouse.warehouse.orders import (
    enrich_orders,
    with_attributes,
    exclude_cancelled,
)

DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 200

# API routes as they appear in the request log.
PAGE_ROUTE = "/orders"
LOOKUP_ROUTE = "/orders/{order_id}"

# Columns of an order response. Sorting by all of them keeps pages from overlapping.
RESPONSE_COLUMNS = [
    "order_id",
    "customer_name",
    "country",
    "product_name",
    "category",
    "quantity",
    "total_amount",
    "status",
]

# Each pass splits the id range at each page boundary into 2**12 buckets, so six passes suffice.
_RANGE_BITS = 12

_VERSION_ORDER = [
    "load_date",
    "status",
    "total_amount",
    "quantity",
    "customer_id",
    "product_id",
]


@dataclass(frozen=True)
class _IdRange:
    """An inclusive id range from `low` to `high`. `before` is the number of preceding rows."""

    low: int
    high: int
    before: int

    def narrowed(
        self, row_index: int, buckets: Sequence[tuple[int, int, int]]
    ) -> "_IdRange":
        """Return the range containing `row_index`, given sorted (low, high, row count) buckets."""
        rows_before = self.before
        for low, high, row_count in (
            bucket for bucket in buckets if bucket[0] >= self.low
        ):
            if rows_before + row_count > row_index:
                return _IdRange(low, high, rows_before)
            rows_before += row_count
        raise JobError("the orders changed while a page was sought")


def get_page_from_source(
    shop: Shop, limit: int = DEFAULT_PAGE_SIZE, offset: int = 0
) -> DataFrame:
    """Return a page from the source tables, enriching only the orders in the page's id range."""
    orders = exclude_cancelled(shop.orders)
    return get_page_by_offset(
        orders, limit, offset, lambda df: enrich_orders(shop.with_orders(df))
    )


def get_page_by_offset(
    orders: DataFrame,
    limit: int = DEFAULT_PAGE_SIZE,
    offset: int = 0,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return up to `limit` enriched orders after `offset`, sorted by id, with their `position`.

    The page's id range is found by counting ids, so only rows in that range are sorted, whatever
    the offset. Ids can be heavily skewed, so even that sort avoids running in a single task.
    """
    if not 1 <= limit <= MAX_PAGE_SIZE or offset < 0:
        raise UsageError(f"limit must be 1 to {MAX_PAGE_SIZE} and offset at least 0")
    page_filter, rows_before = _build_id_range_filter(
        orders.select("order_id"), offset, offset + limit - 1
    )
    counts_df = materialize(
        enrich(orders.filter(page_filter)).groupBy(*RESPONSE_COLUMNS).count(),
        "page-rows",
    )
    cumulative_df = with_running_totals(
        counts_df, [], nulls_last(*RESPONSE_COLUMNS), {"through": col("count")}
    )
    last_position = col("through") + rows_before
    start = greatest(last_position - col("count") + 1, lit(offset + 1))
    end = least(last_position, lit(offset + limit))
    positions = explode(sequence(start, end)).alias("position")
    return (
        cumulative_df.filter(start <= end)
        .select(positions, *RESPONSE_COLUMNS)
        .orderBy("position")
        .limit(limit)
    )


def get_page_after_id(
    enriched_df: DataFrame, last_id: int, limit: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the page after `last_id` using keyset pagination, which is stable across reloads.

    Rows with the same id are never split across pages, so a page can exceed `limit`.
    """
    if not 1 <= limit <= MAX_PAGE_SIZE:
        raise UsageError(f"limit must be 1 to {MAX_PAGE_SIZE}")
    remaining_df = enriched_df.filter(col("order_id") > last_id).select(
        *RESPONSE_COLUMNS
    )
    (end_id,) = (
        remaining_df.orderBy("order_id").limit(limit).agg(F.max("order_id")).first()
    )
    return remaining_df.filter(col("order_id") <= lit(end_id)).orderBy(
        *map(asc_nulls_last, RESPONSE_COLUMNS)
    )


def _build_id_range_filter(
    ids_df: DataFrame, first_index: int, last_index: int
) -> tuple[Column, int]:
    """Return an id filter covering a zero-based row range, and the row count before those ids."""
    key = col("order_id")
    count, min_id, max_id = ids_df.agg(F.count(key), F.min(key), F.max(key)).first()
    if first_index >= count:
        return key.isNull(), count

    row_indexes = first_index, min(last_index, count - 1)
    start = end = _IdRange(min_id, max_id, 0)
    while width := max(start.high - start.low, end.high - end.low):
        in_boundary_range = key.between(start.low, start.high) | key.between(
            end.low, end.high
        )
        bucket_id = shiftright(key, max(width.bit_length() - _RANGE_BITS, 0))
        buckets_df = (
            ids_df.filter(in_boundary_range)
            .groupBy(bucket_id)
            .agg(F.min(key), F.max(key), F.count(key))
        )
        buckets = sorted(row[1:] for row in buckets_df.collect())
        start, end = (
            id_range.narrowed(index, buckets)
            for id_range, index in zip((start, end), row_indexes)
        )
    return (
        key.between(start.low, end.high) | (key.isNull() & lit(last_index >= count)),
        start.before,
    )


def get_first_row_per_order(
    enriched_df: DataFrame, requested_df: DataFrame
) -> DataFrame:
    """Return the first row, in page sort order, for each requested `order_id` that exists."""
    ids_df = requested_df.select("order_id").dropna().distinct()
    matched_df = join_salted(
        enriched_df.select(*RESPONSE_COLUMNS).dropna(subset="order_id"),
        ids_df,
        "order_id",
        "semi",
    )
    first_row = min_by(
        struct(*RESPONSE_COLUMNS), struct(*nulls_last(*RESPONSE_COLUMNS))
    )
    return (
        matched_df.groupBy("order_id").agg(first_row.alias("first")).select("first.*")
    )


def answer_requests(enriched_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Build the response to each distinct logged first-page or order lookup request.

    Returns each response's `http_status`, `row_count`, `answer_amount` and last row.
    """
    distinct_requests = requests.select("request_id", "endpoint", "order_id").distinct()
    page_summary = get_page_by_offset(enriched_df).agg(
        F.count("*").alias("row_count"),
        F.sum("total_amount").alias("amount"),
        *(max_by(column, "position").alias(column) for column in RESPONSE_COLUMNS),
    )
    response = (
        materialize(page_summary, "first-page")
        .select(struct("*"))
        .scalar()
        .alias("answer")
    )
    page_responses = distinct_requests.filter(col("endpoint") == PAGE_ROUTE).select(
        "request_id", response
    )
    page_responses = page_responses.select(
        "request_id", lit(200).alias("http_status"), "answer.*"
    )

    is_lookup = col("endpoint") == LOOKUP_ROUTE
    is_found = isnotnull("row")
    lookup_requests = requests.filter(is_lookup)
    matched_df = get_first_row_per_order(enriched_df, lookup_requests).select(
        "order_id", struct(*RESPONSE_COLUMNS).alias("row")
    )
    status = when(is_found, 200).otherwise(404)
    lookup_responses = join_salted(
        distinct_requests.filter(is_lookup),
        matched_df,
        "order_id",
        "left",
        like=lookup_requests,
    ).select("request_id", status, is_found.cast("int"), "row.total_amount", "row.*")

    metrics = col("row_count").cast("int"), col("amount").cast(MONEY).alias(
        "answer_amount"
    )
    return page_responses.union(lookup_responses).select(
        "request_id", "http_status", *metrics, *RESPONSE_COLUMNS
    )


def look_up_orders(shop: Shop, requested_df: DataFrame) -> DataFrame:
    """Return a `found` flag and the latest non-cancelled version for each distinct requested id."""
    ids_df = requested_df.select("order_id").filter(isnotnull("order_id")).distinct()
    versions = exclude_cancelled(shop.orders).select("order_id", *_VERSION_ORDER)
    versions = join_salted(versions, ids_df, "order_id", "left_semi")
    latest_df = materialize(
        keep_last_per_key(versions, ["order_id"], _VERSION_ORDER), "newest"
    )
    return ids_df.join(with_attributes(latest_df, shop), "order_id", "left").select(
        "order_id", isnotnull("status").alias("found"), *RESPONSE_COLUMNS[1:]
    )
