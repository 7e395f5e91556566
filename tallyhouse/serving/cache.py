"""Key-value revenue cache with string fields, TTL expiry and cache-first reads."""

import json
from dataclasses import dataclass
from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit, map_from_arrays

from tallyhouse.errors import MissingInputError
from tallyhouse.functions.clock import timestamp_lit
from tallyhouse.functions.text import slug
from tallyhouse.operators.dedup import keep_first_per_key
from tallyhouse.schemas import MONEY
from tallyhouse.sources import files
from tallyhouse.sources.changes import expire_before, upsert
from tallyhouse.sources.store import TableStore
from tallyhouse.warehouse.revenue import sort_by_revenue_desc

ENTRIES_TABLE = "cache_entries"

CATEGORY_PREFIX = "revenue:category:"
CUSTOMER_PREFIX = "revenue:customer:"
TIME_TO_LIVE = timedelta(hours=24)

_CATEGORY_FIELDS = {
    "category": "string",
    "order_count": "bigint",
    "total_revenue": MONEY,
    "avg_order_value": MONEY,
}


def _build_entries(
    revenue: DataFrame, prefix: str, name_col: str, *tiebreakers: str
) -> DataFrame:
    """Build entries keyed by name only. On a key collision, keep the row with the lowest revenue."""
    keyed = revenue.dropna(subset=name_col).withColumn(
        "cache_key", concat(lit(prefix), slug(name_col))
    )
    deduplicated = keep_first_per_key(
        keyed, ["cache_key"], ["total_revenue", name_col, *tiebreakers]
    )
    string_values = array(*(col(column).cast("string") for column in revenue.columns))
    fields = map_from_arrays(lit(revenue.columns), string_values)
    return deduplicated.select("cache_key", fields.alias("fields"))


def build_category_entries(revenue_by_category: DataFrame) -> DataFrame:
    """Return one entry per category."""
    return _build_entries(revenue_by_category, CATEGORY_PREFIX, "category")


def build_customer_entries(revenue_by_customer: DataFrame) -> DataFrame:
    """Return one entry per customer name. Customers with the same name collide on one key."""
    return _build_entries(
        revenue_by_customer, CUSTOMER_PREFIX, "customer_name", "country"
    )


def build_revenue_entries(
    revenue_by_category: DataFrame, revenue_by_customer: DataFrame
) -> DataFrame:
    """Return the union of the category and customer entries."""
    return build_category_entries(revenue_by_category).unionByName(
        build_customer_entries(revenue_by_customer)
    )


@dataclass(frozen=True)
class CacheAccessLog:
    """Logs hits and misses to a JSON table outside the cache, so concurrent readers need no lock."""

    spark: SparkSession
    folder: str

    def record(self, result: str, now: datetime) -> None:
        """Log one cache read."""
        line = json.dumps({"result": result, "read_at": now.isoformat()})
        files.publish_text(
            self.spark, f"{self.folder}/day={now.date()}/{uuid4().hex}.json", line
        )

    def counts(self) -> DataFrame:
        """Count cache reads by day and result."""
        if not files.exists(self.spark, self.folder):
            raise MissingInputError(f"no reads were logged in {self.folder}")
        reads = self.spark.read.schema("result string, day date").json(self.folder)
        return reads.groupBy("day", "result").count()


@dataclass(frozen=True)
class Cache:
    """Table-backed cache of (`cache_key`, `fields`, `expires_at`). `reads` logs hits and misses."""

    store: TableStore
    reads: CacheAccessLog | None = None

    def put(
        self, entries: DataFrame, now: datetime, ttl: timedelta = TIME_TO_LIVE
    ) -> None:
        """Upsert entries by key, reset their TTL, and evict expired entries."""
        entries_with_expiry = entries.withColumn("expires_at", timestamp_lit(now + ttl))
        is_reload = ENTRIES_TABLE in self.store.latest()
        with self.store.transaction() as txn:
            upsert(txn, ENTRIES_TABLE, entries_with_expiry, ["cache_key"])
        if is_reload:
            expire_before(self.store, ENTRIES_TABLE, "expires_at", now)

    def scan(self, prefix: str, now: datetime) -> DataFrame:
        """Return the unexpired entries whose key starts with `prefix`."""
        is_unexpired = col("expires_at") > timestamp_lit(now)
        return self.store.read(ENTRIES_TABLE).filter(
            col("cache_key").startswith(prefix) & is_unexpired
        )

    def category_revenue(self, revenue: DataFrame, now: datetime) -> DataFrame:
        """Return category revenue from unexpired cache entries, falling back to `revenue`.

        A miss does not populate the cache; only the cache load job does.
        """
        is_hit = (
            ENTRIES_TABLE in self.store.latest()
            and not self.scan(CATEGORY_PREFIX, now).isEmpty()
        )
        if self.reads:
            self.reads.record("hit" if is_hit else "miss", now)
        if is_hit:
            typed_columns = {
                name: col("fields")[name].cast(dtype)
                for name, dtype in _CATEGORY_FIELDS.items()
            }
            revenue = self.scan(CATEGORY_PREFIX, now).withColumns(typed_columns)
        served_from = lit("cache" if is_hit else "table").alias("served_from")
        category_col, *measure_cols = _CATEGORY_FIELDS
        return sort_by_revenue_desc(
            revenue.select(category_col, served_from, *measure_cols)
        )
