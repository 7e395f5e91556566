"""Slowly changing dimensions (SCD) and versioned snapshots built from full customer master extracts.

An extract consists of all rows with the same `load_date`. There is at most one per day, so the list
of extract dates is small, as is each customer's history: one row per extract after deduplication.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    inline,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    size,
    struct,
    when,
)

from tallyhouse.errors import JobError
from tallyhouse.functions.clock import latest_on_or_before, start_of_day, utc_month
from tallyhouse.functions.text import true_condition_names, coalesce_unknown
from tallyhouse.sources.changes import get_partition_values, upsert
from tallyhouse.sources.store import Snapshot, TableStore
from tallyhouse.warehouse.orders import get_revenue_orders
from tallyhouse.warehouse.revenue import roll_up_totals, aggregate_orders

CUSTOMERS_LATEST = "customers_latest"
CUSTOMER_HISTORY = "customer_history"
CUSTOMER_VERSIONS = "customer_versions"

_TRACKED_COLUMNS = ["name", "email", "country"]
_VALUE_COLUMNS = [*_TRACKED_COLUMNS, "created_at"]


def merge_latest_values(store: TableStore, extracts: DataFrame) -> None:
    """Merge extracts into the dimension that keeps only each customer's newest values (type 1)."""
    updates = extracts.select(
        "customer_id",
        *_VALUE_COLUMNS,
        col("load_date").alias("first_seen"),
        col("load_date").alias("last_seen"),
    )

    def get_latest_records(df: DataFrame) -> DataFrame:
        merged = df.groupBy("customer_id").agg(
            F.max(struct("last_seen", *_VALUE_COLUMNS)).alias("newest"),
            F.min("first_seen").alias("first_seen"),
        )
        return merged.select("*", "newest.*").select(*updates.columns)

    with store.transaction() as txn:
        upsert(txn, CUSTOMERS_LATEST, updates, ["customer_id"], get_latest_records)


def merge_history(store: TableStore, extracts: DataFrame) -> None:
    """Merge extracts into the SCD Type 2 table of customer versions with validity dates.

    A version is closed by the first extract in which the customer has changed or is missing.
    Previously merged extracts are skipped. Closed versions are never rewritten.
    """
    with store.transaction() as txn:
        merged_dates = [
            date.fromisoformat(day) for day in txn.progress.get(CUSTOMER_HISTORY, [])
        ]
        new_dates = sorted(
            set(get_partition_values(extracts, "load_date")) - set(merged_dates)
        )
        if merged_dates and new_dates and new_dates[0] < merged_dates[-1]:
            raise JobError(
                f"extract {new_dates[0]} is older than {merged_dates[-1]}, which is merged already"
            )

        snapshot_rows = (
            extracts.filter(col("load_date").isin(new_dates))
            .select("customer_id", *_TRACKED_COLUMNS, "load_date")
            .distinct()
            .withColumn("valid_from", col("load_date"))
        )
        current_folders = []
        if merged_dates:
            snapshot_rows = snapshot_rows.unionByName(
                _history_to_snapshot_rows(txn.read(CUSTOMER_HISTORY), merged_dates[-1])
            )
            current_folders = txn.folders(CUSTOMER_HISTORY, [True])
        versions = _build_scd2_versions(snapshot_rows, merged_dates[-1:] + new_dates)
        txn.append(
            CUSTOMER_HISTORY,
            versions,
            "is_current",
            instead_of=current_folders,
            rebalance=False,
        )
        txn.progress[CUSTOMER_HISTORY] = [
            day.isoformat() for day in merged_dates + new_dates
        ]


def _history_to_snapshot_rows(history: DataFrame, last_merged_date: date) -> DataFrame:
    """Convert current versions to rows of the last merged extract.

    Closed versions get a null `load_date` and are included only to preserve version numbering.
    """
    load_date = when(col("is_current"), lit(last_merged_date)).alias("load_date")
    return history.select("customer_id", *_TRACKED_COLUMNS, load_date, "valid_from")


def _build_scd2_versions(
    snapshot_rows: DataFrame, extract_dates: Sequence[date]
) -> DataFrame:
    """Collapse unchanged rows from consecutive extracts into one version (gaps and islands)."""
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    tracked_values = struct(*_TRACKED_COLUMNS)
    is_consecutive = lag("next_date").over(customer_window) == col("load_date")
    is_same_version = is_consecutive & (
        lag(tracked_values).over(customer_window) == tracked_values
    )
    numbered = (
        snapshot_rows.withColumn("next_date", _extract_date_at_offset(extract_dates, 1))
        .withColumn("starts", when(is_same_version, 0).otherwise(1))
        .withColumn("version_no", F.sum("starts").over(customer_window).cast("int"))
    )
    versions = (
        numbered.filter(col("load_date").isNotNull())
        .groupBy("customer_id", "version_no", *_TRACKED_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("next_date", "load_date").alias("valid_to"),
        )
    )
    is_current = isnull("valid_to").alias("is_current")
    return versions.select(
        "customer_id",
        "valid_from",
        "valid_to",
        *_TRACKED_COLUMNS,
        "version_no",
        is_current,
    )


def _extract_date_at_offset(extract_dates: Sequence[date], offset: int) -> Column:
    """Return the extract date `offset` positions after a row's `load_date`, or null if out of range."""
    date_array = lit(list(extract_dates)).cast("array<date>")
    return get(
        date_array,
        (array_position(date_array, col("load_date")) - 1 + offset).cast("int"),
    )


def diff_extracts(extracts: DataFrame) -> DataFrame:
    """Return the customers added, removed or changed in each extract relative to the previous one."""
    extract_dates = sorted(get_partition_values(extracts, "load_date"))
    customer_window = Window.partitionBy("customer_id").orderBy("load_date")
    snapshot_rows = extracts.distinct().withColumns(
        {
            "previous_date": _extract_date_at_offset(extract_dates, -1),
            "next_date": _extract_date_at_offset(extract_dates, 1),
            "earlier": lag(struct("load_date", *_VALUE_COLUMNS)).over(customer_window),
            "next_seen": lead("load_date").over(customer_window),
        }
    )

    def build_change_record(
        date_column: str, previous_date_column: str, change_type: str, columns: Column
    ) -> Column:
        return struct(
            col(date_column).alias("load_date"),
            "customer_id",
            col(previous_date_column).alias("previous_date"),
            lit(change_type).alias("change"),
            columns.alias("changed_columns"),
        )

    changed_columns = true_condition_names(
        {c: ~col(c).eqNullSafe(col(f"earlier.{c}")) for c in _VALUE_COLUMNS}
    )
    missing_from_previous = ~col("previous_date").eqNullSafe(col("earlier.load_date"))
    missing_from_next = ~col("next_date").eqNullSafe(col("next_seen"))
    added = build_change_record(
        "load_date", "previous_date", "added", true_condition_names({})
    )
    changed = build_change_record(
        "load_date", "previous_date", "changed", changed_columns
    )
    removed = build_change_record(
        "next_date", "load_date", "removed", true_condition_names({})
    )
    changes = array(
        when(missing_from_previous, added).when(size(changed_columns) > 0, changed),
        when(missing_from_next, removed),
    )
    return snapshot_rows.select(inline(changes)).dropna(subset="previous_date")


def commit_versions(store: TableStore, extracts: DataFrame) -> None:
    """Append each new extract as an immutable version of the customer table."""
    with store.transaction() as txn:
        new_extracts = extracts.filter(
            ~col("load_date").isin(txn.days(CUSTOMER_VERSIONS))
        ).distinct()
        txn.append(
            CUSTOMER_VERSIONS,
            new_extracts.withColumnRenamed("load_date", "version_date"),
            "version_date",
        )


def read_customers_as_of(
    snapshot: Snapshot, as_of: datetime, inclusive: bool = True
) -> DataFrame:
    """Read the customer table as of a timestamp, or just before it if `inclusive` is false.

    A version takes effect at 00:00 UTC on its date. The result is empty before the first version.
    """
    version_dates = [
        day
        for day in snapshot.days(CUSTOMER_VERSIONS)
        if start_of_day(day) < as_of or (inclusive and start_of_day(day) == as_of)
    ]
    return snapshot.read(CUSTOMER_VERSIONS, version_dates[-1:]).select(
        "customer_id", "version_date", *_VALUE_COLUMNS
    )


def revenue_by_country_at_order_time(
    orders: DataFrame, extracts: DataFrame
) -> DataFrame:
    """Sum monthly revenue by the customer's country as of the order date.

    Each order is first mapped to the date of the extract in effect, which turns the point-in-time
    join into an equi-join.
    """
    effective_date = latest_on_or_before(
        col("order_day"), sorted(get_partition_values(extracts, "load_date"))
    )
    customer_totals = aggregate_orders(
        get_revenue_orders(orders),
        "customer_id",
        effective_date.alias("load_date"),
        utc_month("order_date").alias("order_month"),
    )
    countries = extracts.select("customer_id", "load_date", "country").distinct()
    totals_with_country = customer_totals.join(
        countries, ["customer_id", "load_date"], "left"
    )
    totals = roll_up_totals(
        totals_with_country, "order_month", coalesce_unknown("country").alias("country")
    )
    return totals.select("order_month", "country", "row_count", "revenue")
