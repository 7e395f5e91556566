"""Pre- and post-migration audits and their reconciliation."""

import logging
from collections.abc import Sequence
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    when,
    xxhash64,
)

from tallyhouse.errors import MissingInputError
from tallyhouse.functions.clock import utc_day
from tallyhouse.functions.text import true_condition_names
from tallyhouse.operators.dedup import count_row_occurrences
from tallyhouse.operators.joins import union_all
from tallyhouse.quality.profiles import count_orphans
from tallyhouse.session import parallel_map, create_small_df
from tallyhouse.sources.store import Snapshot
from tallyhouse.sources.tables import Shop
from tallyhouse.warehouse.dimensions import DIM_CUSTOMER, DIM_PRODUCT
from tallyhouse.warehouse.revenue import REVENUE_KEYS
from tallyhouse.warehouse.star import FACT_ORDERS

log = logging.getLogger(__name__)

UNREADABLE_COUNT = -1

_EXPECTED_TABLES = {
    "orders_enriched",
    *REVENUE_KEYS,
    DIM_CUSTOMER.table,
    DIM_PRODUCT.table,
    FACT_ORDERS,
}
_NULL_CHECK_COLUMNS = ["order_id", "customer_key", "total_amount"]


def _to_audit_item(name: str, counts: DataFrame, column: str) -> DataFrame:
    return counts.select(lit(name).alias("item"), col(column).alias("value"))


def _count_rows_and_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    null_counts = (
        count_if(isnull(column)).alias(f"null_{column}") for column in columns
    )
    return df.agg(count("*").alias("row_count"), *null_counts).unpivot(
        [], None, "item", "value"
    )


def audit_warehouse(snapshot: Snapshot) -> DataFrame:
    """Count the columns and rows of every table, and the orphans and nulls in the fact table.

    A missing or unreadable table is reported as -1, is excluded from the 'all' total, and does
    not abort the audit. Each row also includes its table's last write time.
    """
    table_names = sorted(_EXPECTED_TABLES.union(snapshot.table_names()))
    table_metrics = parallel_map(
        snapshot.spark, lambda name: _audit_table(snapshot, name), table_names
    )
    rows = []
    for name, metrics in zip(table_names, table_metrics, strict=True):
        written_at = (
            datetime.fromisoformat(snapshot.entry(name).written_at)
            if name in snapshot
            else None
        )
        rows += [(name, metric, value, written_at) for metric, value in metrics.items()]
    total_rows = sum(
        metrics["row_count"]
        for metrics in table_metrics
        if metrics["row_count"] != UNREADABLE_COUNT
    )
    rows.append(("all", "row_count", total_rows, None))
    schema = "table_name string, item string, value bigint, last_written_at timestamp"
    return create_small_df(snapshot.spark, rows, schema)


def _audit_table(snapshot: Snapshot, name: str) -> dict[str, int]:
    dimensions = [DIM_CUSTOMER, DIM_PRODUCT] if name == FACT_ORDERS else []
    null_check_columns = _NULL_CHECK_COLUMNS if name == FACT_ORDERS else []
    metric_names = [
        "column_count",
        "row_count",
        *(f"null_{column}" for column in null_check_columns),
    ]
    metrics = dict.fromkeys(
        metric_names + [f"orphan_{dim.key}" for dim in dimensions], UNREADABLE_COUNT
    )
    try:
        df = snapshot.read(name)
        metrics.update(
            _count_rows_and_nulls(df, null_check_columns).collect(),
            column_count=len(df.columns),
        )
        for dim in dimensions:
            orphan_counts = count_orphans(
                df, dim.key, snapshot.read(dim.table).select(dim.key).distinct()
            )
            metrics[f"orphan_{dim.key}"] = orphan_counts.first().orphans
    except (MissingInputError, PySparkException, Py4JJavaError) as error:
        log.warning("cannot audit %s in full: %s", name, str(error).partition("\n")[0])
    return metrics


def audit_orders(shop: Shop) -> DataFrame:
    """Return audit metrics for raw orders: row, null and orphan counts, and rows per UTC day."""
    orders = shop.orders
    parent_tables = {"customer": shop.customers, "product": shop.products}
    orphan_metrics = (
        _to_audit_item(
            f"orphan_{name}", count_orphans(orders, f"{name}_id", parent_df), "orphans"
        )
        for name, parent_df in parent_tables.items()
    )
    daily_counts = (
        orders.dropna(subset="order_date")
        .groupBy(utc_day("order_date").alias("day"))
        .count()
    )
    daily_metrics = daily_counts.select(
        concat(lit("day_"), col("day").cast("string")).alias("item"),
        col("count").alias("value"),
    )
    return union_all(
        [_count_rows_and_nulls(orders, orders.columns), *orphan_metrics, daily_metrics]
    )


def compare_audits(
    before: DataFrame, after: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Full outer join two audits, and return the delta and outcome for each metric."""
    before_value = col("before_value")
    after_value = col("after_value")
    outcome = (
        when(after_value.isNull(), "only_before")
        .when(before_value.isNull(), "only_after")
        .when(before_value == after_value, "same")
        .otherwise("changed")
    )
    joined = before.select(*join_keys, col("value").alias("before_value")).join(
        after.select(*join_keys, col("value").alias("after_value")),
        list(join_keys),
        "full",
    )
    delta = coalesce(after_value, lit(0)) - coalesce(before_value, lit(0))
    return joined.withColumns({"delta": delta, "outcome": outcome})


def compare_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows differ between two tables. Keys may be duplicated or null.

    This verifies row-level equality, which matching audits do not guarantee. `outcome` is
    'only_before', 'only_after' or 'changed', and `changed_columns` lists the columns that differ
    for a changed key.
    """
    value_columns = [column for column in before.columns if column != key]
    count_diff = col("left_copies") - col("right_copies")
    in_before = F.max("left_copies") > 0
    in_after = F.max("right_copies") > 0
    outcome = (
        when(~in_after, "only_before")
        .when(~in_before, "only_after")
        .otherwise("changed")
    )

    def has_changed(column: str) -> Column:
        checksum_diff = F.sum(count_diff * xxhash64(column).cast("decimal(20,0)"))
        return in_before & in_after & (checksum_diff != 0)

    grouped = count_row_occurrences(before, after).groupBy(key)
    comparison = grouped.agg(
        outcome.alias("outcome"),
        true_condition_names(
            {column: has_changed(column) for column in value_columns}
        ).alias("changed_columns"),
        bool_or(count_diff != 0).alias("_differs"),
    )
    return comparison.filter("_differs").drop("_differs")
