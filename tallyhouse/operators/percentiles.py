"""Percentile calculations over raw values and cumulative histogram buckets."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lag, when

from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.sources.scratch import materialize


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's `value_count` and linearly interpolated percentiles of a non-null column.

    Spark's `percentile` buffers an entire group in one task's memory. To avoid that, this counts
    each distinct value, derives positions from a running count, and keeps only the required ones.
    """
    counts = materialize(df.groupBy(*group_cols, value_col).count(), "value-counts")
    cumulative_df = with_running_totals(
        counts,
        group_cols,
        [col(value_col)],
        {"_through": col("count")},
        {"value_count": "_through"},
    )

    def value_at(position: Column) -> Column:
        return F.min(when(position < col("_through"), col(value_col)))

    def interpolate(quantile: float) -> Column:
        position = (col("value_count") - 1) * quantile
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return cumulative_df.groupBy(*group_cols, "value_count").agg(
        *(interpolate(quantile).alias(name) for name, quantile in quantiles.items())
    )


def histogram_quantile(
    buckets: DataFrame,
    group_cols: Sequence[str],
    bound_col: str,
    count_col: str,
    quantile: float,
) -> DataFrame:
    """Estimate a quantile from cumulative histogram buckets, given one row per group and bucket.

    Returns `total` and `estimate` for each group with observations. Missed scrapes can produce
    non-monotonic counts, so a running maximum is applied first. The estimate is interpolated within
    its bucket; for the unbounded bucket, the last finite bound is returned.
    """
    bound_window = Window.partitionBy(*group_cols).orderBy(bound_col)
    monotonic_df = buckets.select(
        *group_cols,
        bound_col,
        F.max(count_col).over(bound_window).alias("_count"),
        F.max(count_col).over(Window.partitionBy(*group_cols)).alias("total"),
    )
    lagged_df = monotonic_df.withColumns(
        {
            "_bound_before": lag(bound_col, 1, 0.0).over(bound_window),
            "_count_before": lag("_count", 1, 0.0).over(bound_window),
        }
    )
    target_rank = col("total") * quantile
    lower = col("_bound_before")
    upper = col(bound_col)
    lower_count = col("_count_before")
    upper_count = col("_count")
    estimate = when(F.abs(upper) == math.inf, lower).otherwise(
        lower
        + (upper - lower) * (target_rank - lower_count) / (upper_count - lower_count)
    )
    contains_quantile = (lower_count < target_rank) & (target_rank <= upper_count)
    return lagged_df.filter((col("total") > 0) & contains_quantile).select(
        *group_cols, "total", estimate.alias("estimate")
    )
