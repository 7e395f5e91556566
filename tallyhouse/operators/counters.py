"""Compute increases of scraped monotonic counters, which reset to zero on restart."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, max_by, min_by, when

from tallyhouse.functions.clock import timestamp_lit
from tallyhouse.functions.measures import is_finite
from tallyhouse.operators.dedup import keep_last_per_key


def counter_increases(
    samples: DataFrame,
    series_keys: Sequence[str],
    time_col: str,
    value_col: str,
    period: Column,
) -> DataFrame:
    """Return the `increase` per series and `period`, omitting periods where it is undefined.

    Each sample contributes its delta from the previous one, or its own value after a counter reset.
    The first sample of a series contributes nothing. Non-finite samples are dropped, and duplicate
    timestamps keep the maximum value. `period` must be a non-decreasing function of `time_col`.

    Deltas are computed within each period, then across periods using their first and last values,
    so no task has to sort the full history of a series.
    """
    deduped_samples = (
        samples.filter(is_finite(value_col))
        .groupBy(*series_keys, time_col)
        .agg(F.max(value_col).alias(value_col))
        .withColumn("period", period)
    )
    period_window = Window.partitionBy(*series_keys, "period").orderBy(time_col)
    period_stats = (
        deduped_samples.withColumn(
            "_step",
            _reset_aware_increase(lag(value_col).over(period_window), col(value_col)),
        )
        .groupBy(*series_keys, "period")
        .agg(
            F.sum("_step").alias("_within"),
            min_by(value_col, time_col).alias("_first"),
            max_by(value_col, time_col).alias("_last"),
        )
    )
    previous_value = lag("_last").over(
        Window.partitionBy(*series_keys).orderBy("period")
    )
    boundary_increase = _reset_aware_increase(previous_value, col("_first"))
    increase = coalesce(
        boundary_increase + col("_within"), boundary_increase, "_within"
    )
    return period_stats.select(
        *series_keys, "period", increase.alias("increase")
    ).dropna(subset="increase")


def select_range_samples(
    samples: DataFrame,
    series_keys: Sequence[str],
    time_col: str,
    value_col: str,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Select the samples needed to compute increases over the range (`start`, `end`].

    Keeps the samples in the range plus each series' latest earlier sample, so a long history is
    reduced map-side instead of being shuffled.
    """
    valid_samples = samples.filter(
        is_finite(value_col) & (col(time_col) <= timestamp_lit(end))
    )
    in_range = col(time_col) > timestamp_lit(start)
    baseline_samples = keep_last_per_key(
        valid_samples.filter(~in_range), series_keys, [time_col, value_col]
    )
    return valid_samples.filter(in_range).unionByName(baseline_samples)


def _reset_aware_increase(previous: Column, current: Column) -> Column:
    return when(current < previous, current).otherwise(current - previous)
