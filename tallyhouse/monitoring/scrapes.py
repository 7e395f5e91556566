"""Dashboard metrics computed from counters scraped from the API instances."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnan,
    isnotnull,
    isnull,
    lead,
    unix_micros,
    when,
)

from tallyhouse.functions.clock import (
    HOUR,
    MINUTE,
    timestamp_lit,
    to_micros,
    window_start,
)
from tallyhouse.operators.counters import counter_increases, select_range_samples
from tallyhouse.operators.percentiles import histogram_quantile

# Metrics exposed by the API.
REQUESTS = "api_requests_total"
LATENCY_BUCKETS = "api_request_latency_seconds_bucket"
CACHE_HITS = "api_cache_hits_total"
CACHE_MISSES = "api_cache_misses_total"

SCRAPE_INTERVAL = timedelta(seconds=15)

_SERIES_KEYS = ["metric_name", "instance", "endpoint", "status", "le"]
_ERROR_LOOKBACK = 5 * MINUTE


def _compute_metric_increases(
    samples: DataFrame, metric_names: list[str], period: Column
) -> DataFrame:
    metric_samples = samples.filter(col("metric_name").isin(metric_names))
    return counter_increases(
        metric_samples, _SERIES_KEYS, "scraped_at", "sample_value", period
    )


def request_rate(samples: DataFrame) -> DataFrame:
    """Return each endpoint's requests per minute and per second, summed across instances."""
    return (
        _compute_metric_increases(
            samples, [REQUESTS], window_start("scraped_at", MINUTE)
        )
        .groupBy("endpoint", col("period").alias("minute_start"))
        .agg(F.sum("increase").alias("request_count"))
        .withColumn(
            "requests_per_second", col("request_count") / MINUTE.total_seconds()
        )
    )


def latency_quantile(
    samples: DataFrame, quantile: float, window_duration: timedelta
) -> DataFrame:
    """Estimate a latency quantile, as `seconds`, for each endpoint and window with requests."""
    bucket_samples = samples.filter(~isnan("le") & isnotnull("le"))
    buckets = (
        _compute_metric_increases(
            bucket_samples,
            [LATENCY_BUCKETS],
            window_start("scraped_at", window_duration),
        )
        .groupBy("endpoint", col("period").alias("window_start"), "le")
        .agg(F.sum("increase").alias("requests"))
    )
    group_cols = ["endpoint", "window_start"]
    estimates = histogram_quantile(buckets, group_cols, "le", "requests", quantile)
    return estimates.withColumnsRenamed(
        {"total": "request_count", "estimate": "seconds"}
    )


def compute_dashboard_metrics(samples: DataFrame, now: datetime) -> DataFrame:
    """Return each instance's cache hits and misses over the last hour, and its recent errors."""
    # Five-minute periods are indexed relative to now: 0 ends now, -1 ended five minutes ago.
    age_micros = to_micros(now) - unix_micros("scraped_at")
    period = -floor(age_micros / (_ERROR_LOOKBACK // timedelta(microseconds=1)))
    metric = col("metric_name")
    is_error = (metric == REQUESTS) & col("status").like("5__")
    counters = samples.filter(metric.isin(CACHE_HITS, CACHE_MISSES) | is_error)
    range_samples = select_range_samples(
        counters, _SERIES_KEYS, "scraped_at", "sample_value", now - HOUR, now
    )

    def sum_increases(metric_name: str, lookback: timedelta) -> Column:
        in_range = col("period") > -(lookback // _ERROR_LOOKBACK)
        return F.sum(when((metric == metric_name) & in_range, col("increase")))

    instance_metrics = (
        _compute_metric_increases(
            range_samples, [CACHE_HITS, CACHE_MISSES, REQUESTS], period
        )
        .groupBy("instance")
        .agg(
            sum_increases(CACHE_HITS, HOUR).alias("cache_hits_1h"),
            sum_increases(CACHE_MISSES, HOUR).alias("cache_misses_1h"),
            sum_increases(REQUESTS, _ERROR_LOOKBACK).alias("errors_5m"),
        )
    )
    return (
        samples.select("instance")
        .distinct()
        .join(instance_metrics, "instance", "left")
        .fillna(0.0)
    )


def find_scrape_gaps(
    samples: DataFrame, now: datetime, interval: timedelta = SCRAPE_INTERVAL
) -> DataFrame:
    """Find gaps of at least 1.5 scrape intervals in each instance's samples.

    A gap after an instance's last sample is flagged `is_open`, has no end and is measured to `now`.
    Samples are pre-aggregated to one row per instance and interval, regardless of series count.
    """
    scrapes = samples.groupBy("instance", window_start("scraped_at", interval)).agg(
        F.min("scraped_at").alias("first_sample"),
        F.max("scraped_at").alias("last_sample"),
    )
    next_sample_at = lead("first_sample").over(
        Window.partitionBy("instance").orderBy("first_sample")
    )
    effective_end = coalesce(next_sample_at, timestamp_lit(now))
    gap_seconds = (unix_micros(effective_end) - unix_micros("last_sample")) / 1e6
    gaps = scrapes.select(
        "instance",
        col("last_sample").alias("gap_start"),
        next_sample_at.alias("gap_end"),
        gap_seconds.alias("gap_seconds"),
        floor(gap_seconds / interval.total_seconds() - 0.5).alias("missed_scrapes"),
        isnull(next_sample_at).alias("is_open"),
    )
    return gaps.filter(col("missed_scrapes") > 0)
