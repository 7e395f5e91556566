"""Monitoring reports that run on a directory of source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import NOW
from tallyhouse.functions.clock import MINUTE
from tallyhouse.monitoring import requests, scrapes
from tallyhouse.sources.tables import read_table


def counter_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second by endpoint and minute, accounting for counter resets.

    Each increase is attributed to the minute in which it was scraped, without extrapolation.
    """
    return scrapes.request_rate(read_table(spark, data_dir, "metric_samples"))


def histogram_latency_p95(
    spark: SparkSession, data_dir: str, minutes: int = 5
) -> DataFrame:
    """Estimate p95 latency per endpoint and window from histogram buckets.

    Buckets are summed across instances first. The estimate is capped at the highest finite
    bucket bound.
    """
    samples = read_table(spark, data_dir, "metric_samples")
    estimates = scrapes.latency_quantile(samples, 0.95, minutes * MINUTE)
    return estimates.withColumnRenamed("seconds", "p95_seconds")


def dashboard_counters(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each instance's cache hits and misses over the last hour, and its recent errors.

    Errors are 5xx responses in the last five minutes. Idle instances report zeros.
    """
    return scrapes.compute_dashboard_metrics(
        read_table(spark, data_dir, "metric_samples"), now
    )


def scrape_gaps(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """List the periods in which an instance's scrapes failed, making its metrics unreliable.

    Returns one row per gap after a sample, with the number of missed scrapes.
    `is_open` flags a gap that is still ongoing.
    """
    return scrapes.find_scrape_gaps(read_table(spark, data_dir, "metric_samples"), now)


def latency_percentiles(
    spark: SparkSession, data_dir: str, minutes: int = 5
) -> DataFrame:
    """Compute exact latency percentiles per endpoint and window from the request log.

    The p50, p95 and p99 values are interpolated between adjacent latencies. Failed requests
    are included.
    """
    return requests.latency_by_window(
        read_table(spark, data_dir, "api_requests"), minutes * MINUTE
    )


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per service and endpoint over the whole request log.

    Each estimate is an observed latency with a relative rank error of at most 0.05 percent.
    """
    return requests.estimate_latency_percentiles(
        read_table(spark, data_dir, "api_requests")
    )


def rollout_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether each service is healthy enough to promote, per two-minute window.

    A gate has four evaluations. Each requires a success rate of at least 95 percent and a server
    error rate below 1 percent. Each of the two checks may fail once per gate.
    """
    return requests.RolloutGate().judge(read_table(spark, data_dir, "api_requests"))
