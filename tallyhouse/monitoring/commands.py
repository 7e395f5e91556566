"""Monitoring commands. A source is a Parquet directory or a JDBC URL."""

from datetime import datetime

from pyspark.sql import SparkSession

from tallyhouse.errors import JobError
from tallyhouse.functions.clock import MINUTE
from tallyhouse.monitoring import scrapes
from tallyhouse.monitoring.requests import RolloutGate
from tallyhouse.sources.locations import open_source
from tallyhouse.sources.store import TableStore


def dashboard(spark: SparkSession, source: str, store: str, now: datetime) -> None:
    """Overwrite the dashboard's panel tables in a single commit."""
    samples = open_source(spark, source).read("metric_samples")
    panels = {
        "request_rate": scrapes.request_rate(samples),
        "latency_p95": scrapes.latency_quantile(samples, 0.95, 5 * MINUTE),
        "instance_figures": scrapes.compute_dashboard_metrics(samples, now),
        "scrape_gaps": scrapes.find_scrape_gaps(samples, now),
    }
    TableStore(spark, store).replace_tables(panels)


def gate(spark: SparkSession, source: str, service: str, now: datetime) -> str:
    """Check a service's latest completed rollout gate, raising `JobError` unless it passed."""
    requests = open_source(spark, source).read("api_requests")
    result = RolloutGate().latest_verdict(requests, service, now)
    if result is None:
        raise JobError(f"{service} had no requests to judge it by")
    failure_summary = (
        f"{result.success_failures} success and {result.error_failures} error failures"
    )
    if not result.promote:
        raise JobError(f"do not promote {service}: {failure_summary}")
    return f"promote {service}: {failure_summary}"
