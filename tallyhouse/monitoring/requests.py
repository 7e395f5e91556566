"""Latency percentiles and rollout gates from the request log, which may contain duplicates."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    percentile_approx,
)

from tallyhouse.functions.clock import (
    timestamp_lit,
    shift_timestamp,
    to_micros,
    window_start,
)
from tallyhouse.functions.measures import is_finite
from tallyhouse.operators.percentiles import exact_percentiles

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def is_server_error() -> Column:
    """Return whether a request has a 5xx status."""
    return col("status").between(500, 599)


def _deduplicate_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    return requests.select("request_id", *columns).distinct().drop("request_id")


def latency_by_window(requests: DataFrame, window_duration: timedelta) -> DataFrame:
    """Return exact latency percentiles per endpoint and window."""
    window = window_start("requested_at", window_duration).alias("window_start")
    valid_requests = requests.filter(is_finite("latency_seconds"))
    latencies = _deduplicate_requests(
        valid_requests, "endpoint", window, "latency_seconds"
    )
    percentiles = exact_percentiles(
        latencies, ["endpoint", "window_start"], "latency_seconds", QUANTILES
    )
    return percentiles.withColumnRenamed("value_count", "request_count")


def estimate_latency_percentiles(
    requests: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Estimate latency percentiles per service and endpoint using mergeable sketches.

    Each estimate is an observed latency with a relative rank error of at most `relative_error`.
    """
    valid_requests = requests.filter(is_finite("latency_seconds"))
    percentiles = percentile_approx(
        "latency_seconds", list(QUANTILES.values()), round(1 / relative_error)
    )
    return (
        _deduplicate_requests(valid_requests, "service", "endpoint", "latency_seconds")
        .groupBy("service", "endpoint")
        .agg(
            count("*").alias("request_count"),
            *(percentiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


@dataclass(frozen=True)
class RolloutGate:
    """A rollout health check, evaluated every `interval` over the last `lookback` intervals."""

    evaluations: int = 4
    interval: timedelta = timedelta(seconds=30)
    lookback: int = 4
    least_success_share: Decimal = Decimal("0.95")
    error_share_limit: Decimal = Decimal("0.01")
    failures_allowed: int = 1

    def has_low_success(self) -> Column:
        """Return whether the success rate, from `requests` and `errors`, is below the minimum."""
        return (
            col("requests") - col("errors") < col("requests") * self.least_success_share
        )

    def has_many_errors(self) -> Column:
        """Return whether the error rate, from `requests` and `errors`, is at or above the limit."""
        return col("errors") >= col("requests") * self.error_share_limit

    def judge(self, requests: DataFrame) -> DataFrame:
        """Return a promotion decision for each service and tumbling gate window in the log."""
        gate_start = window_start("evaluated_at", self.interval * self.evaluations)
        return (
            self.count_requests(
                _deduplicate_requests(requests, "service", "status", "requested_at")
            )
            .groupBy("service", gate_start.alias("gate_start"))
            .agg(
                count("*").cast("int").alias("evaluations"),
                count_if(self.has_low_success()).cast("int").alias("success_failures"),
                count_if(self.has_many_errors()).cast("int").alias("error_failures"),
            )
            .withColumn("success_ok", col("success_failures") <= self.failures_allowed)
            .withColumn("error_ok", col("error_failures") <= self.failures_allowed)
            .withColumn("promote", col("success_ok") & col("error_ok"))
        )

    def latest_verdict(
        self, requests: DataFrame, service: str, now: datetime
    ) -> Row | None:
        """Return a service's latest gate completed by `now`, or None if it had no requests."""
        gate_duration = self.interval * self.evaluations
        gate_start = now - (self.evaluations - 1) * self.interval
        gate_start -= timedelta(microseconds=to_micros(gate_start)) % gate_duration
        min_ts = timestamp_lit(gate_start - self.interval * self.lookback)
        max_ts = timestamp_lit(gate_start + gate_duration)
        is_relevant = (col("service") == service) & col("requested_at").between(
            min_ts, max_ts
        )
        gates = self.judge(requests.filter(is_relevant))
        return gates.filter(col("gate_start") == timestamp_lit(gate_start)).first()

    def count_requests(self, requests: DataFrame) -> DataFrame:
        """Count `requests` and `errors` per service and evaluation from a deduplicated log.

        Pre-aggregates per interval, so only the counts are exploded across evaluations.
        """
        interval_counts = (
            requests.filter(isnotnull("service"))
            .groupBy(
                "service", window_start("requested_at", self.interval).alias("slot")
            )
            .agg(
                count("*").alias("requests"),
                count_if(is_server_error()).alias("errors"),
            )
        )
        evaluation_times = [
            shift_timestamp("slot", self.interval * (step + 1))
            for step in range(self.lookback)
        ]
        return (
            interval_counts.withColumn(
                "evaluated_at", explode(array(*evaluation_times))
            )
            .groupBy("service", "evaluated_at")
            .agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
        )
