"""Tests for rollout gate thresholds, scrape gaps, and approximate latency percentile accuracy."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from tallyhouse.defaults import NOW
from tallyhouse.monitoring import queries
from tallyhouse.monitoring.requests import (
    QUANTILES,
    RolloutGate,
    estimate_latency_percentiles,
)
from tallyhouse.monitoring.scrapes import find_scrape_gaps
from tests.rows import collect_sorted, make_source_df, listed, read_records


def test_approx_latency_percentiles_are_within_rank_error(spark, data_dir):
    groups = defaultdict(dict)
    for request in read_records(data_dir, "api_requests"):
        latency = request["latency_seconds"]
        if latency is not None and math.isfinite(latency):
            groups[request["service"], request["endpoint"]][
                request["request_id"]
            ] = latency

    actual = listed(queries.latency_percentiles_approx(spark, data_dir))
    assert len(actual) == len(groups)
    for service, endpoint, count, *estimates in actual:
        latencies = sorted(groups[service, endpoint].values())
        assert count == len(latencies)
        for quantile, estimate in zip(QUANTILES.values(), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = min(math.ceil((quantile + 0.002) * count) + 1, count)
            assert latencies[min_rank - 1] <= estimate <= latencies[max_rank - 1]


def test_merged_sketches_stay_within_rank_error(spark):
    count = 200_000
    requests = spark.range(count, numPartitions=8).selectExpr(
        "id AS request_id",
        "'s' AS service",
        "'/' AS endpoint",
        "double(id) AS latency_seconds",
    )
    expected = tuple(quantile * count for quantile in QUANTILES.values())
    assert listed(estimate_latency_percentiles(requests), *QUANTILES) == [
        pytest.approx(expected, abs=101)
    ]


@pytest.mark.parametrize(
    ("requests", "errors", "success_ok", "error_ok"),
    [
        (101, 1, True, True),
        (100, 1, True, False),
        (100, 5, True, False),
        (99, 5, False, False),
    ],
)
def test_rollout_gate_compares_rates_exactly_at_thresholds(
    spark, requests, errors, success_ok, error_ok
):
    base_row = dict(service="blue", requested_at=NOW - timedelta(seconds=1))
    rows = (
        base_row | dict(request_id=n, status=503 if n < errors else 200)
        for n in range(requests)
    )
    gate_end = NOW + timedelta(seconds=90)
    verdict = RolloutGate().latest_verdict(
        make_source_df(spark, "api_requests", *rows), "blue", gate_end
    )
    assert (verdict.evaluations, verdict.success_ok, verdict.error_ok) == (
        4,
        success_ok,
        error_ok,
    )
    assert verdict.promote == (success_ok and error_ok)


def test_gap_detection_reports_missed_scrapes_and_ignores_slow_scrapes(spark):
    seconds = [0, 14.9, 37.3, 67.3, 67.3, 217.3]
    rows = (
        dict(instance="a", scraped_at=NOW + timedelta(seconds=second))
        for second in seconds
    )
    samples = make_source_df(spark, "metric_samples", *rows)

    def get_gaps_at(second):
        gaps = find_scrape_gaps(samples, NOW + timedelta(seconds=second))
        return collect_sorted(gaps, "gap_seconds", "missed_scrapes", "is_open")

    assert get_gaps_at(239.7) == [(30, 1, False), (150, 9, False)]
    assert get_gaps_at(277.3) == [(30, 1, False), (60, 3, True), (150, 9, False)]
