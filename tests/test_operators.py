"""Test generic operators against brute-force results on data with hot keys, ties and nulls."""

import math
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, floor

from tallyhouse.operators import ordering
from tallyhouse.operators.counters import counter_increases
from tallyhouse.operators.dedup import (
    count_row_occurrences,
    keep_last_per_key,
    keep_first_per_key,
)
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.percentiles import exact_percentiles, histogram_quantile
from tallyhouse.session import create_small_df
from tests.odd_tables import TEXTS
from tests.rows import collect_sorted, listed


def test_running_totals_include_ties_and_span_hot_key_partitions(spark):
    choose = Random(1).choice
    groups = [None, *["hot"] * 10, *"abcde"]
    times = [None, *[50] * 40, *range(100)]
    rows = [(choose(groups), choose(times), choose(range(-5, 10))) for _ in range(900)]

    result_df = ordering.with_running_totals(
        create_small_df(spark, rows, "name string, time int, value int").repartition(4),
        ["name"],
        [col("time")],
        {"so_far": col("value")},
        {"in_all": "so_far"},
    )

    def compute_totals(name, time):
        group = [(t, value) for n, t, value in rows if n == name]
        window_values = [
            value for t, value in group if t is None or (time is not None and t <= time)
        ]
        return sum(window_values), sum(value for _, value in group)

    assert Counter(listed(result_df)) == Counter(
        (*row, *compute_totals(*row[:2])) for row in rows
    )


def test_row_numbers_use_code_point_order_with_nulls_last(spark):
    pairs = [(first, second) for first in TEXTS for second in TEXTS]
    df = create_small_df(spark, pairs, "first string, second string").repartition(3)
    numbered_df = ordering.with_row_number(
        df, ordering.nulls_last("first", "second"), "number"
    )

    sorted_pairs = sorted(
        pairs, key=lambda pair: [(text is None, text) for text in pair]
    )
    expected = [(number, *pair) for number, pair in enumerate(sorted_pairs, start=1)]
    assert collect_sorted(numbered_df, "number", "first", "second") == expected


def test_ranks_leave_gaps_after_ties_with_nulls_last(spark):
    values = [None, None, *[7] * 200, *range(-150, 150)]
    ranked_df = ordering.with_rank(
        create_small_df(spark, [(v,) for v in values], "v int"), "v", "rank"
    )

    def compute_rank(value):
        return 1 + sum(v is not None and (value is None or v > value) for v in values)

    assert Counter(listed(ranked_df)) == Counter(
        (value, compute_rank(value)) for value in values
    )


def test_exact_percentiles_match_numpy(spark):
    rng = Random(2)
    values = {
        "hot": [round(rng.expovariate(1), 2) for _ in range(2000)],
        "pair": [1.0, 3.0],
        None: [5.0],
    }
    rows = [(name, value) for name, group in values.items() for value in group]
    quantiles = {"lowest": 0.0, "p50": 0.5, "p99": 0.99, "highest": 1.0}
    result_df = exact_percentiles(
        create_small_df(spark, rows, "g string, v double"), ["g"], "v", quantiles
    )

    assert {name: stats for name, *stats in listed(result_df)} == {
        name: pytest.approx([len(group), *np.quantile(group, list(quantiles.values()))])
        for name, group in values.items()
    }


def test_histogram_quantile_interpolates_and_corrects_non_monotonic_counts(spark):
    histograms = {
        "plain": [2, 10, 10],
        "in the first bucket": [10, 10, 10],
        "falling": [10, 4, 8],
        "beyond the last bound": [0, 1, 10],
        "without observations": [0, 0, 0],
    }
    rows = [
        (name, bound, float(count))
        for name, counts in histograms.items()
        for bound, count in zip([1.0, 5.0, math.inf], counts, strict=True)
    ]
    buckets = create_small_df(spark, rows, "name string, le double, count double")
    medians = histogram_quantile(buckets, ["name"], "le", "count", 0.5)
    assert dict(listed(medians, "name", "estimate")) == {
        "plain": 2.5,
        "in the first bucket": 0.5,
        "falling": 0.5,
        "beyond the last bound": 5.0,
    }


def test_counter_increases_handle_resets_gaps_and_duplicates(spark):
    rng = Random(3)
    values = [math.nan, math.inf, *map(float, range(20))]
    rows = [
        (rng.choice(TEXTS), rng.randrange(90), rng.choice(values)) for _ in range(300)
    ]

    series, expected = defaultdict(dict), Counter()
    for name, time, value in rows:
        if math.isfinite(value):
            series[name][time] = max(value, series[name].get(time, 0))
    for name, samples in series.items():
        for (_, previous), (time, current) in pairwise(sorted(samples.items())):
            expected[name, time // 10] += (
                current if current < previous else current - previous
            )

    samples = create_small_df(spark, rows, "name string, time int, value double")
    result_df = counter_increases(
        samples, ["name"], "time", "value", floor(col("time") / 10)
    )
    assert {
        (name, period): increase for name, period, increase in listed(result_df)
    } == dict(expected)


def test_deduplication_keeps_one_whole_row_per_key(spark):
    versions = [(1, 2, None), (1, 1, "old"), (1, None, "undated"), (None, 1, "keyless")]
    df = create_small_df(spark, versions, "key int, version int, note string")
    assert collect_sorted(keep_last_per_key(df, ["key"], ["version"])) == [
        versions[3],
        versions[0],
    ]
    assert collect_sorted(keep_first_per_key(df, ["key"], ["version"])) == [
        versions[3],
        versions[2],
    ]


def test_row_occurrences_are_counted_on_each_side(spark):
    left = create_small_df(spark, [(None,), (1,), (1,)], "value int")
    right = create_small_df(spark, [(None,), (1,), (2,)], "value int")
    assert collect_sorted(count_row_occurrences(left, right)) == [
        (None, 1, 1),
        (1, 2, 1),
        (2, 0, 1),
    ]


def test_null_safe_join_matches_null_with_null_but_not_with_zero(spark):
    left = create_small_df(spark, [(None,), (0,)], "key int")
    right = create_small_df(spark, [(None, "found")], "key int, note string")
    assert collect_sorted(join_null_safe(left, right, ["key"], "left")) == [
        (None, "found"),
        (0, None),
    ]
