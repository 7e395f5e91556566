"""Tests for column expressions, checked against plain Python equivalents."""

import hmac
import json
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, TimestampType

from tallyhouse.functions import clock, measures, parsing, text
from tallyhouse.schemas import PRICE
from tallyhouse.session import create_small_df
from tests.odd_tables import MESSAGES
from tests.rows import at, listed


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return listed(df.select(column_fn(col("value")).alias("result")), "result")


def test_days_and_windows_use_utc_including_before_epoch(spark):
    timestamps = [
        at("2025-03-09T23:59:59.999999"),
        at("2025-03-10"),
        at("1969-12-31T23:59:59.5"),
    ]
    days = evaluate(spark, clock.utc_day, timestamps, "timestamp")
    hours = evaluate(
        spark, lambda ts: clock.window_start(ts, clock.HOUR), timestamps, "timestamp"
    )
    assert days == [ts.date() for ts in timestamps]
    assert hours == [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]


def test_latest_on_or_before_matches_linear_search(spark):
    days = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(12)]
    candidates = days[2:11:2]
    actual = evaluate(
        spark, lambda day: clock.latest_on_or_before(day, candidates), days, "date"
    )
    assert actual == [
        max((c for c in candidates if c <= day), default=None) for day in days
    ]


def test_money_mean_rounds_once_and_half_away_from_zero(spark):
    totals = [
        (Decimal("0.03"), 2),
        (Decimal("-0.03"), 2),
        (Decimal("49999.99"), 10**7),
        (None, 0),
    ]
    df = create_small_df(spark, totals, "total decimal(18,2), count bigint")
    means = listed(
        df.select(measures.money_mean("total", "count").alias("mean")), "mean"
    )
    assert means == [Decimal("0.02"), Decimal("-0.02"), Decimal("0.00"), None]


def test_slug_uses_unicode_lower_case(spark):
    names = ["Home  Office", "ÉCOLE", "İ", "ΟΔΟΣ"]
    assert evaluate(spark, text.slug, names) == [
        name.lower().replace(" ", "_") for name in names
    ]


# Dummy keys for testing only.
@pytest.mark.parametrize("secret", [b"short", b"long" * 40], ids=["short", "long"])
def test_hmac_matches_standard_library(spark, secret):
    values = ["", "café"]
    digests = evaluate(
        spark, lambda value: text.hmac_sha256(value, secret), [*values, None]
    )
    assert digests == [
        *(hmac.digest(secret, v.encode(), "sha256").hex() for v in values),
        None,
    ]


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (IntegerType(), {"-007": -7}, ["+1", "1.0", "1e3", " 1", "1\n", "2147483648"]),
        (
            PRICE,
            {"1.5": Decimal("1.50"), "-3": Decimal(-3)},
            [".5", "1.005", "100000000"],
        ),
        (
            TimestampType(),
            {"2025-03-09 02:30:00.25": at("2025-03-09T02:30:00.25")},
            [
                "2025-06-01",
                "2025-6-1 00:00:00",
                "2025-02-29 00:00:00",
                "2025-06-01 00:00:60",
            ],
        ),
    ],
    ids=["integer", "amount", "time"],
)
def test_parse_as_accepts_only_strict_formats(spark, kind, readable, unreadable):
    actual = evaluate(
        spark, lambda cell: parsing.parse_as(cell, kind), [*readable, *unreadable]
    )
    assert actual == [*readable.values(), *[None] * len(unreadable)]


def test_csv_cells_unquotes_fields_and_rejects_malformed_quoting(spark):
    long_cell = 'ab""' * 50_000
    lines = ["a,,b", '"a,b","""",""', 'a"b', '"a" ,b', f'"{long_cell}"']
    expected = [["a", "", "b"], ["a,b", '"', ""], None, None, ['ab"' * 50_000]]
    assert evaluate(spark, parsing.csv_cells, lines) == expected


def test_with_json_object_requires_exactly_one_object(spark):
    def is_json_object(message):
        try:
            return isinstance(json.loads(message), dict)
        except (TypeError, ValueError):
            return False

    # Intentionally malformed or borderline JSON.
    messages = [
        *MESSAGES,
        "{ }",
        '{"a":1,}',
        '{"a":"}',
        '{"a":1}}',
        '{"_seal":1}',
        '{"a":1,"a":2}',
    ]
    df = create_small_df(spark, [(message,) for message in messages], "text string")
    parsed = parsing.with_json_object(df, "object", "text", "temperature double")
    assert [obj is not None for obj in listed(parsed, "object")] == list(
        map(is_json_object, messages)
    )
