"""Tests for URL filter rules and the URL classifier. All URLs and labels are synthetic."""

from random import Random

import pytest

from tallyhouse.errors import UsageError
from tallyhouse.llm.url_filter import UrlRule, classify_urls, train_url_model
from tallyhouse.session import create_small_df
from tests.llm import texts
from tests.llm.texts import words
from tests.rows import listed, records

LABELLED_SCHEMA = "url string, is_blocked boolean"
RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("allow", "a.test", "/b"),
    UrlRule("block", "test", "/bcd"),
]


def make_labelled_urls(spark, seeds):
    """Build labelled URLs, a third of them blocked with a spam keyword in the host or path."""
    rows = []
    for seed in seeds:
        rng, parts = Random(seed), words(3, seed)
        if seed % 3 == 0:
            parts[rng.randrange(3)] += rng.choice(["casino", "pills", "jackpot"])
        rows.append(("https://{}.{}.example/{}".format(*parts), seed % 3 == 0))
    return create_small_df(spark, rows, LABELLED_SCHEMA).coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    invalid_df = create_small_df(
        spark, [(None, True), ("http://a", None)], LABELLED_SCHEMA
    )
    return train_url_model(make_labelled_urls(spark, range(600)).union(invalid_df))


def test_classifier_is_accurate_on_held_out_urls(spark, model):
    predictions = listed(
        classify_urls(make_labelled_urls(spark, range(600, 1200)), model),
        "is_blocked",
        "verdict",
    )
    assert (
        sum(is_blocked == (verdict == "block") for is_blocked, verdict in predictions)
        > 0.97 * 600
    )


def test_parses_urls_and_applies_longest_matching_rule(spark, model):
    cases = {
        "http://WWW.Example.NET/en/Casino?x#y": (
            "www.example.net",
            "/en/Casino",
            "example.net/en/",
            "allow",
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?to=http://b.net/": ("example.net", "", None, "allow"),
        "x://É.internet/a\nb#/c": ("É.internet", "/a\nb", None, "allow"),
        "http://a.test/bcd": ("a.test", "/bcd", "test/bcd", "block"),
        "http://casino.example/casino": ("casino.example", "/casino", None, "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = create_small_df(
        spark, list(enumerate(cases)), "page_id bigint, url string"
    )
    classified_df = classify_urls(pages_df, model, RULES).orderBy("page_id")
    assert listed(classified_df, "host", "path", "rule", "verdict") == list(
        cases.values()
    )


def test_handles_long_and_duplicate_urls_extra_columns_and_empty_input(spark, model):
    pages_df = create_small_df(
        spark, [("http://a.net/" + "x" * 300_000,)] * 2, "url string"
    )
    pages_df = texts.with_clashing_columns(
        pages_df, "host", "verdict", "features", "probability"
    )
    classified_rows = records(classify_urls(pages_df, model, RULES))
    texts.assert_clashing_columns_unchanged(classified_rows)
    actual = [
        (row["host"], len(row["path"]), row["verdict"]) for row in classified_rows
    ]
    assert actual == [("a.net", 300_001, "block")] * 2
    assert listed(classify_urls(pages_df.limit(0), model, RULES), "verdict") == []


def test_training_requires_both_classes(spark):
    with pytest.raises(UsageError):
        train_url_model(make_labelled_urls(spark, [1, 2]))
