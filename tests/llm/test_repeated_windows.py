"""Tests radix-sort window deduplication against a set-based reference. All texts are synthetic."""

from hashlib import sha256
from itertools import groupby
from random import Random

import pytest

from tallyhouse.llm.queries import deduplicated_bytes
from tallyhouse.llm.repeated_windows import remove_repeated_windows
from tests.llm import texts
from tests.llm.texts import documents, apply_random_edits, words
from tests.rows import collect_sorted, listed, read_records, records


def brute_force_deduplicate(rows, window_size):
    """Yield each document's ID, byte count, removed byte count, removed span count and kept bytes."""
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removal_mask), sum(
            key for key, _ in groupby(removal_mask)
        ), kept_bytes


@pytest.mark.parametrize(
    ("depth", "group_windows"), [(100, 1 << 17), (100, 150), (13, 40)]
)
def test_deduplication_matches_brute_force(spark, depth, group_windows):
    rng = Random(0)
    base_words = words(90, "base")
    line = "ünïcödé 漢字 " + " ".join(words(16, "line"))
    corpus = [" ".join(apply_random_edits(base_words, n % 5, n)) for n in range(30)]
    corpus += [" ".join([*words(9, n), line, *words(9, -n)]) for n in range(40)]
    corpus += [
        "a" * 99,
        "a" * 101,
        "a" * 100,
        "ab" * 400,
        "é" * 70 + "x",
        "è" + "é" * 50,
        "",
        None,
    ]
    corpus += ["".join(rng.choices("01", weights=[30, 1], k=600)) for _ in range(10)]
    corpus += [line[:60], line[60:] + line[:60], line[60:]]
    rows = list(enumerate(rng.sample(corpus, len(corpus))))
    deduped_df = remove_repeated_windows(documents(spark, rows), depth, group_windows)
    expected = [
        (doc_id, n_removed, kept_bytes)
        for doc_id, _, n_removed, _, kept_bytes in brute_force_deduplicate(rows, depth)
    ]
    assert collect_sorted(deduped_df, "doc_id", "n_removed", "kept_bytes") == expected


@pytest.mark.parametrize("group_windows", [1 << 17, 1 << 30])
def test_handles_long_texts_and_groups_spanning_slices(spark, group_windows):
    long_text = " ".join(words(25_000, "long"))
    rows = [
        (1, long_text),
        (2, "z" * 1_500_000),
        (3, "<" + long_text[65_450:131_200] + ">"),
        (4, "z" * 100),
    ]
    deduped_df = remove_repeated_windows(
        documents(spark, rows), group_windows=group_windows
    )
    assert listed(deduped_df.orderBy("doc_id"), "kept_bytes") == [
        long_text.encode(),
        b"z",
        b"<>",
        b"",
    ]


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_records(sample_dir, "documents")
    ]
    expected = [
        (*counts, sha256(kept_bytes).hexdigest())
        for *counts, kept_bytes in brute_force_deduplicate(rows, 100)
    ]
    assert collect_sorted(deduplicated_bytes(spark, sample_dir)) == expected


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    text = " ".join(words(30, "text"))
    rows = [(None, text), (5, text), (5, text), (6, None)]
    docs_df = texts.with_clashing_columns(
        documents(spark, rows), "kept_bytes", "n_removed"
    )
    deduped_rows = records(remove_repeated_windows(docs_df).orderBy("doc_id"))
    texts.assert_clashing_columns_unchanged(deduped_rows)
    assert [row["kept_bytes"] for row in deduped_rows] == [
        b"",
        text.encode(),
        text.encode(),
        b"",
    ]
    assert deduped_rows[0]["removed_spans"] == [{"start": 0, "end": len(text)}]


def test_empty_input_returns_no_rows(spark):
    assert listed(remove_repeated_windows(documents(spark, []))) == []
