"""Tests for quality rule counts and verdicts. Texts, including low-quality ones, are synthetic."""

from random import Random

import pytest

from tallyhouse.errors import UsageError
from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.quality_rules import (
    COUNT_COLUMNS,
    Threshold,
    evaluate_quality,
    filter_by_quality,
)
from tallyhouse.llm.queries import quality_verdicts
from tallyhouse.sql_specs import load_sql_spec
from tests.llm import texts
from tests.llm.texts import documents, generate_text, words
from tests.rows import collect_sorted, listed, read_records, records


def test_counts_match_hand_computed_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        " \n\t\n \n": (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x a\nb\x0bc y": (8, 8, 0, 0, 6),
        "ab c d a bc d": (6, 8, 0, 0, 0),
        "😀é\xa0<b>\n\nx\n\nx\nx \nx": (5, 10, 2, 2, 4),
    }
    evaluated_df = evaluate_quality(documents(spark, enumerate(cases))).orderBy(
        "doc_id"
    )
    assert listed(evaluated_df, *COUNT_COLUMNS[:5]) == list(cases.values())


def test_each_rule_fails_independently_and_bounds_are_inclusive(spark):
    cases = [
        (generate_text(50, 0), []),
        (generate_text(49, 0), ["length"]),
        (f"{generate_text(25, 1)} {generate_text(50, 2)} {generate_text(25, 1)}", []),
        (
            f"{generate_text(25, 1)} {generate_text(49, 2)} {generate_text(25, 1)}",
            ["repetition"],
        ),
        (f"{generate_text(60, 0)} {'x' * 500}", ["word_length"]),
        (generate_text(60, 0) + "#" * 6, []),
        (generate_text(60, 0) + "#" * 7, ["symbols"]),
        (" ".join(words(60, 0)), ["stop_words"]),
        (generate_text(60, 0).upper(), ["capitals"]),
        (generate_text(60, 0) + "\nmenu" * 4, ["duplicate_lines"]),
        ("\n".join(f"- {generate_text(12, n)}" for n in range(5)), ["bullet_lines"]),
        ("\n".join(f"{generate_text(12, n)}..." for n in range(5)), ["ellipsis_lines"]),
    ]
    docs_df = documents(spark, enumerate(text for text, _ in cases))
    evaluated_df = evaluate_quality(docs_df).orderBy("doc_id")
    assert listed(evaluated_df, "failed_rules", "kept") == [
        (rules, not rules) for _, rules in cases
    ]
    assert collect_sorted(filter_by_quality(docs_df), "doc_id") == [0, 2, 5]


def test_query_matches_sql_spec(spark, sample_dir, tmp_path):
    rng = Random(0)
    fuzz_texts = [
        "".join(rng.choices("ab#É \n\r", k=rng.randrange(400))) for _ in range(200)
    ]
    rows = [
        *enumerate(fuzz_texts),
        (None, None),
        (7, ""),
        (7, ""),
        (8, generate_text(40_000, 0) + " la" * 40_000),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    for data_dir in (sample_dir, str(tmp_path)):
        source_df = read_corpus(spark, data_dir, "documents")
        verdicts_df = quality_verdicts(spark, data_dir)
        texts.assert_equals_sql(
            verdicts_df, load_sql_spec("quality_verdicts"), "documents", source_df
        )


def test_verdicts_agree_with_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] == 1 for row in read_records(sample_dir, "labels")
    }
    verdicts = listed(
        quality_verdicts(spark, sample_dir).filter("n_words >= 50"), "doc_id", "kept"
    )
    agreements = [
        kept == labels[doc_id] for doc_id, kept in verdicts if doc_id in labels
    ]
    assert sum(agreements) > 0.9 * len(agreements)


def test_plan_has_no_shuffle_or_python_udf(spark, sample_dir, capsys):
    quality_verdicts(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow", "Generate"))
    assert plan.count("regexp_extract_all(coalesce(text") == 3


def test_handles_extra_columns_empty_input_and_custom_thresholds(spark):
    docs_df = texts.with_clashing_columns(
        documents(spark, [(1, "a b")]), "kept", "verdict", "n_words"
    )
    (row,) = records(
        evaluate_quality(docs_df, [Threshold("short", "n_words", at_most=1)])
    )
    texts.assert_clashing_columns_unchanged([row])
    assert (row["verdict"], row["n_words"], row["failed_rules"]) == (
        "verdict",
        2,
        ["short"],
    )
    assert listed(evaluate_quality(documents(spark, []))) == []
    with pytest.raises(UsageError):
        Threshold("unknown", "n_smiles")
