"""Tests for detecting verbatim and modified benchmark items. All test data is synthetic."""

import re

from tallyhouse.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from tallyhouse.llm.queries import benchmark_leaks
from tallyhouse.session import create_small_df
from tests.llm import texts
from tests.llm.texts import documents, generate_text
from tests.rows import collect_sorted, listed, read_records, records

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the old mill and then {0} rides another {3} {2} along the river."
    " If {0} turns back after {4} {2}, how much of the way is left?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Nadia", 12, "miles", 30, 12)
NUMBER_TABLE_TEXT = "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"


def benchmark(spark, *items):
    return create_small_df(spark, items, "item_id bigint, text string")


def test_detects_only_verbatim_and_consistently_reparameterised_copies(spark):
    cases = [
        ORIGINAL_QUESTION,
        ORIGINAL_QUESTION.upper().replace(" ", " —\n").replace(",", ""),
        QUESTION_TEMPLATE.format("Élodie", "7.5", "km", "1,200", "7.5"),
        QUESTION_TEMPLATE.format("Omar", 5, "km", 6, 7),
        " ".join(ORIGINAL_QUESTION.split()[:12]),
        " ".join(ORIGINAL_QUESTION.split()[:13]),
        NUMBER_TABLE_TEXT,
        NUMBER_TABLE_TEXT.replace("1", "9"),
        "what is the capital of the smallest country",
    ]
    docs = documents(
        spark,
        enumerate(
            f"{generate_text(9, 0)} {case} {generate_text(9, 1)}" for case in cases
        ),
    )
    items = benchmark(
        spark,
        (1, ORIGINAL_QUESTION),
        (2, NUMBER_TABLE_TEXT),
        (3, f"{cases[-1]}?"),
        (4, "the"),
    )
    leaks = find_leaks(docs, items)
    assert collect_sorted(
        leaks, "doc.id", "item_id", "first_word", "n_words", "is_verbatim"
    ) == [
        (0, 1, 9, 32, True),
        (1, 1, 9, 32, True),
        (2, 1, 9, 32, False),
        (5, 1, 9, 13, True),
        (6, 2, 9, 15, True),
        (8, 3, 9, 8, True),
    ]


def test_detects_copies_with_changed_number_words_and_pronouns(spark):
    item = "Mia gave her brother three pears and he gave her 2 plums. How many has she got now?"
    variant = "Leo gave his brother 14 pears and he gave him nine plums. How many has he got now?"
    leaks = find_leaks(documents(spark, [(1, variant)]), benchmark(spark, (1, item)))
    assert listed(leaks, "n_words", "is_verbatim") == [(18, False)]


def test_benchmark_leaks_matches_substring_search_on_sample_data(spark, sample_dir):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = {
        row["item_id"]: normalize_text(row)
        for row in read_records(sample_dir, "benchmark")
    }
    docs = {
        row["doc_id"]: normalize_text(row)
        for row in read_records(sample_dir, "documents")
    }
    expected = [
        (doc_id, [item_id for item_id in items if items[item_id] in text])
        for doc_id, text in docs.items()
    ]
    assert any(leaked_items for _, leaked_items in expected)
    assert (
        collect_sorted(benchmark_leaks(spark, sample_dir), "doc_id", "leaked_items")
        == expected
    )


def test_handles_edge_cases_and_preserves_extra_columns(spark):
    rows = [(1, None), (2, ""), (None, ORIGINAL_QUESTION), (3, "clean")]
    rows += [(3, f"{generate_text(90_000, 0)} {ORIGINAL_QUESTION}")]
    docs = documents(spark, rows + [(4, ORIGINAL_QUESTION)] * 400)
    docs = texts.with_clashing_columns(docs, "leaked_items", "item_id", "window")
    items = benchmark(
        spark,
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
        (2, None),
        (3, ""),
    )
    marked_rows = records(
        mark_contaminated(docs, items).orderBy("doc_id", "is_contaminated")
    )
    texts.assert_clashing_columns_unchanged(marked_rows)
    assert [row["leaked_items"] for row in marked_rows] == [
        [None, 1],
        [],
        [],
        [],
        *[[None, 1]] * 401,
    ]

    clean_df = drop_contaminated(docs, items)
    assert clean_df.dtypes == docs.dtypes
    assert collect_sorted(clean_df, "doc_id", "text") == [
        (1, None),
        (2, ""),
        (3, "clean"),
    ]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    marked_df = mark_contaminated(
        documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark(spark)
    )
    assert listed(marked_df, "is_contaminated", "leaked_words") == [(False, 0)]
    assert (
        listed(
            mark_contaminated(
                documents(spark, []), benchmark(spark, (1, ORIGINAL_QUESTION))
            )
        )
        == []
    )
