"""Tests that paragraph and passage deduplication keeps first occurrences. Texts are synthetic."""

from unittest.mock import patch

import pytest

from tallyhouse.errors import UsageError
from tallyhouse.llm import similar
from tallyhouse.llm.paragraphs import (
    ParagraphMinHash,
    remove_repeated_paragraphs,
    tune_bands,
)
from tests.llm import texts
from tests.llm.texts import (
    documents,
    apply_random_edits,
    get_shingles,
    brute_force_components,
    words,
)
from tests.rows import collect_sorted, listed, records


def test_tune_bands_maximizes_selectivity_for_target_recall():
    assert tune_bands(0.8, 0.995, 48) == (11, 4)
    assert tune_bands(0.8, 0.995, 128) == (18, 6)
    with pytest.raises(UsageError):
        tune_bands(0.2, 0.999, 8)


@pytest.mark.parametrize("block_items", [256, 3])
def test_removed_lines_match_brute_force_jaccard_components(spark, block_items):
    lines = {
        (doc, line): " ".join(
            apply_random_edits(words(70, (doc + line) % 4), doc % 4, (doc, line))
        )
        for doc in range(24)
        for line in range(5)
    }

    def is_similar(left_key, right_key):
        a = set(get_shingles(lines[left_key]))
        b = set(get_shingles(lines[right_key]))
        return 5 * len(a & b) >= 4 * len(a | b)

    def build_rows(get_line):
        return [
            (doc, "\n".join(get_line((doc, n)) for n in range(5))) for doc in range(24)
        ]

    components = brute_force_components(lines, is_similar)
    assert 10 < len(set(components.values())) < 90
    whole_line_config = ParagraphMinHash(
        recall=0.9999, passage_words=1000, block_items=block_items
    )
    deduped_df = remove_repeated_paragraphs(
        documents(spark, build_rows(lines.get)), whole_line_config
    )
    assert collect_sorted(deduped_df, "doc_id", "text") == build_rows(
        lambda key: lines[key] * (components[key] == key)
    )


@pytest.mark.parametrize("has_blank", [False, True])
def test_filled_templates_skip_pairwise_comparison_but_match_blank_template(
    spark, has_blank
):
    template = words(89, "form")
    rows = [template + words(15, n) for n in range(400)] + [template] * has_blank
    whole_line_config = ParagraphMinHash(
        recall=0.99999, passage_words=1000, block_items=8
    )
    with patch.object(similar, "_link", wraps=similar._link) as link_spy:
        docs_df = documents(spark, enumerate(map(" ".join, rows)))
        deduped_df = remove_repeated_paragraphs(docs_df, whole_line_config)
    assert deduped_df.filter("text <> ''").count() == (1 if has_blank else 400)
    n_block_rows, n_block_pair_rows = (
        call.args[0].count() for call in link_spy.call_args_list
    )
    assert n_block_pair_rows < 3 * n_block_rows if has_blank else n_block_pair_rows == 0


def test_detects_51_word_passage_within_lines_regardless_of_wrapping(spark):
    rows = []
    for n in range(40):
        passage = words(51, f"passage {n}")
        wrapped = [word + "\n" * (i % 9 == 0) for i, word in enumerate(passage)]
        rows += [(n, " ".join(words(n, f"a{n}") + passage + words(90, f"b{n}")))]
        rows += [
            (
                100 + n,
                " ".join(["é"] + words(70, f"c{n}") + wrapped + words(n, f"d{n}")),
            )
        ]
    deduped_texts = dict(
        listed(remove_repeated_paragraphs(documents(spark, rows)), "doc_id", "text")
    )
    for n in range(40):
        assert deduped_texts[n] == dict(rows)[n]
        removed_words = set(dict(rows)[100 + n].split()) - set(
            deduped_texts[100 + n].split()
        )
        assert len(removed_words) >= 32 and removed_words <= set(
            words(51, f"passage {n}")
        )


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    line = " ".join(words(40, "line"))
    long_line = " ".join(words(60_000, "long"))
    rows = [
        (1, None),
        (2, ""),
        (3, f"short\n{line}\n{line}"),
        (3, f"short\n{line}\n{line}"),
    ]
    rows += [(4, f"{long_line}\n{line.upper()}\nshort"), (None, f"ü\n{line}")]
    docs_df = texts.with_clashing_columns(
        documents(spark, rows), "n_removed", "removed_spans"
    )
    deduped_rows = records(remove_repeated_paragraphs(docs_df).orderBy("doc_id"))
    texts.assert_clashing_columns_unchanged(deduped_rows)
    assert [(row["text"], row["n_removed"]) for row in deduped_rows] == [
        ("ü\n", len(line)),
        (None, 0),
        ("", 0),
        *[(f"short\n{line}\n", len(line))] * 2,
        (f"{long_line}\n\nshort", len(line)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert listed(remove_repeated_paragraphs(documents(spark, []))) == []
