"""Tests that each pipeline stage feeds the next. The documents and benchmark are synthetic."""

import zlib

import pytest
from pyspark.sql.functions import col

from corpus_pipeline import STAGES, run
from tallyhouse.llm.corpus import CORPUS_TABLES
from tallyhouse.session import create_small_df
from tallyhouse.sources.scratch import materialize
from tests.llm import texts
from tests.llm.texts import generate_text
from tests.rows import collect_sorted, records

QUESTION = generate_text(20, "question")
TEXTS = {
    1: generate_text(200, 1),
    2: generate_text(200, 1) + " again",
    3: f"{generate_text(100, 3)} {QUESTION}",
    4: f"{generate_text(100, 4)} Mary Quill wrote from jo@example.com",
    5: "too short",
    6: generate_text(3000, 6),
}


def corpus(spark, rows):
    corpus_rows = [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in rows
    ]
    return create_small_df(spark, corpus_rows, CORPUS_TABLES["documents"])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    corpus(spark, TEXTS.items()).write.parquet(str(path / "documents.parquet"))
    benchmark_df = create_small_df(spark, [(1, QUESTION)], CORPUS_TABLES["benchmark"])
    benchmark_df.write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs_df = corpus(spark, TEXTS.items())
    ids_per_stage = []
    for name, stage in STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder), name)
        ids_per_stage.append(collect_sorted(docs_df, "doc_id"))
    assert ids_per_stage == [[1, 2, 3, 4, 6], [1, 3, 4, 6], [1, 4, 6], [1, 4, 6]]
    assert docs_df.filter(col("text").rlike("Quill|jo@example")).isEmpty()
    assert docs_df.filter("n_chars <> length(text)").isEmpty()


def test_run_packs_retained_documents(spark, folder):
    pieces = records(run(spark, folder))
    assert {piece["doc_id"] for piece in pieces} == {1, 4, 6}
    for piece in pieces:
        assert piece["ids_crc32"] == zlib.crc32(piece["ids"])
        assert piece["offset"] + len(piece["ids"]) // 4 <= 2048


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        ("quality_rules", [None, 3, 3]),
        ("near_dedup", [None, 1, 3]),
        ("decontamination", [None, 1, 2, 3, 3]),
        ("pii", [None, 1, 2, 3, 3]),
        ("packing", [None, 1, 2, 3, 3]),
    ],
)
def test_each_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, folder, stage, ids
):
    rows = [
        (1, None),
        (2, ""),
        (3, TEXTS[4]),
        (3, TEXTS[4]),
        (None, generate_text(30_000, 0)),
    ]
    docs_df = texts.with_clashing_columns(
        corpus(spark, rows), "kept", "n_replaced", "rest", "ids"
    )
    stage_fn = dict(STAGES)[stage]
    result_df = stage_fn(spark, docs_df, folder)
    if stage == "packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
        texts.assert_clashing_columns_unchanged(records(result_df))
    assert collect_sorted(result_df, "doc_id") == ids
    assert stage_fn(spark, corpus(spark, []), folder).isEmpty()
