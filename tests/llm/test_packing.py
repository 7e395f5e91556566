"""Tests that packing includes every token once with little padding. Edge cases are synthetic."""

import json
import math
import os
import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallyhouse.llm.packing import assemble_sequences, best_fit_decreasing, pack_pieces
from tallyhouse.llm.queries import packed_pieces
from tallyhouse.llm.tokens import Encoder, tokenize_pieces
from tallyhouse.session import create_small_df
from tests.llm import texts
from tests.llm.texts import documents, generate_text
from tests.rows import listed, read_records, records

TOKENIZER_JSON = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(
    encoding="utf-8"
)
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
ENCODER = Encoder(TOKENIZER_JSON)
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u200b.,'!é×漢😀7",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


def encode_reference_ids(text, tokenizer=TOKENIZER):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def check_sequence_lengths(packed_rows):
    """Assert that no sequence has gaps or overlaps, and return the sequence lengths."""
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row["offset"], row["length"])):
        assert row["offset"] == end_offsets[row["sequence_id"]]
        end_offsets[row["sequence_id"]] += row["length"]
    return list(end_offsets.values())


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map("".join)
)
def test_cached_word_encoding_matches_full_text_encoding(text):
    encoded = ENCODER.encode(pa.array([text, "", text])).to_bytes()
    assert encoded.to_pylist() == [
        encode_reference_ids(text),
        b"",
        encode_reference_ids(text),
    ]


def test_other_tokenizer_config_falls_back_to_full_text_encoding():
    config = json.loads(TOKENIZER_JSON)
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    encoded = Encoder(config_json).encode(pa.array(["one\ntwo."])).to_bytes()
    assert encoded.to_pylist() == [
        encode_reference_ids("one\ntwo.", Tokenizer.from_str(config_json))
    ]


def test_best_fit_assigns_item_to_fullest_bin_with_capacity():
    bin_ids, offsets = best_fit_decreasing(np.array([2, 8, 7, 3, 6, 10]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == (
        [1, 1, 2, 2, 4, 5],
        [8, 0, 0, 7, 0, 0],
    )


def test_tree_merge_combines_underfilled_bins_across_partitions(spark):
    lengths = Random(0).choices(range(1, 40), k=150)
    pieces_df = create_small_df(spark, list(zip(lengths)), "length bigint").repartition(
        60
    )
    packed_rows = records(pack_pieces(pieces_df, capacity=400, group_items=8))
    assert sorted(row["length"] for row in packed_rows) == sorted(lengths)
    assert max(check_sequence_lengths(packed_rows)) <= 400
    assert len(check_sequence_lengths(packed_rows)) <= math.ceil(sum(lengths) / 400) + 2


def test_query_packs_every_token_in_sample(spark, sample_dir):
    docs = read_records(sample_dir, "documents")
    token_ids = {
        row["doc_id"]: encode_reference_ids(row["text"]) + bytes(4) for row in docs
    }
    packed_rows = records(packed_pieces(spark, sample_dir).orderBy("piece"))
    n_packed = defaultdict(int)
    for row in packed_rows:
        assert row["start"] == n_packed[row["doc_id"]] and (
            row["length"] == 2048 or not row["piece"]
        )
        n_packed[row["doc_id"]] += row["length"]
        piece = token_ids[row["doc_id"]][4 * row["start"] : 4 * n_packed[row["doc_id"]]]
        assert row["ids_crc32"] == zlib.crc32(piece)
    assert n_packed == {doc_id: len(data) // 4 for doc_id, data in token_ids.items()}
    assert max(check_sequence_lengths(packed_rows)) <= 2048
    assert (
        len(check_sequence_lengths(packed_rows)) <= 1.02 * sum(n_packed.values()) / 2048
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(40_000, 0)),
    ]
    rows += [(5, " a" * 63), (6, " a" * 64)]
    docs_df = texts.with_clashing_columns(documents(spark, rows), "ids", "length")
    pieces_df = texts.with_clashing_columns(
        tokenize_pieces(docs_df, capacity=64), "offset", "size"
    )
    packed_df = pack_pieces(pieces_df, capacity=64)
    sequences = dict(listed(assemble_sequences(packed_df), "sequence_id", "ids"))

    packed_rows = records(packed_df.orderBy("piece"))
    unpacked_ids = defaultdict(bytes)
    texts.assert_clashing_columns_unchanged(packed_rows)
    for row in packed_rows:
        ids_from_offset = sequences[row["sequence_id"]][4 * row["offset"] :]
        unpacked_ids[row["doc_id"]] += ids_from_offset[: 4 * row["length"]]
    assert unpacked_ids == {
        n: (encode_reference_ids(text) + bytes(4)) * rows.count((n, text))
        for n, text in rows
    }
    lengths = [
        (row["doc_id"], row["length"]) for row in packed_rows if row["doc_id"] in (5, 6)
    ]
    assert sorted(lengths) == [(5, 64), (6, 1), (6, 64)]


def test_empty_input_returns_no_rows_and_oversized_piece_raises(spark):
    assert listed(pack_pieces(tokenize_pieces(documents(spark, [])))) == []
    with pytest.raises(PythonException, match="between 0 and 10"):
        pack_pieces(create_small_df(spark, [(11,)], "length bigint"), capacity=10)
