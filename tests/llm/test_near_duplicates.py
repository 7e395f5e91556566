"""Tests for Order MinHash against brute-force pairwise alignment. All texts are synthetic."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from tallyhouse.llm.alignment import banded_edit_distance, is_within_edit_distance
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.corpus import doc_key, join_on_doc_key
from tallyhouse.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tallyhouse.llm.words import Words
from tallyhouse.session import settings, create_small_df
from tests.llm import texts
from tests.llm.texts import (
    documents,
    edit_distance,
    apply_random_edits,
    get_shingles,
    brute_force_components,
    words,
)
from tests.rows import collect_sorted, listed, records


@given(st.text("abc", max_size=30), st.text("abc", max_size=30), st.integers(0, 30))
def test_banded_alignment_agrees_with_full_edit_distance(a, b, max_distance):
    assert is_within_edit_distance(a, b, max_distance) == (
        edit_distance(a, b) <= max_distance
    )


@pytest.mark.parametrize("seed", range(4))
def test_banded_alignment_widens_band_as_needed_on_long_sequences(seed):
    a = Random(seed).choices("abcdefgh", k=800)
    b = apply_random_edits(a[:100] + a[100 + 50 * seed :] + a[: 50 * seed], 20, seed)
    distance = edit_distance(a, b)
    assert (
        banded_edit_distance(a, b, distance)
        == distance
        <= banded_edit_distance(a, b, 20)
    )
    assert is_within_edit_distance(a, b, distance) and not is_within_edit_distance(
        a, b, distance - 1
    )


def test_sketches_depend_on_shingle_order():
    parts = [" ".join(words(100, part)) for part in range(10)]
    variants = [" ".join(parts), " ".join(parts) + " more", " ".join(reversed(parts))]
    keys = OrderMinHash(sketches=200).keys(Words.of(pa.array(variants)).hashes)
    assert (keys[0] == keys[1]).mean() > 0.95
    assert (keys[0] == keys[2]).mean() < 0.05


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = Random(0).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((500, n) for n in range(200, 400)), (7, 7)]
    edges += [(600, 601), (601, 602), (602, 600)]
    components = connected_components(
        create_small_df(spark, edges, "node bigint, parent bigint")
    )
    nodes_by_root = {0: range(1, 100), 200: [*range(201, 400), 500], 600: [601, 602]}
    assert collect_sorted(components) == [
        (node, root) for root, nodes in nodes_by_root.items() for node in nodes
    ]


@pytest.fixture(scope="module")
def corpus():
    """Build texts with varying edit distances, chained edits, shared boilerplate and reordering."""
    base, boilerplate, revision = (
        words(80, "base"),
        words(50, "boilerplate"),
        words(80, "drift"),
    )
    word_lists = [apply_random_edits(base, n % 9, n) for n in range(45)]
    word_lists += [
        revision := apply_random_edits(revision, 2, f"step {n}") for n in range(10)
    ]
    word_lists += [
        boilerplate + words(20, f"own {n // 2}") + words(n % 2, n) for n in range(24)
    ]
    word_lists += [base[40:] + base[:40], ["spam"] * 60, ["spam"] * 66, ["spam"] * 120]
    return dict(enumerate(map(" ".join, Random(0).sample(word_lists, len(word_lists)))))


@pytest.mark.parametrize("block_items", [256, 3])
def test_clusters_match_brute_force_regardless_of_block_size(
    spark, corpus, block_items
):
    def is_similar(left_id, right_id):
        a = get_shingles(corpus[left_id])
        b = get_shingles(corpus[right_id])
        return bool(set(a) & set(b)) and 5 * edit_distance(a, b) <= max(len(a), len(b))

    expected = brute_force_components(corpus, is_similar)
    cluster_sizes = Counter(expected.values())
    assert sorted(set(cluster_sizes.values())) == [1, 2, 10, 20]

    method = OrderMinHash(block_items=block_items)
    marked_df = mark_near_duplicates(documents(spark, corpus.items()), method)
    assert collect_sorted(marked_df.drop("text")) == [
        (doc_id, root, cluster_sizes[root], doc_id != root)
        for doc_id, root in expected.items()
    ]


def test_deduplicates_corpus_skewed_towards_one_text(spark):
    base = words(120, "hot")
    rows = [
        row
        for n in range(500)
        for row in (base, apply_random_edits(base, 1, n), words(60, n))
    ]
    docs = documents(spark, enumerate(map(" ".join, rows)))
    with settings(spark, texts.NO_BROADCAST_SETTINGS):
        assert collect_sorted(drop_near_duplicates(docs), "doc_id") == [
            0,
            *range(2, 1500, 3),
        ]


def test_join_on_doc_key_spreads_skewed_key_across_partitions(spark):
    docs = spark.range(6000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "'a' AS text", "id"
    )
    annotations = docs.select(doc_key(), lit(True).alias("is_found")).distinct()
    with settings(spark, texts.NO_BROADCAST_SETTINGS):
        joined_df = join_on_doc_key(docs, annotations).withColumn(
            "task", spark_partition_id()
        )
        partition_sizes = Counter(listed(joined_df, "task", "is_found"))
    assert all(is_found for _, is_found in partition_sizes)
    assert partition_sizes.total() == 6000 and max(partition_sizes.values()) < 6000 / 4


def test_handles_edge_cases_and_preserves_extra_columns(spark):
    long_doc = words(60_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two  WORDS"),
        (6, "two other"),
    ]
    rows += [
        (None, "two other"),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
        (7, "same id"),
    ]
    rows += [
        (8, " ".join(long_doc)),
        (9, " ".join(apply_random_edits(long_doc, 300, 0))),
    ]
    docs = texts.with_clashing_columns(
        documents(spark, rows), "class_id", "is_duplicate"
    )

    marked_rows = records(mark_near_duplicates(docs))
    texts.assert_clashing_columns_unchanged(marked_rows)
    assert Counter(
        (r["doc_id"], r["class_id"], r["class_size"]) for r in marked_rows
    ) == Counter(
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 2), (5, 4, 2), (6, 6, 2), (None, 6, 2)]
        + [(None, None, 1), (7, 7, 2), (7, 7, 2), (7, 7, 1), (8, 8, 2), (9, 8, 2)]
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted(deduplicated_df, "doc_id", "class_id") == [
        (doc_id, "class_id") for doc_id in (None, 1, 4, 6, 7, 7, 8)
    ]


def test_empty_input_returns_no_rows(spark):
    assert listed(mark_near_duplicates(documents(spark, []))) == []
