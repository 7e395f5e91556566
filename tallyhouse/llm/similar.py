"""Clustering of similar text spans using locality-sensitive hashing (LSH) keys.

Two spans are linked if they share a key and are similar under a `Measure`. Classes are the
connected components of the resulting graph. Buckets are never truncated and candidate pairs are
never materialized:

1. Deduplicate spans with the same words into one item by aggregation, regardless of their count.
2. Split buckets into bounded-size blocks. A task links the items within a block, skipping those
   already connected. This fully resolves buckets that fit in one block, and merges nearly all of a
   large group of near duplicates into one class.
3. In larger buckets, prune items that share too few shingles with other classes to gain another
   link. This eliminates buckets whose collisions come only from boilerplate.
4. Most of such a bucket (its bulk) then needs no internal comparisons: it is either a single class
   or items with too little overlap to match each other, such as filled-in forms. Compare the
   remaining items against the whole bucket, block by block.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.alignment import is_within_edit_distance
from tallyhouse.llm.arrays import Ragged
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.corpus import DOC_FIELD
from tallyhouse.llm.spans import read_spans
from tallyhouse.llm.words import Words, get_occurrence_indices, hash_shingles
from tallyhouse.operators.joins import join_salted
from tallyhouse.sources.scratch import materialize

SPAN_SCHEMA = f"{DOC_FIELD}, start int, end int, content binary, keys array<bigint>"

BLOCK_ITEMS = 256
# When sizing blocks, a long item counts as one extra item per this many bytes.
_ITEM_BYTES = 8192
_ITEMS_PER_BRIDGE = 16
_ROUNDING_ALLOWANCE = 1e-9


@dataclass(frozen=True)
class Jaccard:
    """Jaccard similarity between two texts' sets of word shingles."""

    threshold: float = 0.8
    shingle_words: int = 5

    @property
    def needed_share(self) -> float:
        """Minimum fraction of shared tokens that at least one text in a similar pair must have."""
        return 2 * self.threshold / (1 + self.threshold)

    def tokens(self, shingles: Ragged) -> Ragged:
        """Return the distinct shingles in each row."""
        is_first = get_occurrence_indices(shingles) == 0
        return Ragged(
            shingles.values[is_first],
            arrays.sizes_to_offsets(is_first)[shingles.offsets],
        )

    def at_most(
        self, overlap: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on similarity from shared token counts. Exact for Jaccard."""
        return overlap / (size + other_sizes - overlap)

    def confirms(self, shingles: np.ndarray, other: np.ndarray) -> bool:
        """Accept any pair whose upper bound meets the threshold, since the bound is exact."""
        return True


@dataclass(frozen=True)
class EditSimilarity:
    """One minus the edit distance between shingle sequences, normalized by the longer length."""

    threshold: float = 0.8
    shingle_words: int = 5

    @property
    def needed_share(self) -> float:
        """Minimum fraction of shared tokens that at least one text in a similar pair must have."""
        return self.threshold

    def tokens(self, shingles: Ragged) -> Ragged:
        """Convert each sequence to a set by hashing every shingle with its occurrence index."""
        return Ragged(
            arrays.hash_combine(shingles.values, get_occurrence_indices(shingles)),
            shingles.offsets,
        )

    def at_most(
        self, overlap: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on similarity. Each shingle the other text lacks needs an edit."""
        return overlap / np.maximum(size, other_sizes)

    def confirms(self, shingles: np.ndarray, other: np.ndarray) -> bool:
        """Return whether two shingle sequences are within the allowed edit distance."""
        max_edits = int(round(max(len(shingles), len(other)) * (1 - self.threshold), 6))
        return is_within_edit_distance(shingles.tolist(), other.tolist(), max_edits)


Measure = Jaccard | EditSimilarity


def classify_spans(
    docs: DataFrame, spans: DataFrame, measure: Measure, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Cluster the spans of `docs` and return those in classes with more than one member.

    `spans` must match `SPAN_SCHEMA`, where `content` is a digest of the words. The result has
    `doc`, `start` and `end`, the class's `first` span as a struct of those fields, and
    `class_size`. `block_items` limits the work per task and does not affect the result.
    """
    spans = materialize(spans, "spans")
    items = materialize(_deduplicate_spans(spans), "items")
    members = materialize(_find_bucket_members(items, block_items), "members")
    colliding = items.join(members, "item", "left_semi").select("first.*", "item")
    texts = read_spans(docs, colliding).select(
        "item", col("bytes").cast("string").alias("text")
    )
    texts = materialize(texts, "colliding")

    components = _link(_assign_blocks(members, texts), measure)
    oversized = members.filter("blocks > 1")
    if not oversized.isEmpty():
        components = _link(
            _build_block_pairs(oversized, texts, components, measure, block_items),
            measure,
            components,
        )

    clustered = join_salted(spans, _summarize_classes(items, components), "content")
    return clustered.select("doc", "start", "end", "first", "class_size")


def _deduplicate_spans(spans: DataFrame) -> DataFrame:
    return (
        spans.groupBy("content")
        .agg(
            F.min(struct("doc", "start", "end")).alias("first"),
            F.count("*").alias("copies"),
            F.max("keys").alias("keys"),
        )
        .filter("copies > 1 OR size(keys) > 0")
        .withColumn("item", monotonically_increasing_id())
    )


def _find_bucket_members(items: DataFrame, block_items: int) -> DataFrame:
    """Return the items for each shared `key`, deduplicating buckets with identical members."""
    weight = floor((col("first.end") - col("first.start")) / _ITEM_BYTES) + 1
    entries = items.select("item", weight.alias("weight"), explode("keys").alias("key"))
    buckets = (
        entries.groupBy("key")
        .agg(
            F.min("item").alias("lowest"),
            F.max("item").alias("highest"),
            bit_xor(xxhash64("item")).alias("membership"),
            ceil(F.sum("weight") / block_items).alias("blocks"),
        )
        .filter("lowest < highest")
        .groupBy("lowest", "membership", "blocks")
        .agg(F.min("key").alias("key"))
    )
    return join_salted(entries, buckets.select("key", "blocks"), "key")


def _assign_blocks(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Hash each bucket's items into blocks, replicating a few to a second block to connect them."""
    item_hash = xxhash64("item", "key")
    primary = _hash_index(col("blocks"))
    secondary = when(
        item_hash % _ITEMS_PER_BRIDGE == 0, pmod(xxhash64(item_hash), "blocks")
    )
    block_indices = array_distinct(array(primary, coalesce(secondary, primary)))
    assigned = members.join(texts, "item").withColumn("number", explode(block_indices))
    return assigned.select(xxhash64("key", "number"), "item", "text").toDF(
        "block", "label", "text"
    )


def _build_block_pairs(
    oversized: DataFrame,
    texts: DataFrame,
    components: DataFrame,
    measure: Measure,
    block_items: int,
) -> DataFrame:
    """Pair each block outside a bucket's bulk with itself and every other block in the bucket."""
    labelled = _with_labels(texts.join(oversized, "item", "left_semi"), components)
    candidates = materialize(
        _filter_link_candidates(materialize(labelled, "crowded"), measure), "linkable"
    )
    members = oversized.select("key", "item", "weight").join(candidates, "item")

    bulk_weight = greatest("main.weight", "weak")
    buckets = (
        members.groupBy("key", "label")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(when(col("is_weak"), col("weight"))).alias("weak"),
        )
        .groupBy("key")
        .agg(
            F.max(struct("weight", "label")).alias("main"),
            *(F.sum(name).alias(name) for name in ("weight", "weak")),
        )
        .select(
            "key",
            when(col("main.weight") == bulk_weight, col("main.label")).alias(
                "bulk_label"
            ),
            ceil(bulk_weight / block_items).alias("bulk_blocks"),
            ceil((col("weight") - bulk_weight) / block_items).alias("stray_blocks"),
        )
        .filter("stray_blocks > 0")
    )
    num_residual = col("stray_blocks")
    num_bulk = col("bulk_blocks")
    in_bulk = coalesce(col("label") == col("bulk_label"), "is_weak")
    block_index = when(in_bulk, num_residual + _hash_index(num_bulk)).otherwise(
        _hash_index(num_residual)
    )
    paired_indices = _index_range(
        when(in_bulk, num_residual).otherwise(num_residual + num_bulk)
    )
    assigned = join_salted(members, buckets, "key").withColumn(
        "partner", explode(paired_indices)
    )
    pair_key = xxhash64(
        "key", least(block_index, "partner"), greatest(block_index, "partner")
    )
    return assigned.select(pair_key.alias("block"), "label", "text")


def _filter_link_candidates(texts: DataFrame, measure: Measure) -> DataFrame:
    """Keep items that share enough tokens with other classes to possibly match one of them.

    `is_weak` flags items whose overlap is too low to match another weak item.
    """
    tokens = texts.mapInArrow(
        partial(_extract_tokens, measure),
        "item bigint, label bigint, size bigint, token bigint",
    )
    token_flags = tokens.groupBy("token").agg(
        (F.min("label") < F.max("label")).alias("is_shared")
    )
    overlap_ratio = col("count") / col("size")
    candidates = (
        join_salted(tokens, token_flags.filter("is_shared"), "token", "left_semi")
        .groupBy("item", "size")
        .count()
        .filter(overlap_ratio >= measure.threshold)
    )
    is_weak = overlap_ratio < measure.needed_share - _ROUNDING_ALLOWANCE
    return texts.join(candidates.select("item", is_weak.alias("is_weak")), "item")


def _summarize_classes(items: DataFrame, components: DataFrame) -> DataFrame:
    """Return the class's `first` span and `class_size` for each `content` in a multi-span class."""
    roots = components.select(col("parent").alias("node"), "parent").distinct()
    labelled = _with_labels(items.drop("keys"), components.unionByName(roots))
    matched = materialize(labelled.filter("is_linked OR copies > 1"), "accompanied")
    classes = matched.groupBy("label").agg(
        F.min("first").alias("first"), F.sum("copies").alias("class_size")
    )
    return join_salted(matched.select("content", "label"), classes, "label").drop(
        "label"
    )


def _with_labels(items: DataFrame, components: DataFrame) -> DataFrame:
    """Add each item's class `label` and an `is_linked` flag for items that are component nodes."""
    joined = items.join(components.toDF("item", "label"), "item", "left")
    return joined.withColumns(
        {"is_linked": isnotnull("label"), "label": coalesce("label", "item")}
    )


def _index_range(count: Column) -> Column:
    return sequence(lit(0).cast("bigint"), count - 1)


def _hash_index(count: Column) -> Column:
    return pmod(xxhash64("key", "item"), count)


def _link(
    blocks: DataFrame, measure: Measure, known: DataFrame | None = None
) -> DataFrame:
    """Link similar items within `blocks` (`block`, `label`, `text`).

    Returns the connected components as star graphs, in which each node points to its root.
    """
    partitioned = blocks.repartition("block").sortWithinPartitions("block")
    edges = partitioned.mapInArrow(
        partial(_link_blocks, measure), "node bigint, parent bigint"
    )
    return connected_components(edges if known is None else edges.unionByName(known))


def _extract_tokens(
    measure: Measure, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "text"):
        tokens = measure.tokens(
            hash_shingles(Words.of(batch["text"]).hashes, measure.shingle_words)
        )
        items = batch.select(["item", "label"]).append_column(
            "size", pa.array(tokens.sizes)
        )
        values = pa.array(tokens.values.view(np.int64))
        yield items.take(tokens.owners()).append_column("token", values)


def _link_blocks(
    measure: Measure, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Connect all matches in a task using union-find, emitting at most one edge per label."""
    parents: dict[int, int] = {}

    def find_root(label: int) -> int:
        while label in parents:
            parents[label] = parents.get(parents[label], parents[label])
            label = parents[label]
        return label

    for batch in arrays.rebatch_by_key(arrays.slice_batches(batches, "text"), "block"):
        sequences = hash_shingles(Words.of(batch["text"]).hashes, measure.shingle_words)
        tokens, labels = measure.tokens(sequences), batch["label"].to_pylist()
        for first, last in zip(
            *arrays.runs(arrays.is_run_start(batch["block"].to_numpy()))
        ):
            roots = np.array([find_root(label) for label in labels[first : last + 1]])
            block = sequences.rows(first, last + 1), tokens.rows(first, last + 1)
            parents.update(_iter_class_merges(measure, roots, *block))
    if parents:
        yield pa.record_batch(
            {"node": list(parents), "parent": list(map(find_root, parents))}
        )


def _iter_class_merges(
    measure: Measure, roots: np.ndarray, sequences: Ragged, tokens: Ragged
) -> Iterator[tuple[int, int]]:
    """Yield (old root, new root) for each edge that merges two classes in a block."""
    vocabulary, token_ids = np.unique(tokens.values, return_inverse=True)
    encoded = Ragged(token_ids, tokens.offsets)
    sizes = tokens.sizes
    for i in range(1, len(roots)):
        if (roots[:i] == roots[i]).all():
            continue
        token_mask = np.zeros(len(vocabulary), np.int32)
        token_mask[encoded.row(i)] = 1
        overlap = np.add.reduceat(
            token_mask[token_ids[: encoded.offsets[i]]], encoded.offsets[:i]
        )
        upper_bounds = measure.at_most(overlap, sizes[i], sizes[:i])
        for j in np.flatnonzero(
            (upper_bounds >= measure.threshold) & (roots[:i] != roots[i])
        ):
            low, high = sorted((int(roots[i]), int(roots[j])))
            if low != high and measure.confirms(sequences.row(i), sequences.row(j)):
                roots[roots == high] = low
                yield high, low
