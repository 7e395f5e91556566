"""Paragraph deduplication using MinHash locality-sensitive hashing (LSH).

A paragraph is a line with a minimum number of words. Paragraphs that collide in an LSH band are
compared by exact Jaccard similarity, and only the first in each connected component is kept.

Line-level matching misses passages that were pasted into the middle of a line or rewrapped. To
catch these, winnowing also selects fixed-length word windows whose hash is a local minimum. These
windows start at the same words in every copy, regardless of the surrounding text. They are too
short to tolerate an edit, so they bypass LSH and are matched exactly. Each match is then extended
to the passage boundaries.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from tallyhouse.errors import UsageError
from tallyhouse.llm import arrays
from tallyhouse.llm.arrays import Ragged
from tallyhouse.llm.corpus import select_keyed_texts
from tallyhouse.llm.margins import extend_matches
from tallyhouse.llm.similar import BLOCK_ITEMS, SPAN_SCHEMA, Jaccard, classify_spans
from tallyhouse.llm.spans import remove_spans
from tallyhouse.llm.words import Words, compute_digests, hash_shingles


@dataclass(frozen=True)
class ParagraphMinHash:
    """Configuration for duplicate paragraph detection.

    Spans shorter than `paragraph_words` are never removed. `recall` is the collision probability
    for a pair of paragraphs exactly at the similarity threshold. An exact duplicate of
    `passage_words` words is always detected. Winnowed windows can miss up to
    `passage_words - paragraph_words` words at either end of it, which are recovered by searching
    within `margin_bytes`.
    """

    measure: Jaccard = Jaccard()
    recall: float = 0.995
    most_hashes: int = 48
    paragraph_words: int = 32
    passage_words: int = 51
    margin_bytes: int = 512
    block_items: int = BLOCK_ITEMS


def tune_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the most selective (bands, hashes per band) that achieves `recall` at `threshold`."""
    for rows in range(max_hashes, 0, -1):
        miss_probability = 1 - threshold**rows
        for bands in range(1, max_hashes // rows + 1):
            if 1 - miss_probability**bands >= recall:
                return bands, rows
    raise UsageError(
        f"{max_hashes} hashes can't reach a recall of {recall} at {threshold}"
    )


def remove_repeated_paragraphs(
    docs: DataFrame, method: ParagraphMinHash = ParagraphMinHash()
) -> DataFrame:
    """Remove paragraphs from `text` that duplicate an earlier one, within or across documents.

    Adds `removed_spans` and `n_removed`, measured in UTF-8 bytes of the input. Existing columns
    with these names are replaced, and `kept_bytes` is dropped. A removed span that would end
    mid-line is extended as long as the words match those around the first occurrence.

    Null and empty texts are unchanged, and long texts are searched in full. Null ids sort last,
    duplicate rows get the same result, and empty input produces empty output.
    """
    if not 0 < method.paragraph_words <= method.passage_words:
        raise UsageError("paragraph_words must lie between 1 and passage_words")
    banding = tune_bands(method.measure.threshold, method.recall, method.most_hashes)
    spans = select_keyed_texts(docs).mapInArrow(
        partial(_sketch_paragraphs, method, banding), SPAN_SCHEMA
    )
    classes = classify_spans(docs, spans, method.measure, method.block_items)
    is_duplicate = (col("doc") != col("first.doc")) | (col("start") >= col("first.end"))
    matches = (
        classes.filter(is_duplicate).select("doc", "start", "end", "first").distinct()
    )
    duplicate_spans = extend_matches(docs, matches, method.margin_bytes)
    cleaned_text = when(isnotnull("text"), col("kept_bytes").cast("string"))
    return (
        remove_spans(docs, duplicate_spans)
        .withColumn("text", cleaned_text)
        .drop("kept_bytes")
    )


def compute_band_keys(shingles: Ragged, banding: tuple[int, int]) -> np.ndarray:
    """Return one LSH bucket key per band for each row of shingles."""
    keys = np.zeros((len(shingles.starts), banding[0]), np.uint64)
    for band, multipliers in enumerate(
        arrays.hash_multipliers(math.prod(banding)).reshape(banding)
    ):
        for multiplier in multipliers:
            min_hashes = np.minimum.reduceat(
                shingles.values * multiplier, shingles.starts
            )
            keys[:, band] = arrays.mix64(keys[:, band] + min_hashes)
    return keys.view(np.int64)


def _sketch_paragraphs(
    method: ParagraphMinHash,
    banding: tuple[int, int],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "text"):
        words = Words.of(batch["text"])

        starts, counts = _find_line_ranges(
            words, Ragged.of_bytes(batch["text"]), method.paragraph_words
        )
        lines = words.stretches(starts, counts)
        keys = compute_band_keys(
            hash_shingles(lines, method.measure.shingle_words), banding
        )
        yield _build_span_batch(batch, words, starts, lines, keys)

        starts = _winnow_paragraph_starts(words.hashes, method)
        windows = words.stretches(starts, np.full(len(starts), method.paragraph_words))
        yield _build_span_batch(
            batch, words, starts, windows, np.empty((len(starts), 0), np.int64)
        )


def _find_line_ranges(
    words: Words, texts: Ragged, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and word count of each line with at least `min_words` words."""
    line_starts = np.union1d(
        np.flatnonzero(texts.values == ord("\n")) + 1, texts.offsets
    )
    word_starts = words.starts + np.repeat(texts.starts, words.hashes.sizes)
    bounds = np.searchsorted(word_starts, line_starts)
    counts = np.diff(bounds)
    return bounds[:-1][counts >= min_words], counts[counts >= min_words]


def _winnow_paragraph_starts(words: Ragged, method: ParagraphMinHash) -> np.ndarray:
    """Winnow windows so that every passage contains one (Schleimer, Wilkerson and Aiken, 2003)."""
    hashes = arrays.hash_windows(words.values, range(method.paragraph_words))
    min_indices = arrays.sliding_argmin(
        hashes, method.passage_words - method.paragraph_words + 1
    )
    selected = min_indices[words.window_starts(method.passage_words)]
    return selected[arrays.is_run_start(selected)]


def _build_span_batch(
    batch: pa.RecordBatch,
    words: Words,
    start_indices: np.ndarray,
    span_words: Ragged,
    keys: np.ndarray,
) -> pa.RecordBatch:
    key_offsets = np.arange(len(start_indices) + 1) * keys.shape[1]
    return pa.record_batch(
        {
            "doc": batch["doc"].take(words.hashes.owners_of(start_indices)),
            "start": words.starts[start_indices].astype(np.int32),
            "end": words.ends[start_indices + span_words.sizes - 1].astype(np.int32),
            "content": compute_digests(span_words),
            "keys": pa.ListArray.from_arrays(key_offsets, keys.ravel()),
        }
    )
