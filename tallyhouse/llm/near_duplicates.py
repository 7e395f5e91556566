"""Near-duplicate detection with Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019).

A sketch holds a text's few smallest occurrence-labelled word shingles in their original order, so
two texts collide if they share many shingles in the same order. Banded alignment then verifies the
candidate pairs. Words are split on ASCII whitespace and compared in lowercase.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, to_json

from tallyhouse.llm import arrays
from tallyhouse.llm.arrays import Ragged
from tallyhouse.llm.corpus import doc_key, select_keyed_texts, join_on_doc_key
from tallyhouse.llm.similar import (
    BLOCK_ITEMS,
    SPAN_SCHEMA,
    EditSimilarity,
    classify_spans,
)
from tallyhouse.llm.words import Words, compute_digests, hash_shingles
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash parameters for near-duplicate detection.

    At an edit similarity of 0.8, texts share at least two thirds of their shingles. With 20
    sketches of 3 shingles, 99.9% of such pairs collide; recall is higher for more similar pairs.
    """

    measure: EditSimilarity = EditSimilarity()
    sketches: int = 20
    shingles_per_sketch: int = 3
    block_items: int = BLOCK_ITEMS

    def keys(self, words: Ragged) -> np.ndarray:
        """Return one hash per sketch for each row of `words`."""
        tokens = self.measure.tokens(hash_shingles(words, self.measure.shingle_words))
        keys = np.empty((len(tokens.starts), self.sketches), np.uint64)
        for sketch, multiplier in enumerate(arrays.hash_multipliers(self.sketches)):
            ranks = arrays.pack_hash_positions(tokens.values * multiplier)
            min_positions = []
            for _ in range(self.shingles_per_sketch):
                min_positions.append(
                    np.minimum.reduceat(ranks, tokens.starts) & arrays.LOW_32_MASK
                )
                ranks[min_positions[-1]] |= ~arrays.LOW_32_MASK
            keys[:, sketch] = multiplier
            for positions in np.sort(min_positions, axis=0):
                keys[:, sketch] = arrays.mix64(
                    keys[:, sketch] + tokens.values[positions]
                )
        return keys.view(np.int64)


def mark_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add `class_id` (the smallest id in the duplicate class), `class_size` and `is_duplicate`.

    Every document in a class except the first is a duplicate. Texts with no words, including nulls,
    form one class, and texts shorter than a shingle only match texts with the same words. Text is
    never truncated for alignment. Identical rows each count towards the size and get the same
    result. Null ids sort last. Existing columns with these names are replaced, and empty input
    yields empty output.
    """
    marked = join_on_doc_key(docs, _find_duplicate_classes(docs, method))
    return marked.withColumns(
        {
            "class_id": coalesce("class_id", "doc_id"),
            "class_size": coalesce("class_size", lit(1)),
            "is_duplicate": coalesce("is_duplicate", lit(False)),
        }
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return one unchanged row per `mark_near_duplicates` class, keeping the first document.

    Ties between rows with the same id and text are broken by their remaining columns.
    """
    duplicates = _find_duplicate_classes(docs, method).filter("is_duplicate")
    tiebreaker = to_json(col("row").dropFields("text"))
    keyed = docs.select(doc_key(), struct("*").alias("row"))
    distinct = keyed.groupBy("doc").agg(min_by("row", tiebreaker).alias("row"))
    return (
        distinct.join(duplicates, "doc", "left")
        .filter("is_duplicate IS NULL")
        .select("row.*")
    )


def _find_duplicate_classes(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    spans = select_keyed_texts(docs).mapInArrow(
        partial(_compute_sketches, method), SPAN_SCHEMA
    )
    classes = classify_spans(docs, spans, method.measure, method.block_items).select(
        "doc",
        col("first.doc.id").alias("class_id"),
        "class_size",
        (col("doc") != col("first.doc")).alias("is_duplicate"),
    )
    return materialize(classes.distinct(), "classes")


def _compute_sketches(
    method: OrderMinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "text"):
        word_hashes = Words.of(batch["text"]).hashes
        keys = method.keys(word_hashes).ravel()
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "start": np.zeros(len(batch), np.int32),
                "end": Ragged.of_bytes(batch["text"]).sizes.astype(np.int32),
                "content": compute_digests(word_hashes),
                "keys": pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * method.sketches, keys
                ),
            }
        )
