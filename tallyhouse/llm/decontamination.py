"""Detect benchmark items in documents, including variants with different numbers, names or units.

Texts are normalized to templates: lowercase words without punctuation, with a typed placeholder for
each number, name (any capitalized word except a stop word) and unit. Template windows are joined on
their hashes. Matches with the same relative offset form a passage, which is a leak if it is long
enough and either verbatim or consistent: wherever the item repeats a value, so does the passage.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    least,
    lit,
    lower,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.arrays import Ragged
from tallyhouse.llm.corpus import (
    DOC_FIELD,
    select_keyed_texts,
    text_or_empty,
    join_on_doc_key,
)
from tallyhouse.llm.vocabulary import ALL_STOP_WORDS, NUMBER_WORDS, PRONOUNS, UNITS
from tallyhouse.llm.words import Words, hash_words_lowercase
from tallyhouse.operators.joins import join_salted
from tallyhouse.sources.scratch import materialize

_WINDOW_SCHEMA = "window bigint, place int, n_words int, slots array<bigint>"
_NUMBER, _NAME, _UNIT, _PRONOUN = arrays.hash_multipliers(4)

# The Bloom filter is broadcast, so it is capped at 32 MB. Saturation only adds false positives.
_BLOOM_BITS_PER_WINDOW = 4096
_MAX_BLOOM_BITS = 1 << 28


@dataclass(frozen=True)
class TemplateMatching:
    """Thresholds for leak detection.

    Matching windows must cover `leak_words` words of an item, or all of a shorter item. Items
    shorter than one window are insufficient evidence of a leak and never match.
    """

    window_words: int = 8
    leak_words: int = 13


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, method: TemplateMatching = TemplateMatching()
) -> DataFrame:
    """Return the leaked passages: `doc`, `item_id`, `first_word`, `n_words` and `is_verbatim`.

    The corpus is scanned once. A Bloom filter of the benchmark's hashes drops nearly all
    non-matching windows before the join.
    """
    item_windows = _expand_case_variants(benchmark).mapInArrow(
        partial(_extract_template_windows, method.window_words, None),
        f"item_id bigint, spelling bigint, {_WINDOW_SCHEMA}",
    )
    item_windows = materialize(item_windows, "item-windows")
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows)
    )
    candidates = select_keyed_texts(docs).mapInArrow(
        partial(_extract_template_windows, method.window_words, bloom_filter),
        f"{DOC_FIELD}, {_WINDOW_SCHEMA}",
    )
    candidates = candidates.drop("n_words").toDF("doc", "window", "found_at", "found")
    matches = join_salted(
        materialize(candidates, "suspect-windows"), item_windows, "window"
    )
    return _find_leaked_passages(matches, method.leak_words)


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, method: TemplateMatching = TemplateMatching()
) -> DataFrame:
    """Add `is_contaminated`, `leaked_items` (sorted ids) and `leaked_words` (word count).

    Null or empty documents are clean, and null or empty items never match. An item without an id
    is listed as null. Text is never truncated, and duplicate rows get the same result. Existing
    columns with these names are replaced. An empty benchmark leaves all rows clean, and empty
    input yields empty output.
    """
    passages = find_leaks(docs, benchmark, method)
    item_leaks = passages.groupBy("doc", "item_id").agg(
        F.max("n_words").alias("n_words")
    )
    doc_leaks = item_leaks.groupBy("doc").agg(
        lit(True).alias("is_contaminated"),
        sort_array(collect_list(struct("item_id")))["item_id"].alias("leaked_items"),
        F.sum("n_words").alias("leaked_words"),
    )
    defaults = {
        "is_contaminated": lit(False),
        "leaked_items": array(),
        "leaked_words": lit(0),
    }
    marked = join_on_doc_key(docs, materialize(doc_leaks, "leaks"))
    return marked.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, method: TemplateMatching = TemplateMatching()
) -> DataFrame:
    """Drop the rows that `mark_contaminated` would flag, leaving the rest unchanged."""
    contaminated = find_leaks(docs, benchmark, method).select("doc").distinct()
    return join_on_doc_key(docs, materialize(contaminated, "leaks"), "left_anti")


def _expand_case_variants(benchmark: DataFrame) -> DataFrame:
    """Return each item as written and lowercased, as names are undetectable in single-case text."""
    text = explode(array(text_or_empty(), lower(text_or_empty()))).alias("text")
    items = benchmark.select(col("item_id").cast("bigint"), text).distinct()
    return items.select("item_id", xxhash64("text").alias("spelling"), "text")


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Return a bit array, stored as 64-bit words, with one bit set per window hash."""
    n_bits = min(
        1 << (_BLOOM_BITS_PER_WINDOW * (windows.count() + 1)).bit_length(),
        _MAX_BLOOM_BITS,
    )
    word_index = shiftright(col("window").bitwiseAND(n_bits - 1), 6).alias("place")
    bit_mask = expr("shiftleft(1L, int(`window` & 63))")
    nonzero_words = (
        windows.groupBy(word_index).agg(bit_or(bit_mask).alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(n_bits // 64, np.int64)
    bloom_filter[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _find_leaked_passages(matches: DataFrame, leak_words: int) -> DataFrame:
    """Group matches into passages, each bounded by its item's length, and return the leaks."""
    passage_keys = ["doc", "item_id", "spelling", "shift", "needed"]
    words = matches.withColumns(
        {
            "shift": col("found_at") - col("place"),
            "needed": least("n_words", lit(leak_words)),
            "is_same": col("slots") == col("found"),
        }
    ).select("*", posexplode(arrays_zip("slots", "found")).alias("step", "filling"))
    position = col("place") + col("step")
    passages = words.groupBy(*passage_keys).agg(
        F.min("found_at").alias("first_word"),
        size(collect_set(position)).alias("n_words"),
        size(collect_set(when(col("is_same"), position))).alias("n_same"),
        collect_set(when(col("filling.slots") != 0, col("filling"))).alias("fillings"),
    )
    is_consistent = size(array_distinct("fillings.slots")) == size("fillings")
    n_matched = when(is_consistent, col("n_words")).otherwise(col("n_same"))
    return (
        passages.filter(n_matched >= col("needed"))
        .groupBy("doc", "item_id", "shift")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max(n_matched).alias("n_words"),
            (F.max("n_same") == F.max(n_matched)).alias("is_verbatim"),
        )
        .drop("shift")
    )


def _extract_template_windows(
    width: int, sieve: Broadcast | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode `text` into template windows, prefiltered by the Bloom filter `sieve` if given.

    `slots` holds the hash of each placeholder's value, and 0 elsewhere.
    """
    for batch in arrays.slice_batches(batches, "text"):
        words = Words.of(batch["text"], _is_word_byte)
        literal, template = words.hashes.values, _hash_template_words(words)
        # Exclude pronouns from the slots, since "her" can validly map to both "him" and "his".
        slots = np.where(
            (template == literal) | (template == _PRONOUN), 0, literal
        ).view(np.int64)

        # A window of mostly placeholders would match any table or title, so require an exact match.
        starts, slots_before = words.hashes.window_starts(
            width
        ), arrays.sizes_to_offsets(slots != 0)
        needs_exact_match = (
            slots_before[starts + width] - slots_before[starts] > width // 2
        )
        fuzzy, exact = (
            arrays.hash_windows(v, range(width))[starts] for v in (template, literal)
        )
        hashes = arrays.mix64(np.where(needs_exact_match, exact, fuzzy)).view(np.int64)
        if sieve is not None:
            is_hit = (
                sieve.value[(hashes >> 6) & (len(sieve.value) - 1)] >> (hashes & 63) & 1
                == 1
            )
            starts, hashes = starts[is_hit], hashes[is_hit]

        rows = words.hashes.owners_of(starts)
        slot_values = slots[starts[:, None] + np.arange(width)].ravel()
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(rows)
                    for name in batch.schema.names
                    if name != "text"
                },
                "window": hashes,
                "place": (starts - words.hashes.starts[rows]).astype(np.int32),
                "n_words": words.hashes.sizes[rows].astype(np.int32),
                "slots": pa.ListArray.from_arrays(
                    np.arange(len(rows) + 1) * width, slot_values
                ),
            }
        )


def _hash_template_words(words: Words) -> np.ndarray:
    """Return word hashes, with placeholders for numbers, names, units and pronouns."""
    literal = words.hashes.values
    word_bytes = Ragged.of_bytes(words.spelled)

    def is_in(vocabulary: Iterable[str]) -> np.ndarray:
        return np.asarray(
            pc.is_in(literal, pa.array(hash_words_lowercase(pa.array(vocabulary))))
        )

    template = literal.copy()
    is_capitalized = np.asarray(pc.utf8_is_title(words.spelled)) & (
        word_bytes.sizes > 1
    )
    template[is_capitalized & ~is_in(ALL_STOP_WORDS)] = _NAME
    template[is_in(UNITS)] = _UNIT
    template[is_in(PRONOUNS)] = _PRONOUN
    template[_is_digit(word_bytes.values[word_bytes.starts]) | is_in(NUMBER_WORDS)] = (
        _NUMBER
    )
    return template


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of letters, digits, and the periods and commas within numbers."""
    is_digit, lowered = _is_digit(data), data | 0x20
    mask = is_digit | ((lowered >= ord("a")) & (lowered <= ord("z"))) | (data >= 0x80)
    # These UTF-8 lead bytes start Latin-1 symbols, general punctuation, currency and other symbols.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    is_separator = (data == ord(".")) | (data == ord(","))
    mask[1:-1] |= is_separator[1:-1] & is_digit[:-2] & is_digit[2:]
    return mask


def _is_digit(data: np.ndarray) -> np.ndarray:
    return (data >= ord("0")) & (data <= ord("9"))
