"""Compute 64-bit hashes of the words and word shingles in a batch of texts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm import arrays
from tallyhouse.llm.arrays import Ragged


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class Words:
    """Tokenized texts: one row of `hashes` per text, plus each word's byte offsets and string."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray
    spelled: pa.Array

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space,
    ) -> "Words":
        """Split texts into runs of bytes matching `is_word_byte`. Hashes are case-insensitive."""
        data = Ragged.of_bytes(texts)
        word_mask = is_word_byte(data.values)
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[data.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1

        buffers = arrays.sizes_to_offsets(ends - starts), data.values[word_mask]
        words = pa.LargeStringArray.from_buffers(
            len(starts), *map(pa.py_buffer, buffers)
        )
        hashes = Ragged(
            hash_words_lowercase(words), np.searchsorted(starts, data.offsets)
        )
        text_starts = np.repeat(data.starts, hashes.sizes)
        return cls(hashes, starts - text_starts, ends - text_starts, words)

    def stretches(self, start_indices: np.ndarray, counts: np.ndarray) -> Ragged:
        """Return one row of hashes for each range of consecutive words."""
        return Ragged(
            self.hashes.values[arrays.concat_ranges(start_indices, counts)],
            arrays.sizes_to_offsets(counts),
        )


def hash_words_lowercase(words: pa.Array) -> np.ndarray:
    """Lowercase and hash each word."""
    data = Ragged.of_bytes(pc.utf8_lower(words))
    block_counts = (data.sizes + 7) // 8
    block_indices = arrays.concat_ranges(0, block_counts)
    block_starts = np.repeat(data.starts, block_counts) + 8 * block_indices
    excess_bytes = np.maximum(
        block_starts + 8 - np.repeat(data.offsets[1:], block_counts), 0
    )
    values = arrays.sliding_uint64(data.values)[block_starts] << (
        8 * excess_bytes
    ).view(np.uint64)
    return Ragged(
        arrays.hash_combine(values, 8 * block_indices + excess_bytes),
        arrays.sizes_to_offsets(block_counts),
    ).sums()


def compute_digests(words: Ragged) -> pa.Array:
    """Return a 16-byte digest for each row of words."""
    positional_hashes = arrays.hash_combine(
        words.values, arrays.concat_ranges(0, words.sizes)
    )
    halves = [
        Ragged(hashes, words.offsets).sums()
        for hashes in (positional_hashes, arrays.mix64(positional_hashes))
    ]
    data = pa.py_buffer(np.column_stack(halves).tobytes())
    return pa.Array.from_buffers(pa.binary(16), len(words.starts), [None, data]).cast(
        pa.binary()
    )


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each shingle of `width` consecutive words. Shorter or empty rows yield one shingle."""
    hashes = np.append(arrays.hash_windows(words.values, range(width)), np.uint64(0))
    counts = np.maximum(words.sizes - width + 1, 1)
    values = hashes[arrays.concat_ranges(words.starts, counts)]
    offsets = arrays.sizes_to_offsets(counts)

    is_short = words.sizes < width
    sizes = words.sizes[is_short]
    short_row_words = words.values[arrays.concat_ranges(words.starts[is_short], sizes)]
    positional_hashes = arrays.hash_combine(
        short_row_words, arrays.concat_ranges(0, sizes)
    )
    values[offsets[:-1][is_short]] = Ragged(
        positional_hashes, arrays.sizes_to_offsets(sizes)
    ).sums()
    return Ragged(arrays.mix64(values), offsets)


def get_occurrence_indices(rows: Ragged) -> np.ndarray:
    """Return the number of earlier occurrences of each value within its row."""
    keys = arrays.hash_combine(rows.values, rows.owners())
    order = np.argsort(keys, kind="stable")
    first, last = arrays.runs(arrays.is_run_start(keys[order]))
    occurrence_indices = np.empty(len(keys), np.int64)
    occurrence_indices[order] = arrays.concat_ranges(0, last + 1 - first)
    return occurrence_indices
