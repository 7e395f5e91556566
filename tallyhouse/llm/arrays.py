"""NumPy helpers for work inside tasks, on slices of Arrow batches."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Working arrays are many times the size of their text, so text is taken in slices of this size.
SLICE_BYTES = 1 << 19

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
LOW_32_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Ragged:
    """Rows of differing length: row n is `values[offsets[n]:offsets[n + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> "Ragged":
        """View a string or binary column without nulls."""
        wide = column.cast(pa.large_binary())
        _, offsets, data = wide.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    def to_bytes(self) -> pa.Array:
        """Return each row's values as one binary value."""
        buffers = map(pa.py_buffer, (self.offsets * self.values.itemsize, self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, *buffers]
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, number: int) -> np.ndarray:
        """Return the values of one row."""
        return self.values[self.offsets[number] : self.offsets[number + 1]]

    def rows(self, first: int, stop: int) -> "Ragged":
        """Return a range of rows."""
        offsets = self.offsets[first : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def owners(self) -> np.ndarray:
        """Return the row of every value."""
        return np.repeat(np.arange(len(self.starts)), self.sizes)

    def owners_of(self, places: np.ndarray) -> np.ndarray:
        """Return the rows of some values."""
        return np.searchsorted(self.offsets, places, side="right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return every place from which `width` values lie in one row."""
        return concat_ranges(self.starts, np.maximum(self.sizes - width + 1, 0))

    def sums(self) -> np.ndarray:
        """Return each row's sum of hashes, modulo 2**64."""
        totals = np.zeros(len(self.values) + 1, np.uint64)
        np.cumsum(self.values, out=totals[1:])
        return np.diff(totals[self.offsets])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return where rows of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Return the ranges with these starts and sizes, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Mark the values that differ from the one before."""
    marks = np.ones(len(values), bool)
    marks[1:] = values[1:] != values[:-1]
    return marks


def runs(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and the last place of each run, given marks where one begins."""
    return np.flatnonzero(begins), np.flatnonzero(np.roll(begins, -1))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one. The constants are those of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_combine(values: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Hash each value together with a small number, such as its place."""
    return mix64(values + (numbers + 1).astype(np.uint64) * GOLDEN_GAMMA)


def hash_multipliers(count: int) -> np.ndarray:
    """Return odd constants. Multiplying by each puts well-mixed hashes in another order."""
    return hash_combine(GOLDEN_GAMMA, np.arange(count)) | np.uint64(1)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes from each place on as a little-endian number, zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_windows(values: np.ndarray, shifts: Iterable[int]) -> np.ndarray:
    """Hash, for each place, the values that lie at these distances from it."""
    hashes = np.zeros(len(values), np.uint64)
    for shift in shifts:
        hashes *= GOLDEN_GAMMA
        hashes[: max(len(values) - shift, 0)] += values[shift:]
    return hashes


def pack_hash_positions(hashes: np.ndarray) -> np.ndarray:
    """Put each hash's place in its lower half, so that a minimum tells where it was found."""
    return (hashes & ~LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return, for each `width` hashes in a row, the place of the leftmost smallest."""
    least, covered = pack_hash_positions(hashes), 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered = covered + step
    return (least & LOW_32_MASK).view(np.int64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, into parts with about `size` bytes in a column."""
    for batch in batches:
        starts = Ragged.of_bytes(batch[column]).starts
        for first, last in zip(*runs(is_run_start(starts // size))):
            yield batch.slice(first, last + 1 - first)


def rebatch_by_key(
    parts: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup parts that are sorted by a key, so that no key's rows are divided."""
    held: list[pa.RecordBatch] = []
    for part in parts:
        keys = part[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (held and held[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*held, part.slice(0, last_group)])
            held = []
        held.append(part.slice(last_group))
    if held:
        yield pa.concat_batches(held)
