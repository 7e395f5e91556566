"""Exact substring deduplication using a depth-limited radix sort of suffixes.

Suffixes are sorted only by their first `depth` bytes (their window), so the groups that remain tied
are exactly the duplicate windows. To keep shuffles small, each window is keyed by its anchor, or
minimizer: its 32-byte substring with the minimum hash. Identical windows share an anchor, as do
long runs of adjacent windows.

1. Count anchors. A window whose anchor occurs only once is unique and needs no sorting.
2. Shuffle the remaining runs of windows by anchor, each run as a single chunk of text.
3. In each task, sort the suffixes with an MSD radix sort that compares the actual bytes.

To handle skew, chunks whose anchor has too many windows are first sorted within their current
partition, leaving one copy of each window per batch slice. Those windows are then repartitioned
individually by a hash of their full content.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline_outer,
    lit,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.errors import UsageError
from tallyhouse.llm import arrays
from tallyhouse.llm.arrays import Ragged
from tallyhouse.llm.corpus import DOC_FIELD, select_keyed_texts
from tallyhouse.llm.expressions import byte_range, let
from tallyhouse.llm.spans import read_spans, remove_spans
from tallyhouse.operators.joins import join_salted
from tallyhouse.sources.scratch import materialize, temporarily_stored

_DIGIT_BYTES = 8
_ANCHOR_BYTES = 32
_SEGMENT_BYTES = 1 << 16
_SPAN_SCHEMA = f"{DOC_FIELD}, start int, end int"
_PIECE_ORDER = ("anchor", "doc", "start")


def remove_repeated_windows(
    docs: DataFrame, depth: int = 100, group_windows: int = 1 << 17
) -> DataFrame:
    """Remove every byte covered by a `depth`-byte substring that also occurs earlier.

    Occurrences are ordered by document id (nulls last), then by offset. Substrings may overlap,
    never cross documents, and are matched against the original input. Adds `removed_spans`,
    `n_removed` and `kept_bytes`, replacing existing columns with these names. A removed span may
    split a multi-byte character.

    Null texts are treated as empty, long texts are searched in full, duplicate rows get the same
    result, and empty input produces empty output. `group_windows` limits memory per task and does
    not affect the result.
    """
    if depth < _DIGIT_BYTES:
        raise UsageError(f"the depth must be at least {_DIGIT_BYTES} bytes")
    runs = _find_candidate_runs(docs, depth, group_windows)
    with temporarily_stored(read_spans(docs, runs), "pieces") as chunks:
        duplicate_spans = materialize(_find_duplicate_spans(chunks, depth), "repeats")
    return remove_spans(docs, duplicate_spans)


def _find_duplicate_spans(chunks: DataFrame, depth: int) -> DataFrame:
    skewed = chunks.filter("is_crowded").sortWithinPartitions(*_PIECE_ORDER)
    deduped = skewed.mapInArrow(
        partial(_deduplicate_within_slices, depth), f"{_SPAN_SCHEMA}, bytes binary"
    )
    deduped = materialize(deduped, "thinned")
    rekeyed_windows = deduped.filter("bytes IS NOT NULL").withColumn(
        "anchor", xxhash64("bytes")
    )

    return (
        chunks.filter("NOT is_crowded")
        .select(*_PIECE_ORDER, "bytes")
        .unionByName(rekeyed_windows.drop("end"))
        .repartition("anchor")
        .sortWithinPartitions(*_PIECE_ORDER)
        .mapInArrow(partial(_find_repeats, depth), _SPAN_SCHEMA)
        .unionByName(deduped.filter("bytes IS NULL").drop("bytes"))
    )


def find_repeats_by_radix_sort(
    data: np.ndarray, starts: np.ndarray, is_group_start: np.ndarray, depth: int
) -> np.ndarray:
    """Return the offsets of `depth`-byte windows that duplicate one listed earlier in their group.

    `is_group_start` marks the first entry of each group in `starts`. Each pass stably sorts the
    groups by the next digit and splits them. Singleton groups are excluded from later passes.
    """
    all_digits = arrays.sliding_uint64(data)
    for offset in _digit_offsets(depth):
        digits = all_digits[starts + offset]
        differs = arrays.is_run_start(digits) & ~is_group_start
        if not differs.any():
            continue
        groups = np.cumsum(is_group_start)
        needs_sort = np.zeros(groups[-1] + 1, bool)
        needs_sort[groups[differs]] = True
        to_sort = np.flatnonzero(needs_sort[groups])
        order = np.arange(len(starts))
        order[to_sort] = to_sort[
            np.lexsort((digits[to_sort].byteswap(), groups[to_sort]))
        ]
        is_group_start = is_group_start | arrays.is_run_start(digits[order])
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        starts = starts[order[is_tied]]
        is_group_start = is_group_start[is_tied]
    return np.sort(starts[~is_group_start])


def _digit_offsets(length: int) -> list[int]:
    """Return the byte offset of each radix digit. The last digit may overlap the previous one."""
    return [
        min(offset, length - _DIGIT_BYTES) for offset in range(0, length, _DIGIT_BYTES)
    ]


def _find_candidate_runs(docs: DataFrame, depth: int, group_windows: int) -> DataFrame:
    schema = f"{_SPAN_SCHEMA}, anchor bigint, sightings int"
    anchored = _split_into_segments(docs, depth).mapInArrow(
        partial(_extract_anchored_runs, depth), schema
    )
    window_count = F.sum(col("end") - col("start") - depth + 1)
    with temporarily_stored(anchored, "anchors") as runs:
        repeated_anchors = (
            runs.groupBy("anchor")
            .agg(
                F.sum("sightings").alias("total"),
                (window_count > group_windows).alias("is_crowded"),
            )
            .filter("total > 1")
        )
        candidates = join_salted(runs.drop("sightings"), repeated_anchors, "anchor")
        return materialize(
            candidates.select("doc", "start", "end", "anchor", "is_crowded"), "runs"
        )


def _split_into_segments(docs: DataFrame, depth: int) -> DataFrame:
    """Split texts into bounded-size segments that overlap so each window fits within one."""

    def build_segments(data: Column) -> Column:
        def build_segment(start: Column) -> Column:
            content = byte_range(data, start, start + _SEGMENT_BYTES + depth - 1)
            return struct(start.alias("start"), content.alias("bytes"))

        return transform(
            sequence(lit(0), F.length(data), lit(_SEGMENT_BYTES)), build_segment
        )

    return select_keyed_texts(docs).select(
        "doc", inline_outer(let(col("text").cast("binary"), build_segments))
    )


def _extract_anchored_runs(
    depth: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that share an anchor. `sightings` is 2 if it recurs within the run."""
    anchor_bytes = min(_ANCHOR_BYTES, max(depth // 2, _DIGIT_BYTES))
    for batch in arrays.slice_batches(batches, "bytes", _SEGMENT_BYTES):
        data = Ragged.of_bytes(batch["bytes"])
        digits = arrays.mix64(arrays.sliding_uint64(data.values).copy())
        hashes = arrays.hash_windows(digits, _digit_offsets(anchor_bytes))
        starts = data.window_starts(depth)
        anchor_offsets = arrays.sliding_argmin(hashes, depth - anchor_bytes + 1)[starts]
        first, last = arrays.runs(
            arrays.is_run_start(hashes[anchor_offsets]) | _is_after_gap(starts)
        )
        yield pa.record_batch(
            {
                **_to_document_spans(batch, data, starts[first], starts[last] + depth),
                "anchor": hashes[anchor_offsets[first]].view(np.int64),
                "sightings": 1
                + (anchor_offsets[first] != anchor_offsets[last]).astype(np.int32),
            }
        )


def _find_repeats(
    depth: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans from ordered chunks, one batch slice at a time.

    Only chunks containing the last anchor's first occurrences carry over to the next slice.
    """
    carryover: list[pa.RecordBatch] = []
    for new_batch in arrays.slice_batches(batches, "bytes"):
        batch = pa.concat_batches([*carryover, new_batch])
        data, first_offsets, duplicates = _sort_pieces(batch, depth)
        yield pa.record_batch(duplicates)
        anchors = batch["anchor"].to_numpy()
        last_group_start = data.offsets[np.searchsorted(anchors, anchors[-1])]
        carryover = [
            batch.take(
                np.unique(
                    data.owners_of(first_offsets[first_offsets >= last_group_start])
                )
            )
        ]


def _deduplicate_within_slices(
    depth: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each slice's duplicate spans with null `bytes`, then one row per distinct window."""
    for batch in arrays.slice_batches(batches, "bytes"):
        data, first_offsets, duplicates = _sort_pieces(batch, depth)
        yield pa.record_batch(
            {**duplicates, "bytes": pa.nulls(len(duplicates["doc"]), pa.binary())}
        )
        windows = np.lib.stride_tricks.sliding_window_view(data.values, depth)[
            first_offsets
        ]
        buffers = [None, pa.py_buffer(windows.tobytes())]
        contents = pa.Array.from_buffers(pa.binary(depth), len(first_offsets), buffers)
        spans = _to_document_spans(batch, data, first_offsets, first_offsets + depth)
        yield pa.record_batch({**spans, "bytes": contents.cast(pa.binary())})


def _sort_pieces(batch: pa.RecordBatch, depth: int) -> tuple[Ragged, np.ndarray, dict]:
    """Return the chunk bytes, the offsets of first occurrences in them, and the duplicate spans."""
    data = Ragged.of_bytes(batch["bytes"])
    starts = data.window_starts(depth)
    is_group_start = arrays.is_run_start(
        np.repeat(batch["anchor"].to_numpy(), data.sizes - depth + 1)
    )
    dup_starts = find_repeats_by_radix_sort(data.values, starts, is_group_start, depth)
    is_dup = np.zeros(len(data.values), bool)
    is_dup[dup_starts] = True
    first, last = arrays.runs(_is_after_gap(dup_starts))
    return (
        data,
        starts[~is_dup[starts]],
        _to_document_spans(batch, data, dup_starts[first], dup_starts[last] + depth),
    )


def _is_after_gap(starts: np.ndarray) -> np.ndarray:
    return arrays.is_run_start(starts - np.arange(len(starts)))


def _to_document_spans(
    batch: pa.RecordBatch, data: Ragged, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Convert byte offsets within a batch slice to document-relative spans."""
    rows = data.owners_of(starts)
    shift = batch["start"].to_numpy()[rows] - data.offsets[rows]
    return {
        "doc": batch["doc"].take(rows),
        "start": (starts + shift).astype(np.int32),
        "end": (ends + shift).astype(np.int32),
    }
