"""Pack tokenized pieces into sequences using hierarchical best-fit-decreasing bin packing.

Each batch is packed within its partition, longest piece first, into the fullest bin that fits.
Most bins end up nearly full and are closed. The least full become the items of the next level,
which combines bins from many batches. This repeats up a tree until one task packs all remaining
items. Only the pieces in those open bins are ever shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.tokens import SEQUENCE_LENGTH
from tallyhouse.sources.scratch import materialize, temporarily_stored

# Each level passes at most one in `_FAN_IN` bins to the next, which keeps the tree shallow.
_FAN_IN = 4
_PLACEMENT_SCHEMA = "bin bigint, offset bigint, fill bigint, is_open boolean"


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    nearly_full: float = 0.998,
    group_items: int = 10_000,
) -> DataFrame:
    """Pack rows by `length`, adding a `sequence_id` and a contiguous, zero-based `offset` in it.

    A length that is null, negative or above `capacity` fails the job. Duplicate rows are packed
    separately. Ties are broken by row order, so the result depends on the partitioning; each level
    is materialized, so it is stable across task retries. Existing columns with these two names are
    replaced, and empty input yields empty output.
    """
    fit = partial(_place, capacity, nearly_full)
    items = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"),
        monotonically_increasing_id().alias("item"),
        col("length").cast("bigint").alias("size"),
    )
    with temporarily_stored(items, "pieces") as items:
        schema = f"{items.schema.toDDL()}, {_PLACEMENT_SCHEMA}"
        levels = [
            materialize(items.mapInArrow(partial(_pack_batches, fit), schema), "bins")
        ]

    n_groups = math.inf
    while n_groups > 1:
        items = (
            levels[-1]
            .filter("is_open AND item = bin")
            .selectExpr("item", "fill AS size")
        )
        n_groups = max(math.ceil(items.count() / max(group_items, _FAN_IN)), 1)
        grouped = items.withColumn("group", pmod(xxhash64("item"), lit(n_groups)))
        level = grouped.groupBy("group").applyInArrow(
            lambda group: fit(group.sort_by("item")),
            f"{grouped.schema.toDDL()}, {_PLACEMENT_SCHEMA}",
        )
        levels.append(materialize(level, "bins"))

    placements = reduce(_apply_parent_placements, reversed(levels))
    return placements.select("row.*", col("bin").alias("sequence_id"), "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into sequences, with the `offsets` where attention should reset."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces
    )
    return sequences.select(
        "sequence_id",
        "length",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and offset within the bin."""
    bin_ids = np.arange(len(sizes))
    offsets = np.zeros(len(sizes), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = (
        0  # Bit n is set while some bin has exactly n units of free space.
    )
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, free_space = int(sizes[item]), capacity
        if candidate_mask := free_space_mask >> size:
            free_space = size + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_ids[item] = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        offsets[item] = capacity - free_space
        bins_by_free_space[free_space - size].append(bin_ids[item])
        free_space_mask |= 1 << (free_space - size)
    return bin_ids, offsets


def _place(capacity: int, nearly_full: float, items: pa.Table) -> pa.Table:
    """Pack items and add the `_PLACEMENT_SCHEMA` columns. Each bin takes its first item's id."""
    sizes = items["size"].fill_null(-1).to_numpy()
    if ((sizes < 0) | (sizes > capacity)).any():
        raise ValueError(f"every length must lie between 0 and {capacity}")
    bin_ids, offsets = best_fit_decreasing(sizes, capacity)
    bin_loads = np.bincount(bin_ids, sizes, len(sizes)).astype(np.int64)

    bins = np.unique(bin_ids)
    least_full = bins[
        np.argsort(bin_loads[bins], kind="stable")[: math.ceil(len(bins) / _FAN_IN)]
    ]
    is_open = np.isin(
        bin_ids, least_full[bin_loads[least_full] < nearly_full * capacity]
    )
    return pa.table(
        [
            *items.columns,
            items["item"].take(bin_ids),
            offsets,
            bin_loads[bin_ids],
            is_open,
        ],
        [*items.column_names, "bin", "offset", "fill", "is_open"],
    )


def _pack_batches(
    fit: partial, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from fit(pa.table(batch)).to_batches()


def _apply_parent_placements(above: DataFrame, level: DataFrame) -> DataFrame:
    """Remap items in a level's open bins to the bins and offsets assigned by the parent level."""
    bin_mapping = above.select("item", "bin", "offset").toDF("bin", "new_bin", "shift")
    remapped = level.filter("is_open").join(bin_mapping, "bin")
    remapped = remapped.withColumns(
        {"bin": col("new_bin"), "offset": col("offset") + col("shift")}
    )
    return level.filter("NOT is_open").unionByName(remapped.select(*level.columns))
