"""Size-balanced sharding using a versioned map of fixed virtual slots.

Records are hash-partitioned by text into thousands of slots, so identical texts share a shard. A
small map assigns each slot to a shard. Rebalancing or adding a shard updates a few map entries, and
only the records in those slots move. The one exception to co-locating identical texts is a slot
larger than the mean shard size: its records are rehashed with their ids to spread the load.
"""

import json
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyhouse.errors import ConcurrentWriteError, UsageError
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize

VIRTUAL_SLOTS = 4096
_UNASSIGNED_SHARD = -1


@dataclass(frozen=True)
class ShardMap:
    """Maps virtual slots to shards. Records in `overweight` (skewed) slots are rehashed by id."""

    version: int
    shards: int
    owners: list[int]
    overweight: list[int]

    @classmethod
    def blank(cls, num_slots: int = VIRTUAL_SLOTS) -> Self:
        """Return a version 0 map with all slots unassigned."""
        return cls(0, 0, [_UNASSIGNED_SHARD] * num_slots, [])

    @classmethod
    def load(
        cls, spark: SparkSession, map_dir: str, version: int | None = None
    ) -> Self | None:
        """Load the given version (the latest by default), or return None if it doesn't exist."""
        names = files.list_names(
            spark, map_dir, "map-" if version is None else _map_file_name(version)
        )
        return (
            cls(**json.loads(files.read_text(spark, f"{map_dir}/{names[-1]}")))
            if names
            else None
        )

    def save(self, spark: SparkSession, map_dir: str) -> None:
        """Save this version. Existing versions are never overwritten."""
        path = f"{map_dir}/{_map_file_name(self.version)}"
        if not files.publish_text(spark, path, json.dumps(asdict(self))):
            raise ConcurrentWriteError(f"{path} exists already")


def shard_documents(
    docs: DataFrame, map_dir: str, num_shards: int, num_slots: int = VIRTUAL_SLOTS
) -> DataFrame:
    """Rebalance the shard map in `map_dir` for `docs`, save the new version, and apply it.

    `num_slots` only applies when creating the first map in a directory. It should be many times
    the maximum expected number of shards.
    """
    spark = docs.sparkSession
    shard_map = rebalance(
        ShardMap.load(spark, map_dir) or ShardMap.blank(num_slots), docs, num_shards
    )
    shard_map.save(spark, map_dir)
    return assign_shards(docs, shard_map)


def assign_shards(docs: DataFrame, shard_map: ShardMap) -> DataFrame:
    """Add `size` (UTF-8 bytes plus 1), `virtual_slot` and `shard` columns without a shuffle.

    Null text is treated as empty and a null id as a distinct id. Long texts are never split, and
    rows with the same id and text always share a shard; either can cause skew. Existing columns
    with these names are replaced, and empty input produces empty output.
    """
    slot = _virtual_slot(len(shard_map.owners), shard_map.overweight)
    slot_to_shard = from_json(lit(json.dumps(shard_map.owners)), "array<int>")
    return docs.withColumns(
        {"size": _record_size(), "virtual_slot": slot, "shard": slot_to_shard[slot]}
    )


def with_positions(sharded_docs: DataFrame, output_col: str = "position") -> DataFrame:
    """Add a consecutive 0-based row index per shard, ordered by virtual slot and id.

    The work is distributed across multiple tasks.
    """
    rows = sharded_docs.drop(output_col).select(
        "shard", struct("*").alias("row"), monotonically_increasing_id().alias("tie")
    )
    order = [col("row.virtual_slot"), col("row.doc_id"), col("tie")]
    numbered = with_running_totals(
        materialize(rows, "shards"), ["shard"], order, {"seen": lit(1)}
    )
    return numbered.select("row.*", (col("seen") - 1).alias(output_col))


def rebalance(
    old_map: ShardMap, docs: DataFrame, num_shards: int, tolerance: float = 0.01
) -> ShardMap:
    """Return the next map version, with shard sizes differing by at most `tolerance` of the mean.

    Slots are reassigned only if their shard was removed or balancing requires it. The tolerance
    may not be met when the data consists of a few large records.
    """
    num_slots = len(old_map.owners)
    if not 0 < num_shards <= num_slots:
        raise UsageError(f"the number of shards must lie between 1 and {num_slots}")
    loads = _compute_slot_bytes(docs, num_slots, old_map.overweight)
    skewed_slots = sorted(
        {
            *old_map.overweight,
            *np.flatnonzero(loads > loads.sum() / num_shards).tolist(),
        }
    )
    if skewed_slots != old_map.overweight:
        loads = _compute_slot_bytes(docs, num_slots, skewed_slots)

    slot_to_shard = np.array(old_map.owners)
    slot_to_shard[slot_to_shard >= num_shards] = _UNASSIGNED_SHARD
    _assign_orphaned_slots(slot_to_shard, loads, num_shards)
    _rebalance_slots(slot_to_shard, loads, num_shards, tolerance)
    return ShardMap(
        old_map.version + 1, num_shards, slot_to_shard.tolist(), skewed_slots
    )


def _assign_orphaned_slots(
    slot_to_shard: np.ndarray, loads: np.ndarray, num_shards: int
) -> None:
    """Place unassigned slots on the least loaded shard, largest first. Round-robin empty slots."""
    is_unassigned = slot_to_shard == _UNASSIGNED_SHARD
    totals = np.bincount(
        slot_to_shard[~is_unassigned], loads[~is_unassigned], num_shards
    ).astype(float)
    for slot in sorted(np.flatnonzero(is_unassigned), key=lambda slot: -loads[slot]):
        slot_to_shard[slot] = totals.argmin() if loads[slot] else slot % num_shards
        totals[slot_to_shard[slot]] += loads[slot]


def _rebalance_slots(
    slot_to_shard: np.ndarray, loads: np.ndarray, num_shards: int, tolerance: float
) -> None:
    """Greedily move slots from the largest shard to the smallest to minimize their size gap."""
    while True:
        totals = np.bincount(slot_to_shard, loads, num_shards)
        gap = totals.max() - totals.min()
        movable = np.flatnonzero(
            (slot_to_shard == totals.argmax()) & (loads > 0) & (loads < gap)
        )
        if gap <= tolerance * totals.mean() or not len(movable):
            return
        slot_to_shard[movable[np.abs(loads[movable] - gap / 2).argmin()]] = (
            totals.argmin()
        )


def _compute_slot_bytes(
    docs: DataFrame, num_slots: int, skewed_slots: list[int]
) -> np.ndarray:
    totals = (
        docs.groupBy(_virtual_slot(num_slots, skewed_slots))
        .agg(F.sum(_record_size()))
        .toArrow()
    )
    loads = np.zeros(num_slots, np.int64)
    loads[totals[0].to_numpy()] = totals[1].to_numpy()
    return loads


def _virtual_slot(num_slots: int, skewed_slots: list[int]) -> Column:
    text_slot = pmod(xxhash64(text_or_empty()), lit(num_slots))
    salted_slot = pmod(
        xxhash64(col("doc_id").cast("bigint"), text_or_empty()), lit(num_slots)
    )
    return (
        when(text_slot.isin(skewed_slots), salted_slot).otherwise(text_slot).cast("int")
    )


def _record_size() -> Column:
    return octet_length(text_or_empty()).cast("bigint") + 1


def _map_file_name(version: int) -> str:
    return f"map-{version:08d}.json"
