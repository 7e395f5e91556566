"""Exactly-once streaming writes to a table store, and helpers to run and stop sinks.

A sink is a `DataStreamWriter` that has not been started. Each sink has its own store, which also
holds its checkpoint.
"""

import logging
import math
import signal
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Event
from time import monotonic

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.errors import JobError
from tallyhouse.sources.changes import compact_partitions, upsert
from tallyhouse.sources.store import TableStore, Transaction

log = logging.getLogger(__name__)

BatchWriter = Callable[[Transaction, DataFrame], object]

# Every micro-batch adds small folders. Tiered compaction merges the folders of this many commits,
# then this many merged folders, and so on, so a partition's folder count grows logarithmically.
COMMITS_PER_MERGE = 50

_LAST_BATCH_ID_KEY = "last_batch_id"
_POLL_INTERVAL_SECONDS = 1


@dataclass(frozen=True)
class MaintainedSink:
    """A sink with time-based maintenance that runs every trigger interval and on completion."""

    writer: DataStreamWriter
    upkeep: Callable[[], object] = lambda: None


def exactly_once_sink(
    stream: DataFrame, store: TableStore, write_batch: BatchWriter
) -> DataStreamWriter:
    """Return a sink that commits each micro-batch atomically with its ID and skips replays."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.latest().progress.get(_LAST_BATCH_ID_KEY, -1)
        if batch_id < last_batch_id:
            raise JobError(f"the checkpoint of {store.root} is older than its tables")
        if batch_id == last_batch_id:
            # A stateful query commits its state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction() as txn:
            write_batch(txn, batch_df)
            txn.progress[_LAST_BATCH_ID_KEY] = batch_id
            _compact_due_folders(txn)

    writer = stream.writeStream.foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{store.root}/_checkpoint")


def upsert_sink(
    aggregated_df: DataFrame,
    store: TableStore,
    name: str,
    keys: Sequence[str],
    partition_by: str | None = None,
) -> DataStreamWriter:
    """Return a sink that upserts the updated rows of a streaming aggregation into a table."""

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        updates_df = batch_df.hint("rebalance")
        if name in txn:
            # Materialize first: an upsert rereads its input, and each read would update state again.
            updates_df = txn.replace(f"_{name}_changes", updates_df)
        upsert(txn, name, updates_df, keys, partition_by=partition_by)

    return exactly_once_sink(aggregated_df, store, write_batch).outputMode("update")


def _compact_due_folders(txn: Transaction) -> None:
    version, num_commits = txn.version + 1, 1
    while version % (num_commits * COMMITS_PER_MERGE) == 0:
        num_commits *= COMMITS_PER_MERGE
    for name in list(txn.tables) if num_commits > 1 else []:
        compact_partitions(
            txn, name, leave=txn.folders_up_to(name, version - num_commits)
        )


def run_sinks(
    sinks: Mapping[str, DataStreamWriter | MaintainedSink],
    every: float | None = None,
    stop: Event | None = None,
) -> None:
    """Run sinks concurrently until all available records are consumed.

    If `every` is set, run continuously with that trigger interval in seconds. Setting `stop` stops
    all sinks; the next run replays any in-flight batch. A sink failure is logged without stopping
    the others, and raised once all sinks have terminated.
    """
    trigger = {"availableNow": True}
    if every:
        trigger = {"processingTime": f"{round(every * 1000)} milliseconds"}
    active_queries: dict[str, StreamingQuery] = {}
    failures: dict[str, Exception] = {}
    maintained_sinks = {
        n: s if isinstance(s, MaintainedSink) else MaintainedSink(s)
        for n, s in sinks.items()
    }
    next_maintenance_at = dict.fromkeys(sinks, monotonic() + (every or math.inf))
    try:
        for name, sink in maintained_sinks.items():
            active_queries[name] = sink.writer.trigger(**trigger).start()
        while active_queries and not (stop and stop.is_set()):
            for name, query in list(active_queries.items()):
                try:
                    terminated = query.awaitTermination(_POLL_INTERVAL_SECONDS)
                    if terminated or monotonic() >= next_maintenance_at[name]:
                        maintained_sinks[name].upkeep()
                        next_maintenance_at[name] = monotonic() + (every or math.inf)
                except (StreamingQueryException, JobError) as error:
                    log.error("sink %s failed: %s", name, error)
                    failures[name], terminated = error, True
                if terminated:
                    active_queries.pop(name).stop()
    finally:
        for query in active_queries.values():
            query.stop()
    if failures:
        raise JobError(f"failed sinks: {', '.join(failures)}") from next(
            iter(failures.values())
        )


@contextmanager
def stop_on_signals() -> Iterator[Event]:
    """Yield an event that SIGINT and SIGTERM set instead of terminating the process."""
    stop_event = Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
