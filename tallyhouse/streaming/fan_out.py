"""Run the document and time-series sinks as independent consumers of one topic."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.clock import utc_now
from tallyhouse.operators.joins import union_with_label
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.runner import run_sinks
from tallyhouse.streaming.topic import (
    get_consumer_progress,
    document_sink,
    timeseries_sink,
)

SINKS = ("documents", "timeseries")


@dataclass(frozen=True)
class FanOut:
    """Fans a topic out to sinks, each storing its output and checkpoint in `<root>/<sink>`."""

    spark: SparkSession
    root: str
    clock: Callable[[], datetime] = utc_now

    def store(self, sink_name: str) -> TableStore:
        """Return the table store for a sink."""
        return TableStore(self.spark, f"{self.root}/{sink_name}")

    def run(
        self,
        messages: DataFrame,
        sink_names: Sequence[str] = SINKS,
        every: float | None = None,
        stop: Event | None = None,
    ) -> None:
        """Run the sinks, each from its own checkpoint. See `run_sinks` for `every` and `stop`."""
        sinks = {
            "documents": document_sink(messages, self.store("documents"), self.clock),
            "timeseries": timeseries_sink(messages, self.store("timeseries")),
        }
        run_sinks({name: sinks[name] for name in sink_names}, every, stop)

    def progress(self) -> DataFrame:
        """Summarize consumed, accepted and rejected records per sink and topic partition."""
        return union_with_label(
            {name: get_consumer_progress(self.store(name)) for name in SINKS}, "sink"
        )
