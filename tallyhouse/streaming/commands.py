"""Streaming commands.

A feed is a landing folder for Parquet files; a topic may also be `kafka://<servers>/<topic>`.
By default, a run exits after consuming all available records. With `every`, it triggers at that
interval in seconds until SIGINT or SIGTERM. Either way, the next run resumes from the checkpoint.
`batch_size` limits the number of files or Kafka records per micro-batch.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.monitoring.requests import RolloutGate
from tallyhouse.sources.feeds import read_file_stream
from tallyhouse.sources.locations import open_source, read_topic_stream
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming import health, readings, totals
from tallyhouse.streaming.fan_out import SINKS, FanOut
from tallyhouse.streaming.runner import run_sinks, stop_on_signals
from tallyhouse.streaming.topic import (
    join_consumer_group,
    key_count_sink,
    reading_sink,
    filter_received_since,
)

TriggerSeconds = float | None
BatchSize = int | None


def _run_sink(name: str, sink: DataStreamWriter, every: TriggerSeconds) -> None:
    with stop_on_signals() as stop_event:
        run_sinks({name: sink}, every, stop_event)


def decode(
    spark: SparkSession,
    topic: str,
    store: str,
    every: TriggerSeconds = None,
    batch_size: BatchSize = None,
) -> None:
    """Decode the sensor topic into typed readings and rejected records."""
    messages = read_topic_stream(spark, topic, batch_size)
    _run_sink("decode", reading_sink(messages, TableStore(spark, store)), every)


def sinks(
    spark: SparkSession,
    topic: str,
    root: str,
    only: Sequence[Literal["documents", "timeseries"]] = SINKS,
    every: TriggerSeconds = None,
    batch_size: BatchSize = None,
) -> None:
    """Run the document and time-series sinks, each with its own store under `root`."""
    with stop_on_signals() as stop_event:
        FanOut(spark, root).run(
            read_topic_stream(spark, topic, batch_size), only, every, stop_event
        )


def count_keys(
    spark: SparkSession,
    topic: str,
    store: str,
    now: datetime,
    start: Literal["earliest", "latest"] = "earliest",
    every: TriggerSeconds = None,
    batch_size: BatchSize = None,
) -> None:
    """Count the topic's records per key. `start` applies only to a store's first run."""
    group_store = TableStore(spark, store)
    start_time = join_consumer_group(group_store, now if start == "latest" else None)
    messages = filter_received_since(
        read_topic_stream(spark, topic, batch_size, start_time), start_time
    )
    _run_sink("count_keys", key_count_sink(messages, group_store), every)


def hourly_means(
    spark: SparkSession,
    feed: str,
    store: str,
    every: TriggerSeconds = None,
    batch_size: BatchSize = None,
) -> None:
    """Maintain hourly means per sensor and route late readings to a separate table."""
    stream = read_file_stream(spark, feed, "sensor_readings", batch_size)
    _run_sink(
        "hourly_means",
        readings.hourly_means_sink(stream, TableStore(spark, store)),
        every,
    )


def latest(
    spark: SparkSession,
    feed: str,
    store: str,
    every: TriggerSeconds = None,
    batch_size: BatchSize = None,
) -> None:
    """Maintain the latest reading for each sensor."""
    stream = read_file_stream(spark, feed, "sensor_readings", batch_size)
    _run_sink(
        "latest", readings.latest_reading_sink(stream, TableStore(spark, store)), every
    )


def deduplicate(
    spark: SparkSession,
    feed: str,
    store: str,
    every: TriggerSeconds = None,
    batch_size: BatchSize = None,
) -> None:
    """Deduplicate sensor readings."""
    stream = read_file_stream(spark, feed, "sensor_readings", batch_size)
    _run_sink(
        "deduplicate",
        readings.distinct_reading_sink(stream, TableStore(spark, store)),
        every,
    )


def request_metrics(
    spark: SparkSession,
    feed: str,
    store: str,
    every: TriggerSeconds = None,
    batch_size: BatchSize = None,
) -> None:
    """Maintain per-minute request metrics for each endpoint."""
    requests = read_file_stream(spark, feed, "api_requests", batch_size)
    _run_sink(
        "request_metrics",
        totals.request_metrics_sink(requests, TableStore(spark, store)),
        every,
    )


def service_health(
    spark: SparkSession,
    feed: str,
    store: str,
    every: TriggerSeconds = None,
    batch_size: BatchSize = None,
) -> None:
    """Evaluate each service's success and error checks over a two-minute sliding window."""
    requests = read_file_stream(spark, feed, "api_requests", batch_size)
    sink = health.service_health_sink(requests, TableStore(spark, store), RolloutGate())
    _run_sink("service_health", sink, every)


def category_revenue(
    spark: SparkSession,
    feed: str,
    source: str,
    store: str,
    every: TriggerSeconds = None,
    batch_size: BatchSize = None,
) -> None:
    """Maintain daily revenue per category, using the products table from `source`."""
    orders = read_file_stream(spark, feed, "raw_orders", batch_size)
    products = open_source(spark, source).read("shop_products")
    sink = totals.category_revenue_sink(orders, products, TableStore(spark, store))
    _run_sink("category_revenue", sink, every)
