"""Streaming jobs that run to completion over a folder's source tables, using scratch stores."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.defaults import NOW
from tallyhouse.monitoring.requests import RolloutGate
from tallyhouse.operators.joins import union_with_label
from tallyhouse.sources.feeds import read_file_stream
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import ParquetFolder, read_table
from tallyhouse.streaming import health, readings, topic, totals
from tallyhouse.streaming.runner import run_sinks


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_file_stream(spark, ParquetFolder(spark, data_dir).path(table), table)


def _run_sink_to_completion(
    spark: SparkSession,
    data_dir: str,
    table: str,
    sink_factory: Callable[..., DataStreamWriter],
) -> TableStore:
    store = TableStore.scratch(spark)
    run_sinks(
        {table: sink_factory(_read_table_stream(spark, data_dir, table), store=store)}
    )
    return store


def stream_decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the sensor topic into typed readings and quarantine invalid messages.

    Returns one row per record whose JSON has all five fields with the expected types. Redelivered
    records are deduplicated.
    """
    return _run_sink_to_completion(
        spark, data_dir, "sensor_messages", topic.reading_sink
    ).read(topic.DECODED_READINGS)


def stream_document_sink(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Store sensor messages as documents with a seven-day TTL and return the unexpired ones.

    Only a valid timestamp is required. `extra_fields` lists any fields beyond the five in the
    message schema.
    """
    sink_factory = partial(topic.document_sink, clock=lambda: now)
    documents = _run_sink_to_completion(
        spark, data_dir, "sensor_messages", sink_factory
    ).read(topic.DOCUMENTS)
    return documents.drop("document", "event_day")


def stream_timeseries_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sensor topic into a time series with one point per sensor, location and second.

    If several records map to the same point, the one with the highest offset is kept, regardless of
    processing order.
    """
    points = _run_sink_to_completion(
        spark, data_dir, "sensor_messages", topic.timeseries_sink
    ).read(topic.POINTS)
    return points.drop(topic.POINT_BUCKET, *topic.RECORD_KEY)


def stream_start_latest(
    spark: SparkSession,
    data_dir: str,
    joined_at: datetime = datetime(2025, 6, 28, tzinfo=UTC),
) -> DataFrame:
    """Count the records received by consumer groups starting at the earliest and latest offsets.

    Returns one row per group and message key. The `latest` group starts at `joined_at`. Each group
    has its own checkpoint, and messages are not decoded.
    """
    start_times = {"earliest": None, "latest": joined_at}
    stores = {group: TableStore.scratch(spark) for group in start_times}
    messages = _read_table_stream(spark, data_dir, "sensor_messages")
    sinks = {}
    for group, store in stores.items():
        start_time = topic.join_consumer_group(store, start_times[group])
        sinks[group] = topic.key_count_sink(
            topic.filter_received_since(messages, start_time), store
        )
    run_sinks(sinks)
    counts = {group: store.read(topic.KEY_COUNTS) for group, store in stores.items()}
    return union_with_label(counts, "consumer_group")


def stream_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly means per sensor, excluding readings that arrived over ten minutes late.

    Late readings go to a separate table. The means ignore null, NaN and infinite values.
    """
    store = _run_sink_to_completion(
        spark, data_dir, "sensor_readings", readings.hourly_means_sink
    )
    metric_columns = ["reading_count", "avg_temperature", "avg_humidity"]
    return store.read(readings.HOURLY_MEANS).select(
        "sensor_id", "window_start", "window_end", *metric_columns
    )


def stream_latest_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each sensor's latest reading by event time, so older readings never overwrite it.

    Returns one row per sensor, including its total reading count.
    """
    store = _run_sink_to_completion(
        spark, data_dir, "sensor_readings", readings.latest_reading_sink
    )
    return store.read(readings.LATEST_PER_SENSOR)


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sensor readings from a stream with at-least-once delivery.

    Duplicates match on sensor, location, both measurements and event time. They are dropped no
    matter how far apart they arrive.
    """
    store = _run_sink_to_completion(
        spark, data_dir, "sensor_readings", readings.distinct_reading_sink
    )
    return store.read(readings.DISTINCT_READINGS.table).drop(
        readings.DISTINCT_READINGS.day
    )


def stream_request_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request rate, server errors and cache hits and misses per endpoint and minute.

    Each request is counted once in its event-time minute, even if it is late or redelivered.
    """
    store = _run_sink_to_completion(
        spark, data_dir, "api_requests", totals.request_metrics_sink
    )
    count_columns = ["server_errors", "cache_hits", "cache_misses"]
    return store.read(totals.REQUEST_METRICS).select(
        "endpoint",
        "minute_start",
        "request_count",
        "requests_per_second",
        *count_columns
    )


def stream_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate service health over a two-minute window every 30 seconds, as in a live rollout.

    Returns one row per service and non-empty window. `rollout_gate` summarizes these evaluations
    retrospectively.
    """
    sink_factory = partial(health.service_health_sink, gate=RolloutGate())
    return (
        _run_sink_to_completion(spark, data_dir, "api_requests", sink_factory)
        .read(health.SERVICE_HEALTH)
        .drop("day")
    )


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily revenue per category as order files arrive.

    This keeps totals fresh between nightly rebuilds. Late orders count toward their order date.
    """
    products = read_table(spark, data_dir, "shop_products")
    sink_factory = partial(totals.category_revenue_sink, products=products)
    return _run_sink_to_completion(spark, data_dir, "raw_orders", sink_factory).read(
        totals.CATEGORY_REVENUE
    )
