"""Commands for the sensor readings store. A source is a Parquet folder or a JDBC URL."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.clock import (
    DAY,
    HOUR,
    timestamp_lit,
    start_of_day,
    within_days,
)
from tallyhouse.operators.ordering import sort_rows
from tallyhouse.sensors import series
from tallyhouse.sensors.replay import to_messages, write_outbox
from tallyhouse.sources.feeds import to_kafka_records, send_to_kafka
from tallyhouse.sources.locations import parse_kafka_url, open_source
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore


def load(spark: SparkSession, source: str, store: str) -> None:
    """Overwrite the stored readings with those from a source."""
    readings = open_source(spark, source).read("sensor_readings")
    series.store_readings(TableStore(spark, store), readings)


def downsample(spark: SparkSession, source: str, store: str) -> None:
    """Downsample the readings and overwrite the hourly and daily series."""
    series.downsample(
        TableStore(spark, store), open_source(spark, source).read("sensor_readings")
    )


def purge(
    spark: SparkSession,
    store: str,
    now: datetime,
    days: int = series.RETENTION.days,
    table: str = series.READINGS_TABLE,
) -> DataFrame:
    """Delete stored readings or documents older than the given number of days."""
    return series.purge(TableStore(spark, store), now, days * DAY, table).orderBy(
        "event_day"
    )


def fill_outbox(spark: SparkSession, source: str, store: str) -> None:
    """Write all readings as keyed JSON messages to the store's outbox table."""
    write_outbox(
        TableStore(spark, store), open_source(spark, source).read("sensor_readings")
    )


def replay(spark: SparkSession, source: str, topic: str, day: date) -> None:
    """Send one day's readings to `kafka://<servers>/<topic>`, in event-time order per sensor.

    A sensor's messages must be sent by a single task, so the day is sent in hourly batches.
    """
    readings = open_source(spark, source).read("sensor_readings")
    messages = to_messages(readings.filter(within_days("event_time", day, day + DAY)))
    messages = materialize(sort_rows(messages, "event_time"), "replay")
    for start in (start_of_day(day) + hour * HOUR for hour in range(24)):
        event_time = col("event_time")
        batch = messages.filter(
            (event_time >= timestamp_lit(start))
            & (event_time < timestamp_lit(start + HOUR))
        )
        send_to_kafka(
            to_kafka_records(batch, "event_time", "reading_id"), *parse_kafka_url(topic)
        )
