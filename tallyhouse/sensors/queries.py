"""Sensor jobs that read a folder of source tables. Any writes go to scratch storage."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import NOW
from tallyhouse.functions.clock import HOUR
from tallyhouse.operators.joins import union_with_label
from tallyhouse.sensors import delivery, readings, replay, series
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_table


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def latest_readings(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the latest readings for each sensor, and mark the latest overall.

    Readings are ordered by event time and then by id, not by ingestion time.
    """
    return readings.get_latest_readings(_load_readings(spark, data_dir), count)


def readings_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per sensor to find the most active sensors and those that stopped reporting.

    Results are sorted by count, descending. Readings without a sensor id are grouped under null.
    """
    return readings.count_per_sensor(_load_readings(spark, data_dir))


def mean_temperature_last_hour(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each sensor's mean temperature over the last hour.

    The hour ends at `now`, exclusive. Null, NaN and infinite values are skipped; fault codes are not.
    """
    return readings.recent_mean(
        _load_readings(spark, data_dir), "temperature", now, HOUR
    )


def reading_anomalies(
    spark: SparkSession, data_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Flag temperatures more than `deviations` standard deviations from their sensor's mean.

    The mean and population standard deviation are computed over all of the sensor's finite
    temperatures, including outliers.
    """
    return readings.find_temperature_anomalies(
        _load_readings(spark, data_dir), deviations
    )


def readings_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly and daily series per sensor, location and field, and return both.

    The series are retained longer than the raw readings. Each bucket has the count, minimum,
    maximum and mean of its finite values.
    """
    return union_with_label(
        series.downsample(TableStore.scratch(spark), _load_readings(spark, data_dir)),
        "grain",
    )


def readings_retention(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2025, 6, 30, 18, 30, tzinfo=UTC),
) -> DataFrame:
    """Store the readings, purge those older than seven days, and report row counts per day.

    Age is based on event time. A reading exactly seven days old is retained.
    """
    store = TableStore.scratch(spark)
    series.store_readings(store, _load_readings(spark, data_dir))
    return series.purge(store, now)


def readings_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings as keyed JSON messages, sorted by sensor and event time.

    Replaying them to the topic backfills a new sink. Readings without a sensor id have no message
    key and are excluded.
    """
    outbox = replay.write_outbox(
        TableStore.scratch(spark), _load_readings(spark, data_dir)
    )
    return outbox.drop("event_time")


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redeliveries, key skew and messages with no ordering guarantee per topic partition.

    Returns one row per partition. The sinks tolerate all three, but an increase suggests a
    producer or broker problem.
    """
    return delivery.audit_delivery(read_table(spark, data_dir, "sensor_messages"))
