"""Analytical queries over stored sensor readings."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_list,
    count,
    desc,
    isnotnull,
    row_number,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.clock import timestamp_lit
from tallyhouse.functions.measures import is_finite
from tallyhouse.operators.joins import join_salted
from tallyhouse.sources.scratch import materialize

# Prevents floating-point error from flagging a reading that is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-10


def get_latest_readings(readings: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` readings for each sensor, and mark the latest overall.

    Spark applies the limit within each task before the shuffle, so high-volume sensors do not
    cause skew.
    """
    newest_first = [desc("event_time"), desc("reading_id")]
    sensor_position = row_number().over(
        Window.partitionBy("sensor_id").orderBy(*newest_first)
    )
    ranked = readings.drop("stored_at").withColumn("sensor_position", sensor_position)

    latest_overall = readings.orderBy(*newest_first).limit(limit)
    sorted_keys = sort_array(
        collect_list(struct("event_time", "reading_id")), asc=False
    )
    overall_position = array_position(
        latest_overall.agg(sorted_keys["reading_id"]).scalar(), col("reading_id")
    )
    return ranked.filter(col("sensor_position") <= limit).withColumn(
        "overall_position", when(overall_position > 0, overall_position.cast("int"))
    )


def count_per_sensor(readings: DataFrame) -> DataFrame:
    """Return each sensor's reading count and first and last event time, highest count first."""
    counts = readings.groupBy("sensor_id").agg(
        count("*").alias("reading_count"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    return counts.orderBy(desc("reading_count"), "sensor_id")


def recent_mean(
    readings: DataFrame, field: str, now: datetime, lookback: timedelta
) -> DataFrame:
    """Average the finite values of `field` per sensor over the interval [now - lookback, now)."""
    event_time = col("event_time")
    in_range = (event_time >= timestamp_lit(now - lookback)) & (
        event_time < timestamp_lit(now)
    )
    recent = readings.filter(in_range & is_finite(field))
    return recent.groupBy("sensor_id").agg(
        count("*").alias("reading_count"), avg(field).alias(f"avg_{field}")
    )


def find_temperature_anomalies(readings: DataFrame, deviations: float) -> DataFrame:
    """Return temperatures more than `deviations` standard deviations from their sensor's mean."""
    valid_readings = readings.filter(isnotnull("sensor_id") & is_finite("temperature"))
    sensor_stats = valid_readings.groupBy("sensor_id").agg(
        avg("temperature").alias("sensor_mean"),
        stddev_pop("temperature").alias("sensor_stddev"),
        (F.min("temperature") < F.max("temperature")).alias("varies"),
    )
    z_score = try_divide(col("temperature") - col("sensor_mean"), "sensor_stddev")
    return (
        join_salted(
            valid_readings,
            materialize(sensor_stats.filter("varies"), "sensor-spread"),
            "sensor_id",
        )
        .filter(F.abs(z_score) > deviations + _ROUNDING_TOLERANCE)
        .select(
            "reading_id",
            "sensor_id",
            "event_time",
            "temperature",
            "sensor_mean",
            "sensor_stddev",
            z_score.alias("z_score"),
        )
    )
