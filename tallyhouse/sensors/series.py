"""Limit the size of the readings store by downsampling for long-term use and purging old rows."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, inline, lit, struct

from tallyhouse.functions.clock import DAY, HOUR, utc_day, window_start
from tallyhouse.functions.measures import finite_or_null
from tallyhouse.sources.changes import expire_before
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore

READINGS_TABLE = "readings"
SERIES_TABLES = {"hour": "readings_hourly", "day": "readings_daily"}

FIELDS = ["temperature", "humidity"]
RETENTION = timedelta(days=7)


def hourly_series(readings: DataFrame) -> DataFrame:
    """Compute summary statistics of finite values per sensor, location, field and hour.

    Both fields are aggregated in one pass, and only the result is unpivoted to one row per field.
    """

    def aggregate_field(field: str) -> Column:
        value = finite_or_null(field)
        return struct(
            lit(field).alias("field"),
            "bucket_start",
            count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
        )

    return (
        readings.withColumn("bucket_start", window_start("event_time", HOUR))
        .groupBy("sensor_id", "location", "bucket_start")
        .agg(array(*map(aggregate_field, FIELDS)).alias("fields"))
        .select("sensor_id", "location", inline("fields"))
        .filter(col("value_count") > 0)
    )


def roll_up_series(series: DataFrame, bucket_size: timedelta) -> DataFrame:
    """Roll up a series into coarser time buckets, weighting each mean by its count."""
    bucket = window_start("bucket_start", bucket_size).alias("bucket_start")
    weighted_sum = F.sum(col("mean_value") * col("value_count"))
    return series.groupBy("sensor_id", "location", "field", bucket).agg(
        F.sum("value_count").alias("value_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        (weighted_sum / F.sum("value_count")).alias("mean_value"),
    )


def downsample(store: TableStore, readings: DataFrame) -> dict[str, DataFrame]:
    """Overwrite the hourly series and its daily rollup. Return both, keyed by grain."""
    with store.transaction() as txn:
        hourly = txn.replace(SERIES_TABLES["hour"], hourly_series(readings))
        return {
            "hour": hourly,
            "day": txn.replace(SERIES_TABLES["day"], roll_up_series(hourly, DAY)),
        }


def store_readings(store: TableStore, readings: DataFrame) -> None:
    """Overwrite the stored readings, partitioned by UTC day so that purges are cheap."""
    store.replace(
        READINGS_TABLE,
        readings.withColumn("event_day", utc_day("event_time")),
        "event_day",
    )


def purge(
    store: TableStore,
    now: datetime,
    retention: timedelta = RETENTION,
    table: str = READINGS_TABLE,
) -> DataFrame:
    """Delete rows older than the retention period and return daily purged and retained counts."""
    counts_before = (
        store.read(table).groupBy("event_day").agg(count("*").alias("rows_before"))
    )
    counts_before = materialize(counts_before, "before-purge")
    expire_before(store, table, "event_time", now - retention)
    counts_after = (
        store.read(table)
        .groupBy("event_day")
        .agg(count("*").alias("rows_kept"), F.min("event_time").alias("oldest_kept"))
    )
    retained_count = coalesce("rows_kept", lit(0))
    return counts_before.join(counts_after, "event_day", "left").select(
        "event_day",
        "rows_before",
        (col("rows_before") - retained_count).alias("rows_purged"),
        retained_count.alias("rows_kept"),
        "oldest_kept",
    )
