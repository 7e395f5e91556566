"""Sinks for a stream of typed sensor readings."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, try_divide
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.clock import HOUR, shift_timestamp, utc_day, window_start
from tallyhouse.functions.measures import finite_or_null
from tallyhouse.sensors.series import FIELDS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.changes import upsert_totals
from tallyhouse.sources.store import TableStore, Transaction
from tallyhouse.streaming.ledger import DeduplicatedTable
from tallyhouse.streaming.runner import exactly_once_sink, upsert_sink

HOURLY_MEANS = "hourly_means"
LATE_READINGS = "late_readings"
LATEST_PER_SENSOR = "latest_per_sensor"
DISTINCT_READINGS = DeduplicatedTable(
    "distinct_readings",
    ["sensor_id", "location", *FIELDS, "event_time"],
    "event_time",
    "event_day",
)

ALLOWED_DELAY = timedelta(minutes=10)


def hourly_means_sink(
    readings: DataFrame, store: TableStore, allowed_delay: timedelta = ALLOWED_DELAY
) -> DataStreamWriter:
    """Maintain hourly means per sensor and route late readings to a separate table.

    Lateness is determined by each reading's `stored_at` and `event_time`. A watermark would make it
    depend on the arrival order of other readings.
    """
    is_late = col("stored_at") > shift_timestamp("event_time", allowed_delay)
    key_columns = ["sensor_id", "window_start", "window_end", "event_day"]
    means = {
        f"avg_{field}": try_divide(f"{field}_sum", f"{field}_count") for field in FIELDS
    }

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        dated_df = batch_df.withColumn("event_day", utc_day("event_time"))
        totals = (
            dated_df.filter(~is_late)
            .withColumn("window_start", window_start("event_time", HOUR))
            .withColumn("window_end", shift_timestamp("window_start", HOUR))
            .groupBy(*key_columns)
            .agg(
                count("*").alias("reading_count"),
                *(
                    F.sum(finite_or_null(field)).alias(f"{field}_sum")
                    for field in FIELDS
                ),
                *(
                    count(finite_or_null(field)).alias(f"{field}_count")
                    for field in FIELDS
                ),
            )
        )
        run_concurrently(
            store.spark,
            lambda: upsert_totals(
                txn, HOURLY_MEANS, totals, key_columns, "event_day", derived=means
            ),
            lambda: txn.append(LATE_READINGS, dated_df.filter(is_late), "event_day"),
        )

    return exactly_once_sink(readings, store, write_batch)


def latest_reading_sink(readings: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain each sensor's latest reading and reading count, with one state row per sensor."""
    columns = ["reading_id", "location", *FIELDS]
    latest_df = (
        readings.filter(isnotnull("sensor_id"))
        .groupBy("sensor_id")
        .agg(
            F.max(struct("event_time", *columns)).alias("newest"),
            count("*").alias("readings_seen"),
        )
        .select("*", "newest.*")
        .select("sensor_id", *columns, "event_time", "readings_seen")
    )
    return upsert_sink(latest_df, store, LATEST_PER_SENSOR, ["sensor_id"])


def distinct_reading_sink(readings: DataFrame, store: TableStore) -> DataStreamWriter:
    """Deduplicate readings across all micro-batches, keeping the first occurrence."""

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        grouped = DISTINCT_READINGS.unseen(txn, batch_df).groupBy(
            *DISTINCT_READINGS.keys, DISTINCT_READINGS.day
        )
        DISTINCT_READINGS.record(
            txn, grouped.agg(F.min("reading_id").alias("reading_id")), "reading_id"
        )

    return exactly_once_sink(readings.drop("stored_at"), store, write_batch)
