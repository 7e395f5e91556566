"""Serialize stored readings as messages for replay to the sensor topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, to_json

from tallyhouse.functions.measures import finite_or_null
from tallyhouse.functions.parsing import EXACT_JSON
from tallyhouse.sensors.series import FIELDS
from tallyhouse.sources.store import TableStore

OUTBOX_TABLE = "sensor_outbox"


def to_messages(readings: DataFrame) -> DataFrame:
    """Serialize each reading with a non-null sensor id as JSON, keyed by that id.

    JSON cannot represent NaN or infinity, so these are sent as null.
    """
    payload = struct(
        "sensor_id",
        "location",
        *(finite_or_null(field).alias(field) for field in FIELDS),
        col("event_time").alias("timestamp"),
    )
    return readings.filter(isnotnull("sensor_id")).select(
        "reading_id",
        col("sensor_id").alias("msg_key"),
        to_json(payload, {**EXACT_JSON, "ignoreNullFields": "false"}).alias(
            "msg_value"
        ),
        "event_time",
    )


def write_outbox(store: TableStore, readings: DataFrame) -> DataFrame:
    """Write messages sorted by sensor and time. A high-volume sensor spans consecutive files."""
    # Sort before serializing, because the readings are much smaller than their JSON payloads.
    sorted_readings = readings.orderBy("sensor_id", "event_time", "reading_id")
    return store.replace(OUTBOX_TABLE, to_messages(sorted_readings))
