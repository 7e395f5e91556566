"""Message schema and validation shared by the sensor topic's sinks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from tallyhouse.functions.parsing import json_string, parse_iso_time, with_json_object

# Maps each JSON field to its output column.
MESSAGE_FIELDS = {
    "sensor_id": "sensor_id",
    "location": "location",
    "temperature": "temperature",
    "humidity": "humidity",
    "timestamp": "event_time",
}
MESSAGE_SCHEMA = "sensor_id variant, location variant, temperature double, humidity double, timestamp string"


def decode(messages: DataFrame, required_fields: Sequence[str]) -> DataFrame:
    """Parse each message's JSON into typed columns and set `reject_reason` for invalid messages.

    A field that is missing or has the wrong JSON type becomes null. If it is in `required_fields`,
    the message is rejected.
    """
    payload = col("payload")
    parsed_df = with_json_object(
        messages, "payload", "msg_value", MESSAGE_SCHEMA
    ).withColumns(
        {
            "sensor_id": json_string(payload["sensor_id"]),
            "location": json_string(payload["location"]),
            "temperature": payload["temperature"],
            "humidity": payload["humidity"],
            "event_time": parse_iso_time(payload["timestamp"]),
        }
    )
    reason = when(payload.isNull(), "not a JSON object")
    for field in required_fields:
        reason = reason.when(isnull(MESSAGE_FIELDS[field]), f"no usable {field}")
    return parsed_df.withColumn("reject_reason", reason).drop("payload")
