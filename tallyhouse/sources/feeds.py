"""Streaming sources: Parquet landing folders and Kafka topics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.clock import to_micros
from tallyhouse.schemas import SOURCE_TABLES
from tallyhouse.sources import files

# Process a backlog in bounded micro-batches, so a failure loses at most one batch of work.
_MAX_BYTES_PER_BATCH = 256 * 2**30


def read_file_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at a path, using the source table's declared schema."""
    reader = spark.readStream.schema(SOURCE_TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", _MAX_BYTES_PER_BATCH)
    if files.is_file(spark, path):
        # The file source accepts a folder or a glob pattern, but not a single file.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    return reader.parquet(path)


def kafka_options(
    servers: str,
    topic: str,
    since: datetime | None = None,
    records_per_batch: int | None = None,
) -> dict[str, str]:
    """Build Kafka source options to read a topic from the earliest offset or from `since`."""
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    if since:
        options["startingTimestamp"] = str(to_micros(since) // 1000)
        options["startingOffsetsByTimestampStrategy"] = "latest"
    else:
        options["startingOffsets"] = "earliest"
    if records_per_batch:
        options["maxOffsetsPerTrigger"] = str(records_per_batch)
    return options


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Stream a topic as sensor messages. Requires Spark's Kafka connector on the classpath."""
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka source records to the `sensor_messages` schema."""
    return kafka_df.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("topic_partition"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        col("timestamp").alias("received_at"),
    )


def to_kafka_records(messages: DataFrame, *order_by: str) -> DataFrame:
    """Convert messages to Kafka sink records, sorted by `order_by` within each key.

    Kafka guarantees ordering only per producer, so all messages for a key go through one task.
    Send a bounded range of messages at a time.
    """
    sorted_df = messages.repartition("msg_key").sortWithinPartitions(
        "msg_key", *order_by
    )
    return sorted_df.select(
        col("msg_key").alias("key"), col("msg_value").alias("value")
    )


def send_to_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Send keyed records to a topic. Requires Spark's Kafka connector on the classpath."""
    options = {"kafka.bootstrap.servers": servers, "topic": topic}
    records.write.format("kafka").options(**options).save()
