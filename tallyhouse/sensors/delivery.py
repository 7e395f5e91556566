"""Audit the sensor topic's guarantees: at-least-once delivery and per-key ordering."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when


def audit_delivery(messages: DataFrame) -> DataFrame:
    """Compute delivery statistics for each topic partition.

    `redeliveries` counts duplicate deliveries, and `busiest_key_records` indicates key skew.
    Ordering is not guaranteed for `keyless_records` or for messages of `split_keys`, the keys that
    appear in more than one partition.
    """
    key_stats = (
        messages.groupBy("topic_partition", "msg_key", "msg_offset")
        .count()
        .groupBy("topic_partition", "msg_key")
        .agg(
            count("*").alias("records"),
            F.sum(col("count") - 1).alias("redeliveries"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        # After aggregation, each key has at most one row per topic partition.
        .withColumn("partitions", count("msg_key").over(Window.partitionBy("msg_key")))
    )
    has_key = isnotnull("msg_key")
    record_count = col("records")
    return key_stats.groupBy("topic_partition").agg(
        F.sum(record_count).alias("records"),
        F.sum("redeliveries").alias("redeliveries"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum(when(has_key, 0).otherwise(record_count)).alias("keyless_records"),
        count("msg_key").alias("key_count"),
        F.max(when(has_key, record_count)).alias("busiest_key_records"),
        count_if(col("partitions") > 1).alias("split_keys"),
    )
