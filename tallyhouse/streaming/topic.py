"""Sensor topic consumers: streaming sinks for typed readings, documents, time series and key counts."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count_if,
    isnull,
    json_object_keys,
    lit,
    pmod,
    sort_array,
    unix_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.clock import timestamp_lit, utc_day, utc_now, window_start
from tallyhouse.operators.dedup import keep_last_per_key
from tallyhouse.sensors.series import FIELDS, RETENTION
from tallyhouse.session import cached, run_concurrently
from tallyhouse.sources.changes import expire_before, upsert
from tallyhouse.sources.store import TableStore, Transaction
from tallyhouse.streaming.ledger import DeduplicatedTable
from tallyhouse.streaming.messages import MESSAGE_FIELDS, decode
from tallyhouse.streaming.runner import MaintainedSink, exactly_once_sink

log = logging.getLogger(__name__)

DECODED_READINGS = "decoded_readings"
DOCUMENTS = "documents"
POINTS = "points"
POINT_BUCKET = "point_bucket"
KEY_COUNTS = "records_per_key"
REJECTED_MESSAGES = "rejected_messages"

RECORD_KEY = ["topic_partition", "msg_offset"]
CONSUMED_RECORDS = DeduplicatedTable(
    "consumed_records", RECORD_KEY, time="received_at", day="received_day"
)

_READING_COLUMNS = list(MESSAGE_FIELDS.values())
_JOINED_AT_KEY = "joined_at"


def _build_consumer_sink(
    messages: DataFrame,
    store: TableStore,
    required_fields: Sequence[str],
    write_records: Callable[[Transaction, DataFrame], DataFrame],
    keep_text: bool = False,
) -> DataStreamWriter:
    """Deduplicate and decode records, pass valid ones to `write_records`, and track running counts.

    `msg_value` makes up most of a record's size, so it is retained only for rejected records
    unless `keep_text` is set.
    """
    is_accepted = isnull("reject_reason")
    retained_payload = when(~is_accepted | lit(keep_text), col("msg_value"))

    def write_batch(txn: Transaction, batch: DataFrame) -> None:
        decoded = decode(
            CONSUMED_RECORDS.unseen(txn, batch).distinct(), required_fields
        )
        with cached(decoded.withColumn("msg_value", retained_payload)) as records:
            consumed, accepted = records.agg(
                F.count("*"), count_if(is_accepted)
            ).first()
            rejected_records = records.filter(~is_accepted).select(
                *messages.columns, "reject_reason"
            )
            written, *_ = run_concurrently(
                store.spark,
                lambda: write_records(txn, records.filter(is_accepted)).count(),
                lambda: txn.append(REJECTED_MESSAGES, rejected_records),
                lambda: CONSUMED_RECORDS.record(txn, records, "reject_reason"),
            )
        totals = txn.progress.setdefault("totals", {})
        for name, count in dict(
            consumed=consumed, accepted=accepted, written=written
        ).items():
            totals[name] = totals.get(name, 0) + count
        log.info("%s so far: %s", store.root, totals)

    return exactly_once_sink(messages, store, write_batch)


def reading_sink(messages: DataFrame, store: TableStore) -> DataStreamWriter:
    """Append every complete message as a typed reading, including late-arriving ones."""

    def write_readings(txn: Transaction, records: DataFrame) -> DataFrame:
        return txn.append(
            DECODED_READINGS, records.select(*RECORD_KEY, "msg_key", *_READING_COLUMNS)
        )

    return _build_consumer_sink(messages, store, list(MESSAGE_FIELDS), write_readings)


def document_sink(
    messages: DataFrame,
    store: TableStore,
    clock: Callable[[], datetime] = utc_now,
    retention: timedelta = RETENTION,
) -> MaintainedSink:
    """Store every message with a valid timestamp as a full document for the retention period.

    Expiration is based on wall-clock time and runs even when no new messages arrive.
    """
    field_names = json_object_keys("msg_value")
    extra_fields = sort_array(array_except(field_names, lit(list(MESSAGE_FIELDS))))

    def write_documents(txn: Transaction, records: DataFrame) -> DataFrame:
        documents = records.filter(
            col("event_time") >= timestamp_lit(clock() - retention)
        ).select(
            *RECORD_KEY,
            *_READING_COLUMNS,
            extra_fields.alias("extra_fields"),
            col("msg_value").alias("document"),
            utc_day("event_time").alias("event_day"),
        )
        return txn.append(DOCUMENTS, documents, "event_day", rebalance=False)

    def expire_documents() -> None:
        expire_before(store, DOCUMENTS, "event_time", clock() - retention)

    return MaintainedSink(
        _build_consumer_sink(
            messages, store, ["timestamp"], write_documents, keep_text=True
        ),
        expire_documents,
    )


def timeseries_sink(
    messages: DataFrame, store: TableStore, buckets: int = 4
) -> DataStreamWriter:
    """Upsert one point per sensor, location and second, keeping the record with the highest offset.

    Each day's points are hashed into `buckets` partitions, so updating a point rewrites only its
    bucket. The bucket count is fixed on the store's first write; use about one per GB of daily data.
    """
    point_key = ["sensor_id", "location", "point_time"]

    def deduplicate_points(df: DataFrame) -> DataFrame:
        return keep_last_per_key(
            df, [*point_key, POINT_BUCKET], ["msg_offset", "topic_partition"]
        )

    def upsert_points(txn: Transaction, records: DataFrame) -> DataFrame:
        buckets_per_day = txn.progress.setdefault("buckets_per_day", buckets)
        epoch_day = unix_date(utc_day("point_time")).cast("bigint")
        points = (
            records.withColumn(
                "point_time", window_start("event_time", timedelta(seconds=1))
            )
            .select(*point_key, *FIELDS, *RECORD_KEY)
            .withColumn(
                POINT_BUCKET,
                epoch_day * buckets_per_day
                + pmod(F.hash(*point_key), lit(buckets_per_day)),
            )
        )
        merge_keys = [*point_key, POINT_BUCKET]
        return upsert(
            txn,
            POINTS,
            points,
            merge_keys,
            deduplicate_points,
            POINT_BUCKET,
            time="point_time",
        )

    return _build_consumer_sink(messages, store, list(MESSAGE_FIELDS), upsert_points)


def get_consumer_progress(store: TableStore) -> DataFrame:
    """Return a sink's consumed, accepted and rejected counts and last offset per topic partition."""
    return (
        store.read(CONSUMED_RECORDS.table)
        .groupBy("topic_partition")
        .agg(
            F.count("*").alias("consumed"),
            count_if(isnull("reject_reason")).alias("accepted"),
            F.count("reject_reason").alias("rejected"),
            F.max("msg_offset").alias("last_offset"),
        )
    )


def join_consumer_group(
    store: TableStore, start_time: datetime | None
) -> datetime | None:
    """Return a consumer group's starting timestamp, or None to read from the earliest record.

    `start_time` applies only on the group's first run. Restarts reuse the saved position.
    """
    if _JOINED_AT_KEY not in store.latest().progress:
        with store.transaction() as txn:
            txn.progress[_JOINED_AT_KEY] = start_time and start_time.isoformat()
    saved_start_time = store.latest().progress[_JOINED_AT_KEY]
    return saved_start_time and datetime.fromisoformat(saved_start_time)


def filter_received_since(messages: DataFrame, since: datetime | None) -> DataFrame:
    """Filter out records received before `since`, the time the consumer group joined."""
    return (
        messages.filter(col("received_at") >= timestamp_lit(since))
        if since
        else messages
    )


def key_count_sink(messages: DataFrame, store: TableStore) -> DataStreamWriter:
    """Count records per message key without decoding them."""

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("msg_key").agg(
            F.sum("record_count").alias("record_count"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        )

    def write_batch(txn: Transaction, batch: DataFrame) -> None:
        new_records = CONSUMED_RECORDS.unseen(txn, batch).distinct()
        counts = CONSUMED_RECORDS.record(txn, new_records, "msg_key").select(
            "msg_key",
            lit(1).alias("record_count"),
            col("received_at").alias("first_received"),
            col("received_at").alias("last_received"),
        )
        upsert(txn, KEY_COUNTS, counts, ["msg_key"], merge_counts)

    return exactly_once_sink(messages.drop("msg_value"), store, write_batch)
