"""Tests for sensor data retention, replay and the delivery audit."""

import json
import math
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse.sensors import commands, queries, replay, series
from tallyhouse.sensors.delivery import audit_delivery
from tallyhouse.sources.feeds import to_kafka_records
from tallyhouse.sources.tables import read_table
from tests.rows import (
    at,
    collect_sorted,
    make_source_df,
    listed,
    read_records,
    records,
    read_all_parquet_rows,
    stopped_at_commit,
    write_tables,
)


def test_messages_deserialize_to_source_readings(spark, data_dir):
    def nullify_non_finite(value):
        return value if value is not None and math.isfinite(value) else None

    readings = [
        r
        for r in read_records(data_dir, "sensor_readings")
        if r["sensor_id"] is not None
    ]
    readings.sort(key=lambda reading: reading["reading_id"])
    messages = collect_sorted(queries.readings_publish(spark, data_dir))
    for reading, (reading_id, key, value) in zip(readings, messages, strict=True):
        payload = json.loads(value)
        assert (reading_id, key) == (reading["reading_id"], reading["sensor_id"])
        assert datetime.fromisoformat(payload.pop("timestamp")) == reading["event_time"]
        assert payload == {
            "sensor_id": key,
            "location": reading["location"],
            "temperature": nullify_non_finite(reading["temperature"]),
            "humidity": nullify_non_finite(reading["humidity"]),
        }


def test_outbox_files_are_sorted_by_sensor_and_event_time(spark, sample_dir, store):
    replay.write_outbox(store, read_table(spark, sample_dir, "sensor_readings"))
    files = sorted(Path(store.root).rglob("*.parquet"))
    rows = [row for path in files for row in pq.ParquetFile(path).read().to_pylist()]
    sort_keys = [(row["msg_key"], row["event_time"]) for row in rows]
    assert len(files) > 1
    assert sort_keys == sorted(sort_keys)


def test_sensor_messages_share_one_partition_in_event_time_order(spark):
    days = ["2025-06-03", "2025-06-01", "2025-06-02"]
    rows = (dict(sensor_id="s", event_time=at(day)) for day in days)
    kafka_df = to_kafka_records(
        replay.to_messages(make_source_df(spark, "sensor_readings", *rows)),
        "event_time",
    )
    assert [
        json.loads(value)["timestamp"][:10] for value in listed(kafka_df, "value")
    ] == sorted(days)
    assert kafka_df.selectExpr("spark_partition_id()").distinct().count() == 1


def test_replay_sends_only_requested_day_in_event_time_order(
    spark, tmp_path, monkeypatch
):
    times = [
        "2025-06-02T23:59",
        "2025-06-03T00:00",
        "2025-06-02T01:00",
        "2025-06-02T00:00",
    ]
    readings = [dict(sensor_id="s", event_time=at(time)) for time in times]
    source = write_tables(tmp_path, {"sensor_readings": readings})
    sent_records = []
    monkeypatch.setattr(
        commands, "send_to_kafka", lambda df, *_: sent_records.extend(records(df))
    )
    commands.replay(spark, source, "kafka://unused:9092/topic", date(2025, 6, 2))
    assert [
        json.loads(row["value"])["timestamp"][:16] for row in sent_records
    ] == sorted(times)[:3]


def test_purge_rewrites_only_cutoff_partition_and_is_idempotent(spark, store):
    times = [
        "2025-06-01",
        "2025-06-02T11:59:59.999999",
        "2025-06-02T12:00",
        "2025-06-03",
    ]
    rows = (dict(reading_id=i, event_time=at(time)) for i, time in enumerate(times))
    series.store_readings(store, make_source_df(spark, "sensor_readings", *rows))
    last_day_paths = store.latest().folders(series.READINGS_TABLE, [date(2025, 6, 3)])
    now = at("2025-06-09T12:00")
    with stopped_at_commit():
        series.purge(store, now)
    assert store.read(series.READINGS_TABLE).count() == 4

    assert listed(series.purge(store, now).orderBy("event_day"), "rows_purged") == [
        1,
        1,
        0,
    ]
    assert listed(series.purge(store, now), "rows_purged") == [0, 0]
    assert collect_sorted(store.read(series.READINGS_TABLE), "reading_id") == [2, 3]
    assert sorted(row["reading_id"] for row in read_all_parquet_rows(store.root)) == [
        2,
        3,
    ]
    assert (
        store.latest().folders(series.READINGS_TABLE, [date(2025, 6, 3)])
        == last_day_paths
    )


def test_delivery_audit_detects_redeliveries_null_keys_and_keys_split_across_partitions(
    spark,
):
    messages = [
        (0, 10, "a"),
        (0, 10, "a"),
        (0, 11, "a"),
        (0, 14, "b"),
        (0, 15, None),
        (1, 0, "b"),
    ]
    rows = (
        dict(topic_partition=p, msg_offset=offset, msg_key=key)
        for p, offset, key in messages
    )
    audit = audit_delivery(make_source_df(spark, "sensor_messages", *rows))
    assert records(audit.filter("topic_partition = 0")) == [
        dict(
            topic_partition=0,
            records=4,
            redeliveries=1,
            first_offset=10,
            last_offset=15,
            keyless_records=1,
            key_count=2,
            busiest_key_records=2,
            split_keys=1,
        )
    ]
