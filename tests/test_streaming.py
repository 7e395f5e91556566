"""Tests that streaming results match a single batch run despite micro-batching, restarts and replays."""

import json
import signal
from datetime import timedelta
from functools import partial
from pathlib import Path
from random import Random
from threading import Event, Timer

import pytest

from tallyhouse.defaults import NOW
from tallyhouse.errors import JobError
from tallyhouse.monitoring.requests import RolloutGate
from tallyhouse.sources.feeds import read_file_stream
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_table
from tallyhouse.sql_specs import load_sql_spec
from tallyhouse.streaming import health, readings, runner, topic, totals
from tallyhouse.streaming.runner import exactly_once_sink, run_sinks, stop_on_signals
from tests.compare import assert_matches_sql, run_sql
from tests.rows import (
    at,
    collect_sorted,
    make_source_df,
    write_feed_file,
    read_records,
    read_all_parquet_rows,
    stopped_at_commit,
)

# Maps each SQL spec to its stream's source table, sink factory and output table.
SINKS = {
    "stream_decode_readings": (
        "sensor_messages",
        topic.reading_sink,
        topic.DECODED_READINGS,
    ),
    "stream_document_sink": (
        "sensor_messages",
        partial(topic.document_sink, clock=lambda: NOW),
        topic.DOCUMENTS,
    ),
    "stream_timeseries_sink": ("sensor_messages", topic.timeseries_sink, topic.POINTS),
    "stream_hourly_means": (
        "sensor_readings",
        readings.hourly_means_sink,
        readings.HOURLY_MEANS,
    ),
    "stream_latest_per_sensor": (
        "sensor_readings",
        readings.latest_reading_sink,
        readings.LATEST_PER_SENSOR,
    ),
    "stream_request_metrics": (
        "api_requests",
        totals.request_metrics_sink,
        totals.REQUEST_METRICS,
    ),
    "stream_service_health": (
        "api_requests",
        partial(health.service_health_sink, gate=RolloutGate()),
        health.SERVICE_HEALTH,
    ),
    "stream_category_revenue": (
        "raw_orders",
        totals.category_revenue_sink,
        totals.CATEGORY_REVENUE,
    ),
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a file to the feed and returns a stream over all feed files."""

    def append_to_feed(table, rows):
        write_feed_file(tmp_path / "feed", table, rows)
        return read_file_stream(spark, str(tmp_path / "feed"), table, files_per_batch=1)

    return append_to_feed


def simulate_crash_after_commit(store):
    """Delete the last checkpoint commit to simulate a crash just after the store's commit."""
    commits_dir = Path(store.root, "_checkpoint", "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def message(offset, value=None, received_at=NOW):
    return dict(
        topic_partition=0, msg_offset=offset, msg_value=value, received_at=received_at
    )


def copy_rows(changes, batch):
    changes.append("copy", batch)


@pytest.fixture
def run_with_mishaps(odd_dir, store, deliver):
    """Return a function that streams an edge-case table in two batches, one replayed and one interrupted."""

    def run(source, make_sink):
        rows = read_records(odd_dir, source)
        Random(0).shuffle(rows)
        run_sinks({source: make_sink(deliver(source, rows[::2]), store=store)})
        simulate_crash_after_commit(store)
        stream = deliver(source, rows[1::2])
        with stopped_at_commit():
            run_sinks({source: make_sink(stream, store=store)})
        run_sinks({source: make_sink(stream, store=store)})

    return run


@pytest.mark.parametrize("spec", SINKS)
def test_sink_output_matches_sql_after_restarts_and_replays(
    spark, odd_dir, store, run_with_mishaps, spec
):
    source, make_sink, table = SINKS[spec]
    if source == "raw_orders":
        make_sink = partial(
            make_sink, products=read_table(spark, odd_dir, "shop_products")
        )
    run_with_mishaps(source, make_sink)

    columns = run_sql(load_sql_spec(spec), odd_dir).column_names
    assert_matches_sql(store.read(table).select(*columns), load_sql_spec(spec), odd_dir)


def test_deduplication_keeps_one_intact_row_per_reading_across_batches(
    spark, odd_dir, store, run_with_mishaps
):
    run_with_mishaps("sensor_readings", readings.distinct_reading_sink)

    dedup_keys = readings.DISTINCT_READINGS.keys
    deduped_df = store.read(readings.DISTINCT_READINGS.table).drop("event_day")
    distinct_sql = f"SELECT DISTINCT {', '.join(dedup_keys)} FROM sensor_readings"
    assert_matches_sql(deduped_df.select(*dedup_keys), distinct_sql, odd_dir)
    source_df = read_table(spark, odd_dir, "sensor_readings").select(deduped_df.columns)
    assert deduped_df.subtract(source_df).isEmpty()


def test_rejected_messages_are_stored_with_reason_and_counted_once(store, deliver):
    # Intentionally malformed payloads.
    malformed = [message(1, '{"sensor_id": "s"'), message(2, '{"sensor_id": 7}')]
    deliver("sensor_messages", malformed[:1])
    run_sinks(
        {"decode": topic.reading_sink(deliver("sensor_messages", malformed), store)}
    )

    assert collect_sorted(
        store.read(topic.REJECTED_MESSAGES), "msg_offset", "msg_value", "reject_reason"
    ) == [
        (1, malformed[0]["msg_value"], "not a JSON object"),
        (2, malformed[1]["msg_value"], "no usable sensor_id"),
    ]
    assert store.latest().progress["totals"] == {
        "consumed": 2,
        "accepted": 0,
        "written": 0,
    }
    assert collect_sorted(topic.get_consumer_progress(store)) == [(0, 2, 0, 2, 2)]


def test_documents_preserve_unknown_fields_and_expire_after_ttl(store, deliver):
    older_doc = '{"timestamp": "2025-06-24T11:59:59Z"}'
    newer_doc = '{"timestamp": "2025-06-24T12:00:00Z", "radio": {"hops": [1, 4]}}'
    stream = deliver("sensor_messages", [message(1, older_doc), message(2, newer_doc)])
    run_sinks({"documents": topic.document_sink(stream, store, lambda: NOW)})
    assert collect_sorted(store.read(topic.DOCUMENTS), "document") == [
        older_doc,
        newer_doc,
    ]

    run_sinks(
        {
            "documents": topic.document_sink(
                stream, store, lambda: NOW + timedelta(hours=12)
            )
        }
    )
    assert collect_sorted(store.read(topic.DOCUMENTS), "document", "extra_fields") == [
        (newer_doc, ["radio"])
    ]
    assert [
        row["document"]
        for row in read_all_parquet_rows(f"{store.root}/{topic.DOCUMENTS}")
    ] == [newer_doc]


def test_documents_expire_while_running_stream_is_idle(store, deliver):
    stop_event = Event()

    def clock():
        """Advance 30 days once the document is stored, and stop the stream once it is purged."""
        snapshot = store.latest()
        if topic.DOCUMENTS in snapshot and not snapshot.folders(topic.DOCUMENTS):
            stop_event.set()
        return NOW + timedelta(days=30 * (topic.DOCUMENTS in snapshot))

    stream = deliver(
        "sensor_messages", [message(1, '{"timestamp": "2025-06-30T12:00:00Z"}')]
    )
    (timeout_timer := Timer(60, stop_event.set)).start()
    run_sinks(
        {"documents": topic.document_sink(stream, store, clock)},
        every=0.1,
        stop=stop_event,
    )
    timeout_timer.cancel()
    assert store.latest().progress["totals"]["written"] == 1
    assert read_all_parquet_rows(f"{store.root}/{topic.DOCUMENTS}") == []


def test_dedup_state_lookup_prunes_partitions_to_batch_dates(spark, store):
    def make_requests(*id_age_pairs):
        rows = (
            dict(request_id=key, requested_at=NOW - timedelta(days=age))
            for key, age in id_age_pairs
        )
        return make_source_df(spark, "api_requests", *rows)

    dedup_state = totals.SEEN_REQUESTS
    with store.transaction() as txn:
        dedup_state.record(
            txn, dedup_state.unseen(txn, make_requests(*enumerate(range(30))))
        )
    new_df = dedup_state.unseen(
        store.latest(), make_requests((0, 0), (20, 20), (100, 0), (101, 20))
    )
    assert collect_sorted(new_df, "request_id") == [100, 101]
    scanned_partitions = {Path(path).parent.name for path in new_df.inputFiles()}
    assert scanned_partitions == {"request_day=2025-07-01", "request_day=2025-06-11"}


def test_point_upsert_rewrites_only_its_bucket(store, deliver):
    def make_point_message(offset, sensor_id):
        fields = dict(location="hall", temperature=offset, humidity=0)
        payload = dict(
            sensor_id=str(sensor_id), timestamp="2025-06-30T12:00:00Z", **fields
        )
        return message(offset, json.dumps(payload))

    def consume(*messages):
        run_sinks(
            {
                "points": topic.timeseries_sink(
                    deliver("sensor_messages", messages), store
                )
            }
        )
        return set(store.latest().folders(topic.POINTS))

    before = consume(*(make_point_message(n, n) for n in range(40)))
    after = consume(make_point_message(99, 0))
    assert (len(before), len(after), len(before & after)) == (4, 4, 3)
    assert collect_sorted(store.read(topic.POINTS), "temperature") == [
        *range(1, 40),
        99,
    ]


def test_only_readings_over_ten_minutes_late_are_routed_to_late_table(store, deliver):
    arrival_times = [at("2025-07-01T00:10"), at("2025-07-01T00:10:00.000001")]
    rows = [
        dict(reading_id=n, event_time=NOW, stored_at=ts)
        for n, ts in enumerate(arrival_times)
    ]
    run_sinks(
        {"means": readings.hourly_means_sink(deliver("sensor_readings", rows), store)}
    )
    assert collect_sorted(store.read(readings.HOURLY_MEANS), "reading_count") == [1]
    assert collect_sorted(store.read(readings.LATE_READINGS), "reading_id") == [1]


def test_service_health_counts_late_duplicated_error_once(store, deliver):
    late_event_time = NOW - timedelta(hours=5)
    for key, ts, status in [
        (1, late_event_time, 200),
        (2, NOW, 200),
        *[(3, late_event_time, 500)] * 2,
    ]:
        request = dict(request_id=key, requested_at=ts, service="blue", status=status)
        stream = deliver("api_requests", [request])
    run_sinks({"health": health.service_health_sink(stream, store, RolloutGate())})
    health_rows = collect_sorted(
        store.read(health.SERVICE_HEALTH), "requests", "errors", "error_ok"
    )
    assert health_rows == [(1, 0, True)] * 4 + [(2, 1, False)] * 4


def test_restarted_consumer_group_resumes_from_saved_position(store, deliver):
    def consume(now, arrival_dates):
        rows = [
            message(offset, received_at=at(day))
            for offset, day in arrival_dates.items()
        ]
        start_time = topic.join_consumer_group(store, at(now))
        stream = topic.filter_received_since(
            deliver("sensor_messages", rows), start_time
        )
        run_sinks({"counts": topic.key_count_sink(stream, store)})

    consume("2025-06-02", {1: "2025-06-01", 2: "2025-06-02"})
    consume("2025-06-09", {2: "2025-06-02", 3: "2025-06-03"})
    assert collect_sorted(store.read(topic.KEY_COUNTS)) == [
        (None, 2, at("2025-06-02"), at("2025-06-03"))
    ]


def test_sink_failure_is_logged_and_does_not_stop_other_sinks(
    spark, store, deliver, caplog
):
    def fail(changes, batch):
        raise RuntimeError("out of order")

    deliver("sensor_messages", [message(1)])
    stream = deliver("sensor_messages", [message(2)])
    sinks = {
        "broken": exactly_once_sink(stream, TableStore.scratch(spark), fail),
        "sound": exactly_once_sink(stream, store, copy_rows),
    }
    with pytest.raises(JobError, match="failed sinks: broken$"):
        run_sinks(sinks)
    assert "sink broken failed" in caplog.text
    assert collect_sorted(store.read("copy"), "msg_offset") == [1, 2]


def test_checkpoint_older_than_tables_is_rejected(store, deliver, tmp_path, caplog):
    deliver("sensor_messages", [message(1)])
    sink = exactly_once_sink(deliver("sensor_messages", [message(2)]), store, copy_rows)
    run_sinks({"copy": sink})
    with pytest.raises(JobError):
        run_sinks({"copy": sink.option("checkpointLocation", str(tmp_path / "blank"))})
    assert "older than its tables" in caplog.text


def test_continuous_run_terminates_on_stop_event(spark, store, deliver):
    stop_event = Event()
    sink = exactly_once_sink(
        deliver("sensor_messages", [message(1)]), store, lambda *_: stop_event.set()
    )
    run_sinks({"endless": sink}, every=0.1, stop=stop_event)
    assert spark.streams.active == []


def test_sigterm_sets_stop_event_and_original_handler_is_restored():
    original_handler = signal.getsignal(signal.SIGTERM)
    with stop_on_signals() as stop_event:
        signal.raise_signal(signal.SIGTERM)
    assert stop_event.is_set()
    assert signal.getsignal(signal.SIGTERM) == original_handler


def test_micro_batch_folders_are_compacted_into_growing_tiers(
    store, deliver, monkeypatch
):
    monkeypatch.setattr(runner, "COMMITS_PER_MERGE", 2)
    for offset in range(7):
        stream = deliver("sensor_messages", [message(offset)])
    run_sinks({"copy": exactly_once_sink(stream, store, copy_rows)})

    snapshot = store.latest()
    assert collect_sorted(snapshot.read("copy"), "msg_offset") == list(range(7))
    assert [
        snapshot.scan("copy", [folder]).count() for folder in snapshot.folders("copy")
    ] == [4, 2, 1]
