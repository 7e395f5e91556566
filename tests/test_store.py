"""Tests that table store commits are atomic across tables and rewrite only the affected data."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.errors import ConcurrentWriteError, MissingInputError
from tallyhouse.session import create_small_df
from tallyhouse.sources.changes import (
    upsert_totals,
    delete_where,
    compact_partitions,
    filter_new_records,
    upsert,
)
from tests.rows import (
    collect_sorted,
    later_run,
    read_all_parquet_rows,
    stopped_at_commit,
)

MONDAY = date(2025, 6, 2)
TUESDAY = date(2025, 6, 3)


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(
        spark, values, "key string, value bigint, day date"
    )


def test_reading_nonexistent_table_raises(store):
    assert store.latest().table_names() == []
    with pytest.raises(MissingInputError):
        store.read("anything")


def test_aborted_transaction_leaves_tables_and_progress_unchanged(store, rows):
    store.replace("first", rows(("a", 1, MONDAY)))
    with stopped_at_commit(), store.transaction() as txn:
        txn.replace_tables({"first": rows(), "second": rows()})
        txn.progress["mark"] = 1
        assert txn.read("first").isEmpty()

    snapshot = store.latest()
    assert (snapshot.table_names(), snapshot.progress) == (["first"], {})
    assert collect_sorted(snapshot.read("first")) == [("a", 1, MONDAY)]
    assert len(snapshot.unused_folders("first")) == 1


def test_second_concurrent_commit_fails(store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as slow_txn:
        slow_txn.progress["writer"] = "slow"
        with store.transaction() as quick_txn:
            quick_txn.progress["writer"] = "quick"
    assert store.latest().progress == {"writer": "quick"}


def test_latest_returns_most_recent_commit(store):
    for version in range(1, 10):
        with store.transaction() as txn:
            txn.progress["number"] = version
        assert (store.latest().version, store.latest().progress) == (
            version,
            {"number": version},
        )


def test_draft_is_persisted_but_not_visible_until_published(store, rows):
    store.replace("table", rows(("old", 1, MONDAY)))
    for key in "ab":
        with store.transaction() as txn, txn.drafting() as draft:
            draft.append("table", rows((key, 1, MONDAY)))
            draft.progress[key] = True
    assert store.free("table") == []
    assert (collect_sorted(store.read("table"), "key"), store.latest().progress) == (
        ["old"],
        {},
    )

    with store.transaction() as txn:
        txn.publish_draft()
    assert collect_sorted(store.read("table"), "key") == ["a", "b", "old"]
    assert store.latest().progress == {"a": True, "b": True}


def test_cleanup_deletes_only_unreferenced_folders_from_current_run(store, rows):
    store.replace("table", rows(("earlier run", 1, MONDAY)), "day")
    previous_run_folders = store.latest().folders("table")
    with later_run():
        store.replace("table", rows(("superseded", 1, MONDAY)))
        with stopped_at_commit():
            store.replace("table", rows(("never committed", 1, None)), "day")
        store.replace("table", rows(("current", 1, MONDAY)))
        assert store.free("table") == previous_run_folders
    assert sorted(row["key"] for row in read_all_parquet_rows(store.root)) == [
        "current",
        "earlier run",
    ]


def test_partition_overwrite_does_not_affect_other_partitions_or_active_readers(
    store, rows
):
    original_rows = [("a", 1, MONDAY), ("b", 2, TUESDAY), ("c", 3, None)]
    snapshot_df = store.replace("table", rows(*original_rows), "day")
    with store.transaction() as txn:
        txn.replace_partitions("table", rows(("z", 9, TUESDAY)), "day", [TUESDAY])

    assert collect_sorted(store.read("table"), "key") == ["a", "c", "z"]
    assert collect_sorted(store.latest().read("table", [None]), "key") == ["c"]
    assert collect_sorted(snapshot_df) == original_rows


def test_append_rejects_schema_mismatch(store, rows):
    store.replace("table", rows())
    with pytest.raises(ValueError, match="cannot add"), store.transaction() as txn:
        txn.append("table", rows().withColumn("value", lit("text")))


def test_upsert_rewrites_only_folders_with_matching_keys(store, rows):
    store.replace(
        "table", rows(("a", 1, MONDAY), (None, 2, TUESDAY), ("b", 3, TUESDAY)), "day"
    )
    monday_folders = store.latest().folders("table", [MONDAY])
    with store.transaction() as txn:
        updates = rows((None, 7, TUESDAY), ("c", 8, TUESDAY))
        upsert(txn, "table", updates, ["key"], partition_by="day")

    assert collect_sorted(store.read("table"), "key", "value") == [
        (None, 7),
        ("a", 1),
        ("b", 3),
        ("c", 8),
    ]
    assert store.latest().folders("table", [MONDAY]) == monday_folders


def test_upsert_totals_accumulates_and_recomputes_derived_columns(store, rows):
    derived_columns = {"twice": col("value") * 2}
    for batch in (
        rows(("a", 1, MONDAY), ("b", None, None)),
        rows(("a", 4, MONDAY), ("b", 2, None)),
    ):
        with store.transaction() as txn:
            upsert_totals(txn, "totals", batch, ["key", "day"], "day", derived_columns)
    assert collect_sorted(store.read("totals"), "key", "value", "twice") == [
        ("a", 5, 10),
        ("b", 2, 4),
    ]


def test_filter_new_records_excludes_existing_keys(store, rows):
    store.replace("table", rows(("a", 1, MONDAY), (None, 1, TUESDAY)), "day")
    incoming_df = rows(
        ("a", 1, MONDAY), (None, 1, TUESDAY), ("b", 1, TUESDAY), ("b", 1, TUESDAY)
    )
    new_df = filter_new_records(
        store.latest(), "table", incoming_df, ["key"], near=["day"]
    )
    assert collect_sorted(new_df, "key") == ["b", "b"]


def test_delete_keeps_rows_where_predicate_is_null(store, rows):
    store.replace(
        "table", rows(("a", 1, MONDAY), ("b", None, MONDAY), ("c", 2, MONDAY))
    )
    with store.transaction() as txn:
        delete_where(txn, "table", col("value") == 1)
    assert collect_sorted(store.read("table"), "key") == ["b", "c"]


@pytest.mark.parametrize(("partition_by", "folders"), [("day", 2), (None, 1)])
def test_compaction_preserves_all_rows(store, rows, partition_by, folders):
    appended_rows = [("a", 1, MONDAY), ("a", 1, MONDAY), ("b", 2, TUESDAY)]
    with store.transaction() as txn:
        for row in appended_rows:
            txn.append("table", rows(row), partition_by)
        compact_partitions(txn, "table")
    assert len(store.latest().folders("table")) == folders
    assert collect_sorted(store.read("table")) == appended_rows
