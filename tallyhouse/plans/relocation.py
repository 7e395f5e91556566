"""Warehouse migration to a store that uses uppercase identifiers and timezone-naive timestamps.

Copied tables stay in the target store's draft, hidden from readers, until all pass reconciliation.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructField, StructType, TimestampType

from tallyhouse.errors import MissingInputError, QualityError
from tallyhouse.functions.clock import ntz_to_utc, to_timestamp_ntz
from tallyhouse.operators.dedup import count_row_occurrences
from tallyhouse.operators.joins import union_with_label
from tallyhouse.operators.summary import table_totals
from tallyhouse.quality.migration import audit_warehouse, compare_audits
from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import Snapshot, TableStore, Transaction

BASELINE_TABLE = "_migration_baseline"
REPORT_TABLE = "_migration_report"

_MIGRATION_SOURCE_KEY = "migrated_from"


@dataclass
class _SourceSchemaAdapter(Snapshot):
    """A view of the target warehouse that uses the source warehouse's names and types."""

    old_schemas: dict[str, StructType] = field(default_factory=dict)

    def table_names(self) -> list[str]:
        return sorted(self.old_schemas)

    def read(self, name: str, partitions: None = None) -> DataFrame:
        def restore_column(old: StructField) -> Column:
            value = col(old.name.upper())
            return (
                ntz_to_utc(value) if old.dataType == TimestampType() else value
            ).alias(old.name)

        return (
            super()
            .read(name.upper())
            .select(*map(restore_column, self.old_schemas[name]))
        )


def migrate_warehouse(old: Snapshot, new: TableStore) -> DataFrame:
    """Copy and reconcile every table, returning its row count, revenue and `differing_rows`.

    A rerun copies only the missing tables, unless the source warehouse has since changed. Any
    mismatch fails the run; in that case the report is kept and the copies are discarded.
    """
    if not old.table_names():
        raise MissingInputError(f"no tables in {old.root}")
    source_id = [old.root, old.version]
    snapshot = new.latest()
    if (
        snapshot.draft
        and snapshot.with_draft()
        .progress.get(_MIGRATION_SOURCE_KEY, {})
        .get(BASELINE_TABLE)
        != source_id
    ):
        with new.transaction() as txn:
            txn.draft = {}

    for name in [BASELINE_TABLE, *old.table_names()]:
        copied_tables = (
            new.latest().with_draft().progress.get(_MIGRATION_SOURCE_KEY, {})
        )
        if copied_tables.get(name) != source_id:
            with new.transaction() as txn, txn.drafting() as draft:
                if name == BASELINE_TABLE:
                    draft.replace(BASELINE_TABLE, audit_warehouse(old).coalesce(1))
                else:
                    draft.replace(name.upper(), in_new_terms(old.read(name)))
                draft.progress[_MIGRATION_SOURCE_KEY] = copied_tables | {
                    name: source_id
                }

    with new.transaction() as txn:
        failures = _find_differences(old, txn)
        if failures:
            txn.draft = {}
        txn.publish_draft()
    if failures:
        raise QualityError(failures)
    return new.read(REPORT_TABLE)


def in_new_terms(rows: DataFrame) -> DataFrame:
    """Uppercase the column names and convert timestamps to `TIMESTAMP_NTZ` in UTC."""
    columns = (
        to_timestamp_ntz(name) if dtype == "timestamp" else name
        for name, dtype in rows.dtypes
    )
    return rows.select(*columns).toDF(*map(str.upper, rows.columns))


def _find_differences(old: Snapshot, txn: Transaction) -> list[str]:
    """Compare audit metrics and rows, write the report, and return a message per mismatch."""
    draft, names = txn.with_draft(), old.table_names()
    target_view = _SourceSchemaAdapter(
        **vars(draft), old_schemas={name: old.schema(name) for name in names}
    )

    def count_differing_rows(name: str) -> DataFrame:
        diff_count = F.sum(F.abs(col("left_copies") - col("right_copies")))
        occurrences_df = count_row_occurrences(old.read(name), target_view.read(name))
        return occurrences_df.agg(coalesce(diff_count, lit(0)).alias("differing_rows"))

    def reconcile_rows() -> list[str]:
        totals_df = table_totals(
            {name.upper(): draft.read(name.upper()) for name in names}
        )
        diff_df = union_with_label(
            {name.upper(): count_differing_rows(name) for name in names}, "table_name"
        )
        report_df = txn.replace(
            REPORT_TABLE, totals_df.join(diff_df, "table_name").hint("rebalance")
        )
        mismatches = report_df.filter("differing_rows > 0").collect()
        return [
            f"{row.table_name} ({row.differing_rows} differing rows)"
            for row in mismatches
        ]

    def reconcile_audits() -> list[str]:
        audits = draft.read(BASELINE_TABLE), audit_warehouse(target_view)
        mismatches = (
            compare_audits(*audits, ["table_name", "item"])
            .filter("outcome <> 'same'")
            .collect()
        )
        return [f"{row.table_name}.{row.item} ({row.delta:+})" for row in mismatches]

    row_mismatches, audit_mismatches = run_concurrently(
        old.spark, reconcile_rows, reconcile_audits
    )
    return row_mismatches + audit_mismatches
