"""Erase a customer from a table store, including derived tables and older versions."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.errors import JobError, MissingInputError
from tallyhouse.functions.text import UNKNOWN
from tallyhouse.governance import derivations
from tallyhouse.operators.graph import find_nearest_origins
from tallyhouse.operators.joins import join_salted, union_with_label
from tallyhouse.operators.summary import find_amount_column, table_totals
from tallyhouse.session import parallel_map, create_small_df
from tallyhouse.sources.changes import delete_where, find_matching_folders
from tallyhouse.sources.store import PartitionValue, Snapshot, TableStore
from tallyhouse.warehouse.orders import exclude_cancelled
from tallyhouse.warehouse.star import FACT_ORDERS, find_unresolved_keys

REPORT_TABLE = "_erasure_report"

_ERASED_CUSTOMERS_TABLE = "_erased_customers"
_LAST_ERASURE = "last_erasure"
_REPORT_SCHEMA = (
    "table_name string, hops int, rows_before bigint, rows_after bigint, "
    "amount_before decimal(18,2), amount_after decimal(18,2)"
)


class _ErasureFilteredView(Snapshot):
    """A snapshot that filters out all erased customers on read.

    Tables that an erasure did not target still contain those customers' rows, which must not
    propagate downstream in a later rebuild.
    """

    def read(
        self, name: str, partitions: Collection[PartitionValue] | None = None
    ) -> DataFrame:
        df = super().read(name, partitions)
        if not _has_column(self, name, "customer_id"):
            return df
        return join_salted(
            df,
            super().read(_ERASED_CUSTOMERS_TABLE).toDF("customer_id"),
            "customer_id",
            "anti",
        )


def find_pii_exposed_tables(snapshot: Snapshot) -> dict[str, int]:
    """Return the PII-flagged tables and their downstream tables, mapped to their hop counts."""
    catalog = snapshot.read(derivations.CATALOG_TABLE)
    pii_nodes = catalog.filter("has_pii").select("node_id")
    reachable = find_nearest_origins(
        snapshot.read(derivations.LINEAGE_TABLE), pii_nodes
    )
    return dict(reachable.join(catalog, "node_id").select("name", "hops").collect())


def erase_customer(
    store: TableStore,
    customer_id: int,
    as_of: date,
    targets: Mapping[str, int | None] | None = None,
) -> DataFrame:
    """Erase a customer from the targets, verify the result, then save and return per-table totals.

    `targets` defaults to all tables that contain customer data or derive from orders. A single
    commit deletes the customer's rows from their buckets and rebuilds the derived targets,
    preserving the keys of the remaining dimension members. If a target can't be rebuilt, the job
    fails before making any changes.

    Superseded directories are then deleted if this run wrote them. Otherwise the job fails and
    lists those that storage cleanup must remove. It is safe to retry at any point.
    """
    snapshot = store.latest()
    targets = (
        dict.fromkeys(_find_customer_tables(snapshot)) if targets is None else targets
    )
    id_tables = [name for name in targets if _has_column(snapshot, name, "customer_id")]
    derived_tables = [
        name
        for name in targets
        if name not in id_tables and _is_derived(snapshot, name)
    ]
    if unbuildable := [
        name
        for name in derived_tables
        if not derivations.find_derivation(name, snapshot.tables)
    ]:
        raise JobError(
            f"cannot rebuild {', '.join(sorted(unbuildable))} without the customer"
        )
    matches_customer = col("customer_id").eqNullSafe(customer_id)
    totals_before = _collect_table_totals(snapshot)

    if (
        snapshot.progress.get(_LAST_ERASURE)
        != _build_idempotency_key(snapshot, customer_id, targets)
        or snapshot.draft
    ):
        with store.transaction() as txn:

            def delete_customer_rows(name: str) -> None:
                buckets = derivations.get_customer_buckets(txn, name, customer_id)
                delete_where(txn, name, matches_customer, buckets)

            parallel_map(store.spark, delete_customer_rows, id_tables)
            txn.append(
                _ERASED_CUSTOMERS_TABLE,
                create_small_df(store.spark, [(customer_id,)], "erased_id bigint"),
            )
            filtered_view = _ErasureFilteredView(**vars(txn))
            derivations.rebuild_derived_tables(
                txn, derived_tables, as_of, filtered_view, customer_id
            )
            # Force any unfinished job to restart, since resuming would reintroduce the customer.
            txn.draft = {}
            txn.progress[_LAST_ERASURE] = _build_idempotency_key(
                txn, customer_id, targets
            )

    snapshot, orphan_dirs = store.latest(), {
        name: store.free(name) for name in id_tables + derived_tables
    }
    totals_after = _collect_table_totals(snapshot)
    if failed_tables := _find_tables_with_residual_data(
        snapshot, customer_id, id_tables, derived_tables, totals_after
    ):
        raise JobError(f"customer {customer_id} is still in {', '.join(failed_tables)}")

    report_rows = [
        (
            name,
            targets.get(name),
            before.row_count,
            after.row_count,
            before.revenue,
            after.revenue,
        )
        for name, before, after in (
            (name, totals_before[name], totals_after[name]) for name in totals_before
        )
    ]
    report = store.replace(
        REPORT_TABLE,
        create_small_df(store.spark, report_rows, _REPORT_SCHEMA).coalesce(1),
    )
    for name in id_tables:
        orphan_dirs[name] = find_matching_folders(
            snapshot, name, orphan_dirs[name], lambda df: df.filter(matches_customer)
        )
    if paths := [
        f"{store.root}/{name}/{directory}"
        for name in orphan_dirs
        for directory in orphan_dirs[name]
    ]:
        raise JobError(
            "\n".join(["have these unused folders removed, then run again:", *paths])
        )
    return report


def _find_customer_tables(snapshot: Snapshot) -> list[str]:
    id_tables = [
        name for name in snapshot.tables if _has_column(snapshot, name, "customer_id")
    ]
    if not id_tables:
        raise MissingInputError(f"no table with a customer_id in {snapshot.root}")
    return id_tables + [name for name in snapshot.tables if _is_derived(snapshot, name)]


def _is_derived(snapshot: Snapshot, name: str) -> bool:
    has_customer_columns = (
        _has_column(snapshot, name, c) for c in ("customer_name", "customer_key")
    )
    return name in derivations.DERIVATIONS or any(has_customer_columns)


def _has_column(snapshot: Snapshot, name: str, column: str) -> bool:
    return column in map(str.lower, snapshot.schema(name).names)


def _build_idempotency_key(
    snapshot: Snapshot, customer_id: int, targets: Collection[str]
) -> list:
    """Build a key from the customer id and target write times, so that reruns skip the rewrite."""
    return [customer_id, {name: snapshot.entry(name).written_at for name in targets}]


def _collect_table_totals(snapshot: Snapshot) -> dict[str, Row]:
    tables = {name: snapshot.read(name) for name in snapshot.table_names()}
    return {row.table_name: row for row in table_totals(tables, if_none=None).collect()}


def _find_tables_with_residual_data(
    snapshot: Snapshot,
    customer_id: int,
    id_tables: list[str],
    derived_tables: list[str],
    totals: dict,
) -> list[str]:
    """Return tables with the erased id, orphaned names or keys, or unreconciled order revenue."""
    filtered_view = _ErasureFilteredView(**vars(snapshot))
    residual_dfs = {
        name: snapshot.read(name).filter(col("customer_id") == customer_id)
        for name in id_tables
    }
    for name in derived_tables:
        if _has_column(snapshot, name, "customer_name"):
            valid_names = filtered_view.read("shop_customers").select(
                col("name").alias("customer_name")
            )
            named_rows = snapshot.read(name).filter(col("customer_name") != UNKNOWN)
            residual_dfs[name] = (
                named_rows.select("customer_name").distinct().subtract(valid_names)
            )
    if not residual_dfs:
        return []
    matched_tables = union_with_label(
        {name: df.select() for name, df in residual_dfs.items()}, "name"
    ).distinct()
    failed_tables = {row.name for row in matched_tables.collect()}

    if derived_tables:
        (expected_revenue,) = (
            exclude_cancelled(filtered_view.read("raw_orders"))
            .agg(F.sum("total_amount"))
            .first()
        )
        failed_tables |= {
            n
            for n in derived_tables
            if find_amount_column(snapshot.read(n))
            and totals[n].revenue != expected_revenue
        }
    if FACT_ORDERS in derived_tables and find_unresolved_keys(snapshot):
        failed_tables.add(FACT_ORDERS)
    return sorted(failed_tables)
