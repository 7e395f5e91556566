"""Warehouse tables with lineage tracking, so that erasures can propagate downstream.

Source table copies and order-grain tables are bucketed by customer. Derived tables are declared
here along with their inputs, and a build records a catalog entry and lineage for every table.
"""

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tallyhouse.functions.clock import utc_day
from tallyhouse.functions.text import UNKNOWN
from tallyhouse.governance.catalog import has_pii
from tallyhouse.session import parallel_map, create_small_df
from tallyhouse.sources.store import Snapshot, TableStore, Transaction
from tallyhouse.sources.tables import SHOP_TABLES, Shop, Source
from tallyhouse.warehouse.dimensions import DIM_CUSTOMER, DIM_PRODUCT, Dimension
from tallyhouse.warehouse.orders import enrich_orders, with_customer, exclude_cancelled
from tallyhouse.warehouse.revenue import (
    REVENUE_KEYS,
    build_revenue_table,
    aggregate_orders,
)
from tallyhouse.warehouse.star import FACT_ORDERS, keyed_orders

CATALOG_TABLE = "_catalog"
LINEAGE_TABLE = "_table_links"
ENRICHED = "orders_enriched"
DAILY_ORDERS = "agg_daily_orders"

CUSTOMER_TABLES = [
    "shop_customers",
    "customer_snapshots",
    "raw_orders",
    "order_batches",
]
CUSTOMER_MARTS = [
    ENRICHED,
    DIM_CUSTOMER.table,
    FACT_ORDERS,
    "revenue_by_customer",
    DAILY_ORDERS,
]

_BUCKET_COLUMN = "customer_bucket"
_BUCKET_COUNTS = "customer_buckets"
_MIN_BUCKETS = 8
_ROWS_PER_BUCKET = 20_000_000


@dataclass(frozen=True)
class Derivation:
    """Defines how to compute a table from the input tables listed in `reads`.

    `select` receives the first input as a DataFrame. If `row_for_row` is set, the output maps
    one-to-one to that input's rows and can be rebuilt one bucket at a time.
    """

    reads: Sequence[str]
    select: Callable[[DataFrame, Snapshot, date], DataFrame]
    row_for_row: bool = False


def _build_enriched_orders(
    orders: DataFrame, state: Snapshot, as_of: date
) -> DataFrame:
    return enrich_orders(
        Shop.read(state).with_orders(orders), further=_get_bucket_columns(orders)
    )


def _build_fact_orders(enriched: DataFrame, state: Snapshot, as_of: date) -> DataFrame:
    return keyed_orders(state, enriched, *_get_bucket_columns(enriched))


def _get_bucket_columns(df: DataFrame) -> list[str]:
    return [_BUCKET_COLUMN] if _BUCKET_COLUMN in df.columns else []


def _make_revenue_derivation(table: str, keys: Sequence[str]) -> Derivation:
    def build_revenue(orders: DataFrame, state: Snapshot, as_of: date) -> DataFrame:
        orders_with_day = orders.withColumn("order_day", utc_day("order_date"))
        return build_revenue_table(
            aggregate_orders(orders_with_day, *keys), keys, as_of
        )

    return Derivation([table], build_revenue)


def _build_revenue_from_raw_orders(
    orders: DataFrame, state: Snapshot, as_of: date
) -> DataFrame:
    totals = aggregate_orders(exclude_cancelled(orders), "customer_id")
    enriched_totals = with_customer(totals, state.read("shop_customers"))
    return build_revenue_table(enriched_totals, DIM_CUSTOMER.attributes, as_of)


def _make_dimension_derivation(dimension: Dimension) -> Derivation:
    def build_dimension(enriched: DataFrame, state: Snapshot, as_of: date) -> DataFrame:
        return dimension.members_of(
            state, enriched.fillna(UNKNOWN, dimension.attributes)
        )

    return Derivation([ENRICHED], build_dimension)


# Each table uses the first derivation whose inputs all exist in the store.
DERIVATIONS = {
    ENRICHED: [Derivation(SHOP_TABLES, _build_enriched_orders, row_for_row=True)],
    DIM_CUSTOMER.table: [_make_dimension_derivation(DIM_CUSTOMER)],
    DIM_PRODUCT.table: [_make_dimension_derivation(DIM_PRODUCT)],
    FACT_ORDERS: [
        Derivation(
            [ENRICHED, DIM_CUSTOMER.table, DIM_PRODUCT.table],
            _build_fact_orders,
            row_for_row=True,
        ),
        Derivation(
            [ENRICHED, DIM_CUSTOMER.table], _build_fact_orders, row_for_row=True
        ),
    ],
    "revenue_by_customer": [
        _make_revenue_derivation(ENRICHED, REVENUE_KEYS["revenue_by_customer"]),
        Derivation(["raw_orders", "shop_customers"], _build_revenue_from_raw_orders),
    ],
    "revenue_by_category": [
        _make_revenue_derivation(ENRICHED, REVENUE_KEYS["revenue_by_category"])
    ],
    DAILY_ORDERS: [_make_revenue_derivation(FACT_ORDERS, ["order_day"])],
}


def find_derivation(name: str, available_tables: Collection[str]) -> Derivation | None:
    """Return the table's first derivation whose inputs are all available, or None."""
    return next(
        (d for d in DERIVATIONS.get(name, []) if set(d.reads) <= set(available_tables)),
        None,
    )


def rebuild_derived_tables(
    txn: Transaction,
    names: Collection[str],
    as_of: date,
    inputs: Snapshot,
    customer_id: int | None = None,
) -> None:
    """Rebuild derived tables in dependency order. `inputs` must be a view of the transaction.

    If only one customer's orders changed, pass `customer_id` to overwrite just that customer's
    bucket in bucketed tables.
    """
    derivations = {name: find_derivation(name, [*txn.tables, *names]) for name in names}

    def rebuild_table(name: str) -> None:
        derivation, buckets = derivations[name], None
        is_bucketed = (
            derivation.row_for_row
            and txn.entry(derivation.reads[0]).partition_by == _BUCKET_COLUMN
        )
        if (
            is_bucketed
            and customer_id is not None
            and txn.entry(name).partition_by == _BUCKET_COLUMN
        ):
            buckets = get_customer_buckets(txn, "raw_orders", customer_id)
        df = derivation.select(inputs.read(derivation.reads[0], buckets), inputs, as_of)
        if buckets:
            txn.replace_partitions(name, df, _BUCKET_COLUMN, buckets)
        else:
            txn.replace(name, df, _BUCKET_COLUMN if is_bucketed else None)

    sorter = TopologicalSorter(
        {name: set(d.reads) & set(names) for name, d in derivations.items()}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        parallel_map(txn.spark, rebuild_table, ready)
        sorter.done(*ready)


def build_tables(
    store: TableStore,
    source: Source,
    source_tables: Sequence[str],
    derived_tables: Sequence[str],
    as_of: date,
    datasets: DataFrame | None = None,
) -> None:
    """Copy the source tables and build the derived tables in a single commit.

    If the data catalog's `datasets` are given, also record catalog entries and lineage for the
    tables written.
    """
    with store.transaction() as txn:
        bucket_counts = parallel_map(
            store.spark,
            lambda name: _write_bucketed_copy(txn, source, name),
            source_tables,
        )
        txn.progress[_BUCKET_COUNTS] = dict(
            zip(source_tables, bucket_counts, strict=True)
        )
        rebuild_derived_tables(txn, derived_tables, as_of, txn)
        if datasets is not None:
            _write_catalog_and_lineage(txn, source_tables, derived_tables, datasets)


def get_customer_buckets(
    state: Snapshot, name: str, customer_id: int
) -> list[int] | None:
    """Return the customer's bucket as a one-item list, or None if not a bucketed source copy."""
    num_buckets = state.progress.get(_BUCKET_COUNTS, {}).get(name)
    if not num_buckets or state.entry(name).partition_by != _BUCKET_COLUMN:
        return None
    customer_df = create_small_df(state.spark, [(customer_id,)], "customer_id bigint")
    return list(customer_df.select(_bucket_id(num_buckets)).first())


def _bucket_id(num_buckets: int) -> Column:
    return pmod(F.hash("customer_id"), lit(num_buckets))


def _write_bucketed_copy(txn: Transaction, source: Source, name: str) -> int | None:
    """Copy a source table into buckets sized for cheap rewrites and return the bucket count."""
    df = source.read(name)
    if "customer_id" not in df.columns:
        txn.replace(name, df)
        return None
    num_buckets = max(math.ceil(df.count() / _ROWS_PER_BUCKET), _MIN_BUCKETS)
    txn.replace(
        name, df.withColumn(_BUCKET_COLUMN, _bucket_id(num_buckets)), _BUCKET_COLUMN
    )
    return num_buckets


def _write_catalog_and_lineage(
    txn: Transaction,
    source_tables: Sequence[str],
    derived_tables: Sequence[str],
    datasets: DataFrame,
) -> None:
    pii_datasets = (
        datasets.filter(col("name").isin(*source_tables) & has_pii())
        .select("name")
        .distinct()
    )
    pii_tables = {row.name for row in pii_datasets.collect()}
    ids = {
        name: node_id for node_id, name in enumerate([*source_tables, *derived_tables])
    }
    nodes = [(node_id, name, name in pii_tables) for name, node_id in ids.items()]
    edges = [
        (ids[upstream], ids[name])
        for name in derived_tables
        for upstream in find_derivation(name, ids).reads
    ]
    tables = {
        CATALOG_TABLE: create_small_df(
            txn.spark, nodes, "node_id bigint, name string, has_pii boolean"
        ),
        LINEAGE_TABLE: create_small_df(
            txn.spark, edges, "source_id bigint, target_id bigint"
        ),
    }
    txn.replace_tables({name: df.coalesce(1) for name, df in tables.items()})
