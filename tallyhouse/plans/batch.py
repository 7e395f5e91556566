"""Batch and daily pipelines that rebuild enriched orders and revenue from a raw zone partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.ingest.extract import land_shop, require_non_empty_tables
from tallyhouse.operators.summary import report_row_counts, table_totals
from tallyhouse.sources.raw_zone import RawDay
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import Shop, Source, Target
from tallyhouse.warehouse.orders import enrich_orders
from tallyhouse.warehouse.revenue import rebuild_warehouse

RUN_SUMMARY = "_run_summary"


def run_batch_etl(raw: RawDay, targets: Sequence[Target]) -> dict[str, int]:
    """Build the three warehouse tables from a raw zone partition and load them into every target.

    The tables are materialized once, in the first `TableStore` target (or a scratch store if there
    is none), then copied to the other targets. Returns the number of rows written per table.
    """
    enriched_df = enrich_orders(Shop.read(raw))
    stores = (target for target in targets if isinstance(target, TableStore))
    primary_store = next(stores, None) or TableStore.scratch(raw.spark)
    with primary_store.transaction() as txn:
        tables = rebuild_warehouse(txn, enriched_df, raw.day)
    for target in targets:
        if target is not primary_store:
            target.replace_tables(tables)
    return report_row_counts(tables)


def run_daily_ingestion(
    source: Source, raw: RawDay, warehouse: TableStore
) -> DataFrame:
    """Extract, reject empty files, overwrite the three warehouse tables, and return a summary.

    Unlike `run_batch_etl`, this keeps orders with a null status and excludes null-key groups from
    the revenue tables. Readers see the previous tables until the single transaction commits.
    """
    land_shop(source, raw)
    shop = Shop.read(raw)
    require_non_empty_tables(shop)
    enriched_df = enrich_orders(shop, keep_null_status=True)
    with warehouse.transaction() as txn:
        tables = rebuild_warehouse(txn, enriched_df, raw.day, keep_null_groups=False)
        return txn.replace(RUN_SUMMARY, table_totals(tables))
