"""Governance CLI commands. `source` is a Parquet directory or a JDBC URL."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tallyhouse.errors import QualityError, UsageError
from tallyhouse.governance import (
    catalog,
    derivations,
    erasure,
    lineage,
    masking,
    retention,
)
from tallyhouse.sensors.series import READINGS_TABLE
from tallyhouse.sources.locations import open_source
from tallyhouse.sources.store import TableStore


def _read_catalog_and_runs(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    reader = open_source(spark, source)
    return reader.read("catalog_datasets"), reader.read("lineage_runs")


def register(spark: SparkSession, source: str, store: str) -> None:
    """Write the catalog listing and each dataset's JSON registration payload."""
    catalog.register(
        TableStore(spark, store), open_source(spark, source).read("catalog_datasets")
    )


def impact(spark: SparkSession, source: str, store: str) -> DataFrame:
    """Save each dataset's dependants and list datasets by downstream count, highest first."""
    impact_counts = lineage.analyse_impact(
        TableStore(spark, store), *_read_catalog_and_runs(spark, source)
    )
    return impact_counts.orderBy(desc("downstream_count"), "dataset_id")


def trace(spark: SparkSession, source: str, dataset_id: int) -> DataFrame:
    """Show a dataset's upstream and downstream lineage, nearest first."""
    related = lineage.trace_lineage(*_read_catalog_and_runs(spark, source), dataset_id)
    return related.orderBy("direction", "hops", "dataset_id")


def check_freshness(
    spark: SparkSession, source: str, store: str, now: datetime
) -> None:
    """Save a freshness SLA report and fail if any dataset is stale."""
    freshness = catalog.freshness(*_read_catalog_and_runs(spark, source), now)
    report = TableStore(spark, store).replace(catalog.FRESHNESS_TABLE, freshness)
    if stale_count := report.filter(col("state") == "stale").count():
        raise QualityError([f"freshness ({stale_count} stale datasets)"])


def mask(
    spark: SparkSession, source: str, store: str, table: str = "shop_customers"
) -> None:
    """Publish a masked copy of a table. Requires spark.tallyhouse.masking.secret to be set."""
    secret = spark.conf.get(masking.SECRET_CONFIG_KEY, None)
    if not secret:
        raise UsageError(
            f"set {masking.SECRET_CONFIG_KEY} to the key that the masks are made with"
        )
    df, datasets = map(open_source(spark, source).read, (table, "catalog_datasets"))
    masking.publish_masked(TableStore(spark, store), df, table, datasets, secret)


def store_customers(
    spark: SparkSession, source: str, store: str, run_date: date
) -> None:
    """Write the customer tables and marts, with the catalog and lineage used for erasure."""
    reader = open_source(spark, source)
    source_tables = [*derivations.CUSTOMER_TABLES, "shop_products"]
    marts = derivations.CUSTOMER_MARTS
    datasets = reader.read("catalog_datasets")
    derivations.build_tables(
        TableStore(spark, store), reader, source_tables, marts, run_date, datasets
    )


def erase(
    spark: SparkSession,
    store: str,
    customer_id: int,
    run_date: date,
    by_lineage: bool = False,
) -> DataFrame:
    """Erase a customer from all tables in a store, or only from those identified by lineage.

    Fails and lists the paths while unreferenced directories from earlier runs may still contain the
    customer's data.
    """
    table_store = TableStore(spark, store)
    targets = (
        erasure.find_pii_exposed_tables(table_store.latest()) if by_lineage else None
    )
    return erasure.erase_customer(table_store, customer_id, run_date, targets)


def sweep(
    spark: SparkSession,
    documents: str,
    cache: str,
    now: datetime,
    table: str = READINGS_TABLE,
) -> DataFrame:
    """Purge expired documents and cache entries, and report what remains in their files."""
    return retention.purge_expired(
        TableStore(spark, documents), TableStore(spark, cache), now, table
    )
