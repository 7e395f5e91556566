"""Governance jobs that read a directory of source tables and write to scratch storage."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.defaults import NOW, RUN_DATE
from tallyhouse.functions.clock import DAY, HOUR
from tallyhouse.functions.measures import coalesce_zero
from tallyhouse.governance import (
    catalog,
    derivations,
    erasure,
    lineage,
    masking,
    retention,
)
from tallyhouse.operators.joins import union_all
from tallyhouse.sensors.series import store_readings
from tallyhouse.serving.cache import Cache, build_customer_entries
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import get_shared_folder
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import (
    SHOP_TABLES,
    ParquetFolder,
    Shop,
    read_shop,
    read_table,
)
from tallyhouse.warehouse.revenue import customer_revenue


def _read_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_datasets")


def _read_lineage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lineage_runs")


def catalog_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog listing and write each dataset's registration payload.

    Returns one row per dataset, with defaults for a missing schema, owner or freshness SLA. No
    server is called.
    """
    return catalog.register(TableStore.scratch(spark), _read_datasets(spark, data_dir))


def pii_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column flagged as PII in the catalog.

    Only the PII flag is used; column names and dataset tags are ignored. The owner is the point of
    contact for the column.
    """
    return catalog.get_pii_columns(_read_datasets(spark, data_dir))


def freshness_sla(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Check each dataset's last update against its freshness SLA.

    An update is a recorded run that wrote the dataset. `state` is 'fresh', 'stale' or
    'never_updated'.
    """
    return catalog.freshness(
        _read_datasets(spark, data_dir), _read_lineage_runs(spark, data_dir), now
    )


def lineage_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the direct and transitive upstream dependencies of every dataset.

    `hops` is the shortest path length. A dataset is its own upstream only if it is part of a cycle.
    """
    return lineage.upstream(_read_lineage_runs(spark, data_dir))


def lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the downstream datasets and owners affected by a change to each catalog dataset.

    The downstream datasets are also saved so their owners can be notified before the change.
    """
    store = TableStore.scratch(spark)
    return lineage.analyse_impact(
        store, _read_datasets(spark, data_dir), _read_lineage_runs(spark, data_dir)
    )


def model_build_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topologically sort all datasets into build levels and flag those blocked by a cycle.

    Datasets at the same level can be rebuilt in parallel. Those in or downstream of a cycle have no
    level.
    """
    return lineage.compute_build_levels(
        _read_datasets(spark, data_dir), _read_lineage_runs(spark, data_dir)
    )


def lineage_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each lineage step with its dataset names, run count and record count.

    Duplicate reports of a run count once. IDs missing from the catalog have no name.
    """
    return lineage.summarize_lineage_steps(
        _read_datasets(spark, data_dir), _read_lineage_runs(spark, data_dir)
    )


def pii_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every dataset that contains PII or is downstream of one that does.

    These are the targets of an erasure request. `origin_id` is the nearest PII-flagged dataset, and
    `hops` is the distance to it.
    """
    return lineage.find_pii_exposure(
        _read_datasets(spark, data_dir), _read_lineage_runs(spark, data_dir)
    )


def mask_pii(
    spark: SparkSession, data_dir: str, table: str = "shop_customers"
) -> DataFrame:
    """Return a copy of a table with its catalog-flagged PII columns masked.

    Masking uses keyed hashes, so joins and counts still work. `customer_id` and `created_at` stay
    unmasked. If the session config has no secret, a random one is generated once and stored in the
    shared folder.
    """
    secret = spark.conf.get(masking.SECRET_CONFIG_KEY, None)
    if not secret:
        key_dir = f"{get_shared_folder(spark)}/tallyhouse-keys-{spark.sparkContext.sparkUser()}"
        secret = masking.get_or_create_secret(spark, key_dir)
    df = read_table(spark, data_dir, table)
    datasets = _read_datasets(spark, data_dir)
    store = TableStore.scratch(spark)
    exempt_columns = ["customer_id", "created_at"]
    return masking.publish_masked(store, df, table, datasets, secret, exempt_columns)


def erase_subject(
    spark: SparkSession, data_dir: str, customer_id: int = 42
) -> DataFrame:
    """Build the customer tables, erase one customer, and report the totals before and after.

    Returns one row per table. Other customers with the same name are unaffected, and the revenue
    table is rebuilt from the remaining orders.
    """
    store = TableStore.scratch(spark)
    source = ParquetFolder(spark, data_dir)
    derivations.build_tables(
        store, source, derivations.CUSTOMER_TABLES, ["revenue_by_customer"], RUN_DATE
    )
    report = erasure.erase_customer(store, customer_id, RUN_DATE)
    has_amounts = ~col("table_name").isin("shop_customers", "customer_snapshots")
    amounts = {
        c: when(has_amounts, coalesce_zero(c))
        for c in ("amount_before", "amount_after")
    }
    return report.drop("hops").withColumns(amounts)


def erase_by_lineage(
    spark: SparkSession, data_dir: str, customer_id: int = 42
) -> DataFrame:
    """Build a star-schema warehouse and erase a customer from every table exposed to PII.

    The targets are the source copies flagged in the catalog and all their downstream tables.
    Returns one row per table; `hops` is its distance from a flagged copy, or null if it was skipped.
    """
    store = TableStore.scratch(spark)
    source = ParquetFolder(spark, data_dir)
    source_tables = [*SHOP_TABLES, "customer_snapshots"]
    datasets = _read_datasets(spark, data_dir)
    derivations.build_tables(
        store, source, source_tables, derivations.CUSTOMER_MARTS, RUN_DATE, datasets
    )
    targets = erasure.find_pii_exposed_tables(store.latest())
    return erasure.erase_customer(store, customer_id, RUN_DATE, targets).drop(
        "amount_before"
    )


def store_expiry_sweep(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    days_later: Sequence[int] = (0, 3, 30),
) -> DataFrame:
    """Populate a document store and a cache, then purge expired rows at several later times.

    The cache is loaded with names from the latest customer snapshot 18 hours before `now`, and with
    current names at `now`. Each purge runs at `now` plus a `days_later` offset plus 12 hours.
    Returns one row per store and purge, describing the rows remaining across all its files.
    """
    document_store = TableStore.scratch(spark)
    cache_store = TableStore.scratch(spark)
    shop = read_shop(spark, data_dir)
    snapshots = read_table(spark, data_dir, "customer_snapshots")
    latest_snapshot = snapshots.filter(
        col("load_date") == snapshots.agg(F.max("load_date")).scalar()
    )

    def populate_cache() -> None:
        for customers, load_time in (
            (latest_snapshot.distinct(), now - 18 * HOUR),
            (shop.customers, now),
        ):
            revenue = customer_revenue(
                Shop(shop.orders, customers, shop.products), load_time.date()
            )
            Cache(cache_store).put(build_customer_entries(revenue), load_time)

    readings = read_table(spark, data_dir, "sensor_readings")
    run_concurrently(
        spark, populate_cache, lambda: store_readings(document_store, readings)
    )
    purge_times = [now + days * DAY + 12 * HOUR for days in days_later]
    return union_all(
        [retention.purge_expired(document_store, cache_store, ts) for ts in purge_times]
    )
