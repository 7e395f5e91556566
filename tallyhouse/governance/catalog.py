"""Dataset catalog: listing, PII flags and freshness SLAs."""

import logging
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    parse_json,
    posexplode,
    struct,
    to_json,
    unix_micros,
    variant_get,
    when,
)

from tallyhouse.functions.clock import timestamp_lit, to_micros
from tallyhouse.sources.store import TableStore

log = logging.getLogger(__name__)

LISTING_TABLE = "catalog_listing"
FRESHNESS_TABLE = "dataset_freshness"
PAYLOAD_FOLDER = "payload_folder"

DEFAULT_SCHEMA = "public"
DEFAULT_SLA_HOURS = 24

_MICROS_PER_HOUR = 3_600_000_000


def has_pii() -> Column:
    """Check whether a dataset has any column flagged as PII."""
    return array_contains(col("column_list.is_pii"), True).eqNullSafe(True)


def _sla_hours() -> Column:
    return coalesce("freshness_sla_hours", lit(DEFAULT_SLA_HOURS)).alias("sla_hours")


def catalog_listing(datasets: DataFrame) -> DataFrame:
    """List each dataset with its qualified name and JSON registration payload."""
    with_defaults = datasets.fillna(
        {
            "database_name": "",
            "schema_name": DEFAULT_SCHEMA,
            "owner": "",
            "description": "",
        }
    )
    qualified_name = concat_ws(".", "platform", "database_name", "schema_name", "name")
    comment = struct(coalesce("tags", array()).alias("tags"), _sla_hours())
    attributes = struct(
        qualified_name.alias("qualifiedName"),
        "name",
        "owner",
        "description",
        to_json(comment).alias("comment"),
    )
    entity = struct(lit("hive_table").alias("typeName"), attributes.alias("attributes"))
    return with_defaults.select(
        "dataset_id",
        qualified_name.alias("qualified_name"),
        "owner",
        _sla_hours(),
        coalesce(array_size("column_list"), lit(0)).alias("column_count"),
        has_pii().alias("has_pii"),
        to_json(struct(entity.alias("entity"))).alias("payload"),
    )


def register(store: TableStore, datasets: DataFrame) -> DataFrame:
    """Save the listing and export the payloads as JSON Lines for a catalog server to import.

    Each run exports to a new directory, whose path is recorded in the commit as `PAYLOAD_FOLDER`.
    """
    payload_dir = f"{store.root}/payloads/{uuid4().hex}"
    with store.transaction() as txn:
        listing = txn.replace(LISTING_TABLE, catalog_listing(datasets))
        entity = variant_get(parse_json("payload"), "$.entity", "variant")
        listing.select(entity.alias("entity")).write.json(payload_dir)
        txn.progress[PAYLOAD_FOLDER] = payload_dir
    log.info("payloads written to %s", payload_dir)
    return listing


def get_pii_columns(datasets: DataFrame) -> DataFrame:
    """List every column flagged as PII, with its dataset and owner."""
    entries = datasets.select("*", posexplode("column_list").alias("place", "entry"))
    return entries.filter("entry.is_pii").select(
        "dataset_id",
        (col("place") + 1).alias("column_position"),
        col("name").alias("dataset_name"),
        "platform",
        "owner",
        col("entry.name").alias("column_name"),
        "entry.pii_type",
    )


def freshness(datasets: DataFrame, runs: DataFrame, now: datetime) -> DataFrame:
    """Report whether each dataset was last updated within its freshness SLA."""
    last_updates = (
        runs.filter(col("executed_at") <= timestamp_lit(now))
        .groupBy(col("target_id").alias("dataset_id"))
        .agg(F.max("executed_at").alias("last_update"))
    )
    age_hours = (to_micros(now) - unix_micros("last_update")) / _MICROS_PER_HOUR
    state = (
        when(isnull("last_update"), "never_updated")
        .when(age_hours > col("sla_hours"), "stale")
        .otherwise("fresh")
    )
    return (
        datasets.select("dataset_id", "name", "owner", _sla_hours())
        .join(last_updates, "dataset_id", "left")
        .withColumns({"age_hours": age_hours, "state": state})
    )
