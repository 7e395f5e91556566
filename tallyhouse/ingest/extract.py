"""Full extracts of the shop's tables into the raw zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    isnull,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from tallyhouse.errors import MissingInputError
from tallyhouse.operators.dedup import count_row_occurrences
from tallyhouse.operators.joins import union_with_label
from tallyhouse.session import parallel_map
from tallyhouse.sources.raw_zone import RawDay, list_data_files
from tallyhouse.sources.tables import SHOP_TABLES, Shop, Source

_CHECKSUM_BUCKETS = 1024


def land_shop(source: Source, partition: RawDay) -> None:
    """Write the three shop tables in full to the date partition, leaving other dates unchanged."""
    parallel_map(
        partition.spark,
        lambda name: partition.land(name, source.read(name)),
        SHOP_TABLES,
    )


def find_empty_tables(shop: Shop) -> list[str]:
    """Return the names of the empty tables in an extract."""
    tables = shop.tables()
    empty_flags = parallel_map(
        shop.orders.sparkSession, lambda df: df.isEmpty(), tables.values()
    )
    return [
        name for name, is_empty in zip(tables, empty_flags, strict=True) if is_empty
    ]


def require_non_empty_tables(shop: Shop) -> None:
    """Raise if any table in the extract is empty, since loading it would wipe the warehouse."""
    if empty_tables := find_empty_tables(shop):
        raise MissingInputError(f"no data rows in {', '.join(empty_tables)}")


def extract_shop(source: Source, partition: RawDay) -> DataFrame:
    """Extract the three shop tables, save a file listing, and reconcile them with the source.

    Returns one row per table, with metrics computed from the written files. `differing_rows` counts
    the rows present on only one side, including duplicates.
    """
    land_shop(source, partition)
    listing = list_data_files(
        partition.spark,
        partition.root,
        [partition.folder(name) for name in SHOP_TABLES],
    )
    partition.land(
        "_listing", listing.select("object_key", "size_bytes", "size_kb", "modified_at")
    )
    reports = parallel_map(
        partition.spark,
        lambda name: _reconcile_table(source, partition, name),
        SHOP_TABLES,
    )
    return union_with_label(dict(zip(SHOP_TABLES, reports, strict=True)), "table_name")


def _reconcile_table(source: Source, partition: RawDay, table: str) -> DataFrame:
    """Compare checksums per hash bucket, then diff the rows of mismatched buckets only.

    A matching extract needs just one scan of each side and no shuffle of individual rows.
    """
    source_df = source.read(table)
    landed_df = partition.read(table)
    row_hash = _row_hash(landed_df)
    bucket = pmod(row_hash, lit(_CHECKSUM_BUCKETS)).alias("bucket")
    checksum = F.sum(row_hash.cast("decimal(20,0)"))
    metrics = _row_metrics(landed_df)

    expected = source_df.groupBy(bucket).agg(checksum.alias("expected"))
    actual = landed_df.groupBy(bucket).agg(
        checksum.alias("found"),
        *(F.sum(value).alias(name) for name, value in metrics.items()),
    )
    mismatched_id = when(~col("found").eqNullSafe(col("expected")), col("bucket"))
    buckets = actual.join(expected, "bucket", "full")
    mismatched_ids, *totals = buckets.agg(
        collect_list(mismatched_id), *map(_sum_or_zero, metrics)
    ).first()

    occurrences = count_row_occurrences(
        *(df.filter(bucket.isin(mismatched_ids)) for df in (source_df, landed_df))
    )
    return occurrences.agg(
        lit(partition.day).alias("extract_date"),
        *(
            lit(total).cast("bigint").alias(name)
            for name, total in zip(metrics, totals, strict=True)
        ),
        _sum_or_zero(F.abs(col("left_copies") - col("right_copies"))).alias(
            "differing_rows"
        ),
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash a row's values along with per-column null flags, since xxhash64 skips nulls."""
    return xxhash64(*df.columns, *map(isnull, df.columns))


def _row_metrics(df: DataFrame) -> dict[str, Column]:
    """Return the per-row expression to sum for each report metric."""
    string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
    return {
        "row_count": lit(1),
        "null_cells": sum(isnull(column).cast("int") for column in df.columns),
        "text_chars": length(concat_ws("", *string_columns)),
    }


def _sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))
