"""Descriptive table profiling: null counts, key cardinality, orphans and file statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import flag_key_exists
from tallyhouse.quality.checks import FREQUENCY_COLUMN, count_rows_where
from tallyhouse.sources import files

# A HyperLogLog sketch with 2^14 buckets has a standard error of 0.8%.
_SKETCH_BITS = 14


def count_nulls(df: DataFrame) -> DataFrame:
    """Return the null count and null rate of every column in a single scan."""

    def build_null_stats(column: str) -> Column:
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("total_rows"),
            (count("*") - count(column)).alias("null_count"),
        )

    stats = df.agg(array(*map(build_null_stats, df.columns)).alias("columns"))
    null_rate = try_divide("null_count", "total_rows")
    return stats.select(inline("columns")).withColumn("null_rate", null_rate)


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate distinct counts for `columns` in a single scan that shuffles only HLL sketches."""

    def build_distinct_stats(column: str) -> Column:
        # Hash first to support every data type and to count empty strings, which sketches skip.
        sketch = hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _SKETCH_BITS)
        return struct(
            lit(column).alias("column_name"),
            count(column).alias("non_null_rows"),
            least(hll_sketch_estimate(sketch), count(column)).alias("approx_distinct"),
        )

    stats = df.agg(array(*map(build_distinct_stats, columns)).alias("columns"))
    unique_ratio = try_divide("approx_distinct", "non_null_rows")
    return stats.select(inline("columns")).withColumn("unique_ratio", unique_ratio)


def count_orphans(child_df: DataFrame, key: str, parent_df: DataFrame) -> DataFrame:
    """Count the child rows with no match in `parent_df`, which must be unique by `key`.

    `strict_passed` treats null keys as orphans; `relationship_passed` allows them.
    """
    key_counts = flag_key_exists(
        child_df.groupBy(key).agg(count("*").alias(FREQUENCY_COLUMN)),
        key,
        parent_df,
        "is_known",
    )
    is_unmatched = isnotnull(key) & ~col("is_known")
    orphan_count = count_rows_where(~col("is_known"))
    unmatched_count = count_rows_where(is_unmatched)
    return key_counts.agg(
        count_rows_where(lit(True)).alias("row_count"),
        count_rows_where(isnull(key)).alias("null_keys"),
        unmatched_count.alias("unmatched_rows"),
        count_if(is_unmatched).alias("unmatched_keys"),
        orphan_count.alias("orphans"),
        (orphan_count == 0).alias("strict_passed"),
        (unmatched_count == 0).alias("relationship_passed"),
    )


def find_duplicate_keys(raw_df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with its row count and number of distinct versions."""
    versions = (
        raw_df.filter(isnotnull(key))
        .groupBy(*(column for column in raw_df.columns if column != "load_date"))
        .agg(
            count("*").alias("copies"),
            F.min("load_date").alias("first_load"),
            F.max("load_date").alias("last_load"),
        )
    )
    key_stats = versions.groupBy(key).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )
    return key_stats.filter(col("copies") > 1)


def storage_statistics(df: DataFrame, path: str) -> DataFrame:
    """Count the columns, rows, files and bytes of a Parquet table without reading column data."""
    return files.list_files(df.sparkSession, [path]).agg(
        lit(len(df.columns)).alias("column_count"),
        lit(df.count()).cast("bigint").alias("row_count"),
        count("*").alias("file_count"),
        coalesce(F.sum("size_bytes"), lit(0)).alias("size_bytes"),
        F.max("modified_at").alias("last_written_at"),
    )
