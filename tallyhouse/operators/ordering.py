"""Running totals, row numbers and ranks over groups of any size, up to a whole table.

A window function processes each window partition in a single task. These operators split large
groups into range buckets by sort key, apply the window within each bucket, and add the totals of
the preceding buckets. Bucket boundaries are sampled, which affects only partitioning, never
results. They are collected up front, so a retried task sees the same buckets.

The input is read more than once, so it should be a scan or a materialized DataFrame.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    from_json,
    get,
    isnull,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallyhouse.functions.parsing import EXACT_JSON
from tallyhouse.operators.joins import join_null_safe

_MAX_ROWS_PER_BUCKET = 2_000_000
_MAX_BUCKETS = 50_000
_SAMPLES_PER_BUCKET = 20


def sort_rows(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort for output. Unlike a plain `orderBy`, a hash tiebreaker spreads ties across tasks."""
    return df.orderBy(*order_by, xxhash64(*df.columns, spark_partition_id()))


def nulls_last(*columns: str) -> list[Column]:
    """Return nulls-last sort keys for the operators in this module."""
    return [key for column in columns for key in (isnull(column), col(column))]


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. Rows must be unique by `order_by`."""
    return with_running_totals(df, [], order_by, {output_col: lit(1)})


def with_rank(df: DataFrame, measure_col: str, output_col: str) -> DataFrame:
    """Rank rows by `measure_col`, descending with nulls last. Ties share a rank and leave a gap."""
    counts_df = with_running_totals(
        df,
        [],
        [col(measure_col)],
        {"_at_most": lit(1)},
        group_totals={"_all": "_at_most"},
    )
    return counts_df.select(
        *df.columns, (col("_all") - col("_at_most") + 1).alias(output_col)
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    totals: Mapping[str, Column],
    group_totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums within each group, sorted by `order_by` ascending with nulls first.

    `totals` maps each output column to a non-null expression, summed up to the current row and its
    ties. `group_totals` maps each extra column to the `totals` column whose group total it holds.
    """
    sort_keys = {f"_order_{i}": key for i, key in enumerate(order_by)}
    bucketed_df = _with_range_buckets(
        df.withColumns({**sort_keys, **totals}), group_cols, list(sort_keys)
    )

    # At most three rows per boundary regardless of input size, so safe to sort and broadcast.
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy("_slice")
    bucket_totals = (
        bucketed_df.filter("_is_large")
        .groupBy(*group_cols, "_slice")
        .agg(*(F.sum(name).alias(f"_own_{name}") for name in totals))
        .withColumns(
            {
                f"_through_{n}": F.sum(f"_own_{n}").over(cumulative_window)
                for n in totals
            }
        )
        .withColumns(
            {f"_whole_{n}": F.sum(f"_own_{n}").over(group_window) for n in totals}
        )
    )

    # Rows equal to a boundary all get their bucket's cumulative total, so they can be salted.
    is_on_boundary = col("_slice") % 2 == 1
    salted_df = bucketed_df.withColumn(
        "_salt", when(is_on_boundary, spark_partition_id()).otherwise(0)
    )
    bucket_window = Window.partitionBy(*group_cols, "_slice", "_salt")
    local_totals = salted_df.withColumns(
        {
            **{
                name: F.sum(name).over(bucket_window.orderBy(*sort_keys))
                for name in totals
            },
            **{
                name: F.sum(total).over(bucket_window)
                for name, total in (group_totals or {}).items()
            },
        }
    )

    def build_running_total(name: str) -> Column:
        cumulative_total = col(f"_through_{name}")
        offset = coalesce(cumulative_total - col(f"_own_{name}"), lit(0))
        return (
            when(is_on_boundary, cumulative_total)
            .otherwise(offset + col(name))
            .alias(name)
        )

    return join_null_safe(
        local_totals, broadcast(bucket_totals), [*group_cols, "_slice"], "left"
    ).select(
        *df.columns,
        *(build_running_total(name) for name in totals),
        *(
            coalesce(f"_whole_{t}", name).alias(name)
            for name, t in (group_totals or {}).items()
        ),
    )


def _with_range_buckets(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `_is_large` and the bucket index `_slice`: odd on a boundary, even between boundaries."""
    row_count = df.count()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(
        max(4 * num_partitions, math.ceil(row_count / _MAX_ROWS_PER_BUCKET)),
        _MAX_BUCKETS,
    )
    fraction = min(1.0, num_buckets * _SAMPLES_PER_BUCKET / max(row_count, 1))

    key = struct(*group_cols, *order_by)
    # A small group whose hash collides with a large group's is treated as large, which is harmless.
    group_hash = xxhash64(lit(0), *group_cols)
    row_number = F.row_number().over(Window.partitionBy("_group").orderBy("_key"))
    sample_df = df.select(group_hash.alias("_group"), key.alias("_key")).sample(
        fraction, seed=0
    )
    distinct_boundaries = sort_array(array_distinct(collect_list("_key")))
    boundaries_json, num_boundaries, large_groups = (
        sample_df.withColumn("_place", row_number)
        .filter(col("_place") % _SAMPLES_PER_BUCKET == 0)
        .agg(
            to_json(distinct_boundaries, EXACT_JSON),
            size(distinct_boundaries),
            collect_set("_group"),
        )
        .first()
    )

    boundaries = from_json(
        lit(boundaries_json), ArrayType(sample_df.schema["_key"].dataType), EXACT_JSON
    )
    is_large = group_hash.isin(large_groups)
    bucket_index = when(
        is_large, _find_bucket_index(boundaries, num_boundaries, key)
    ).otherwise(0)
    return df.withColumns({"_is_large": is_large, "_slice": bucket_index})


def _find_bucket_index(boundaries: Column, num_boundaries: int, key: Column) -> Column:
    """Find the key's bucket index by binary search over the sorted boundaries.

    The index is twice the number of boundaries below the key, plus 1 if the next one equals it.
    """
    strides = [2**bit for bit in reversed(range(max(num_boundaries.bit_length(), 1)))]
    return aggregate(
        lit(strides),
        lit(0),
        lambda pos, step: pos
        + when(get(boundaries, pos + step - 1) < key, step).otherwise(0),
        lambda pos: 2 * pos + when(get(boundaries, pos) == key, 1).otherwise(0),
    )
