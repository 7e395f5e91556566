"""Deduplication by key and multiset comparison of DataFrames.

These operators use aggregations rather than window functions: map-side partial aggregation avoids
shuffling all rows of a hot key to a single task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct


def keep_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the last row by `order_by`. Nulls sort first."""
    return _deduplicate_by_key(df, keys, order_by, F.max)


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row by `order_by`. Nulls sort first."""
    return _deduplicate_by_key(df, keys, order_by, F.min)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    deduped_df = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_cols)).alias("_row")
    )
    return deduped_df.select(*keys, "_row.*").select(*df.columns)


def count_row_occurrences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in two DataFrames, as `left_copies` and `right_copies`.

    The inputs are equal as multisets if and only if the counts match for every row. This takes one
    shuffle, whereas `exceptAll` in both directions takes two.
    """
    combined_df = left.withColumn("_left", lit(True)).unionByName(
        right.withColumn("_left", lit(False))
    )
    return combined_df.groupBy(*left.columns).agg(
        count_if("_left").alias("left_copies"),
        count_if(~col("_left")).alias("right_copies"),
    )
