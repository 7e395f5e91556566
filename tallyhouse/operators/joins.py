"""Joins and unions.

No join in this library forces a broadcast of unbounded data. Spark broadcasts a side it measures
to be small, and otherwise shuffles. Adaptive query execution (AQE) can split skewed partitions,
but it detects skew by compressed size, so it misses hot keys whose rows are narrow and similar.
A potentially skewed table is therefore either pre-aggregated by the join key or joined with
`join_salted`, which detects skew by row count.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

_SAMPLE_FRACTION = 1 / 16
_MIN_SAMPLE_COUNT = 8
_SALTS_PER_TASK = 8


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_salted(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    spot_by: str | None = None,
) -> DataFrame:
    """Join with salting to spread the left side's hot keys, including null, across tasks.

    `how` must be an inner or left join type. Salting is skipped if Spark will broadcast the right
    side. Hot keys are detected in `left`, or in `like`, a cheaper DataFrame with the same key
    distribution. `spot_by` limits detection to one key column that is cheaper to read than the full
    key. The salt depends only on a row's values and partition, so it is stable across task retries.
    """
    keys = [on] if isinstance(on, str) else list(on)
    skew_cols = [spot_by] if spot_by else keys
    left_hash = xxhash64(*skew_cols)
    hot_keys = (
        {}
        if _will_be_broadcast(right)
        else find_hot_keys(left if like is None else like, left_hash)
    )
    if not hot_keys:
        return left.join(right, keys, how)

    def get_salt_count(key_hash: Column) -> Column:
        salt_counts = map_from_arrays(lit(list(hot_keys)), lit(list(hot_keys.values())))
        return when(key_hash.isin(list(hot_keys)), salt_counts[key_hash])

    row_hash = xxhash64(spark_partition_id(), *_hashable_columns(left))
    row_salt = pmod(row_hash, get_salt_count(left_hash))
    salted_left = left.withColumn("_salt", coalesce(row_salt.cast("int"), lit(0)))
    # Cast to the left side's key types, since equal values of different types hash differently.
    dtypes = (dtype for _, dtype in left.select(*skew_cols).dtypes)
    right_hash = xxhash64(
        *(col(name).try_cast(dtype) for name, dtype in zip(skew_cols, dtypes))
    )
    all_salts = sequence(lit(0), coalesce(get_salt_count(right_hash) - 1, lit(0)))
    replicated_right = right.withColumn("_salt", explode(all_salts))
    return salted_left.join(replicated_right, [*keys, "_salt"], how).drop("_salt")


def join_many_to_many(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Inner join on a key that may be skewed on either side. The key types must match.

    Keys that are hot on the right are joined separately, with the sides swapped.
    """
    if _will_be_broadcast(left) or _will_be_broadcast(right):
        return left.join(right, on)
    is_hot_on_right = xxhash64(on).isin(list(find_hot_keys(right, xxhash64(on))))
    direct_df = join_salted(
        left.filter(~is_hot_on_right), right.filter(~is_hot_on_right), on
    )
    swapped_df = join_salted(
        right.filter(is_hot_on_right), left.filter(is_hot_on_right), on
    )
    return direct_df.unionByName(swapped_df)


def find_hot_keys(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Return salt counts by key hash for keys that fill at least half an average shuffle partition.

    There are at most two such keys, and about ten salts, per shuffle partition. They are estimated
    from a sample, which affects only partitioning, never results.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_df = df.select(key_hash.alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    key_counts = dict(
        sample_df.rollup("key")
        .count()
        .orderBy(desc("count"))
        .take(2 * num_partitions + 1)
    )
    rows_per_partition = key_counts.pop(None, 0) / num_partitions
    return {
        key_hash: math.ceil(_SALTS_PER_TASK * count / rows_per_partition)
        for key_hash, count in key_counts.items()
        if count >= max(rows_per_partition / 2, _MIN_SAMPLE_COUNT)
    }


def _will_be_broadcast(df: DataFrame) -> bool:
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns except those containing maps or variants, which Spark cannot hash."""
    indexed_dtypes = enumerate(dtype for _, dtype in df.dtypes)
    return [
        df[i]
        for i, dtype in indexed_dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]


def flag_key_exists(
    df: DataFrame, key: str, parent_df: DataFrame, flag_col: str
) -> DataFrame:
    """Flag whether each row's key exists in `parent_df`, which must be unique by `key`."""
    parent_keys = parent_df.select(key, lit(True).alias(flag_col))
    return df.join(parent_keys, key, "left").fillna({flag_col: False})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(dfs_by_name: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union DataFrames with the same columns, prepending a `label` column with each one's name."""
    return union_all(
        df.select(lit(name).alias(label), "*") for name, df in dfs_by_name.items()
    )
