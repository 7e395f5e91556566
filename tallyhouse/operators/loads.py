"""Split a table's history into loads, so that an incremental job can backfill in batches."""

from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def split_incremental_loads(
    df: DataFrame, cutoffs: Sequence[date | datetime], arrival: str = "load_date"
) -> list[DataFrame]:
    """Split rows by `arrival`: before the first cutoff, between each pair, and from the last on."""
    loads = []
    for start, end in pairwise([None, *cutoffs, None]):
        load_df = df.filter(col(arrival) >= start) if start else df
        loads.append(load_df.filter(col(arrival) < end) if end else load_df)
    return loads


def build_cumulative_snapshots(
    df: DataFrame, cutoffs: Sequence[date | datetime], arrival: str = "load_date"
) -> list[DataFrame]:
    """Return a snapshot of the table before each cutoff, followed by the full table."""
    return [*(df.filter(col(arrival) < cutoff) for cutoff in cutoffs), df]
