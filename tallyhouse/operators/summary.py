"""Row count and revenue summaries for a job's input and output tables."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tallyhouse.functions.measures import money_sum
from tallyhouse.operators.joins import union_with_label
from tallyhouse.schemas import MONEY

log = logging.getLogger(__name__)

_AMOUNT_COLUMNS = ("total_amount", "total_revenue", "amount")


def find_amount_column(df: DataFrame) -> str | None:
    """Return the column that holds a table's revenue, if it has one."""
    return next(
        (column for column in df.columns if column.lower() in _AMOUNT_COLUMNS), None
    )


def table_totals(tables: Mapping[str, DataFrame], if_none: int | None = 0) -> DataFrame:
    """Return each table's `row_count` and `revenue` (null if it has no amount column).

    `if_none` is the default revenue when the amount column exists but has no non-null values.
    """

    def compute_totals(df: DataFrame) -> DataFrame:
        amount_col = find_amount_column(df)
        revenue = (
            coalesce(money_sum(amount_col), lit(if_none)) if amount_col else lit(None)
        )
        return df.agg(
            F.count("*").alias("row_count"), revenue.cast(MONEY).alias("revenue")
        )

    return union_with_label(
        {name: compute_totals(df) for name, df in tables.items()}, "table_name"
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's `row_count`. For Parquet tables this reads only the file footers."""
    return table_totals(tables).drop("revenue")


def report_row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of several tables in one job, log the counts and return them."""
    counts = dict(row_counts(tables).collect())
    for name, count in counts.items():
        log.info("%s: %d rows", name, count)
    return counts
