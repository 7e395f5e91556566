"""File-level validation and line-level parsing of order CSV files from upstream systems."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    trim,
)

from tallyhouse.functions.parsing import csv_cells, parse_as
from tallyhouse.schemas import ORDER_FILE_SCHEMA
from tallyhouse.session import parallel_map
from tallyhouse.sources.changes import get_partition_values
from tallyhouse.sources.store import TableStore

log = logging.getLogger(__name__)

FILE_ORDERS = "file_orders"
REJECTED_LINES = "rejected_order_lines"
FILE_REPORT = "order_file_report"

HEADER = ",".join(ORDER_FILE_SCHEMA.names)

_LINE_KEY = ["file_id", "line_no", "load_date"]


def validate_order_files(lines: DataFrame) -> DataFrame:
    """Check each file for a valid header and data rows, and roll up the result per load date."""
    is_header = (col("line_no") == 1) & (col("line") == HEADER)
    is_data = (col("line_no") > 1) & (trim("line") != "")
    file_status = (
        lines.groupBy("load_date", "file_id")
        .agg(
            bool_or(is_header).alias("header_ok"), count_if(is_data).alias("data_rows")
        )
        .withColumn("file_ok", col("header_ok") & (col("data_rows") > 0))
    )
    # One row per load date, so it is small enough to broadcast.
    daily_status = file_status.groupBy("load_date").agg(
        bool_and("file_ok").alias("day_ok")
    )
    return file_status.join(broadcast(daily_status), "load_date")


def parse_order_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the non-header lines and return the typed orders and the rejected lines.

    Lines with malformed quoting or the wrong field count are rejected. In the remaining lines,
    unparseable values become null and count toward `bad_cells`; empty values just become null.
    """
    records = lines.filter(col("line_no") > 1).withColumn(
        "cells", csv_cells(col("line"))
    )
    is_well_formed = array_size("cells").eqNullSafe(len(ORDER_FILE_SCHEMA))

    raw_columns = {
        f"{name}_text": nullif(trim(get("cells", index)), lit(""))
        for index, name in enumerate(ORDER_FILE_SCHEMA.names)
    }
    typed_columns = {
        field.name: parse_as(col(f"{field.name}_text"), field.dataType)
        for field in ORDER_FILE_SCHEMA
    }
    bad_cells = sum(
        (isnotnull(f"{name}_text") & isnull(name)).cast("int") for name in typed_columns
    )
    parsed_df = (
        records.filter(is_well_formed)
        .withColumns(raw_columns)
        .withColumns(typed_columns)
    )
    return (
        parsed_df.select(*_LINE_KEY, *typed_columns, bad_cells.alias("bad_cells")),
        records.filter(~is_well_formed).select(*_LINE_KEY, "line"),
    )


def ingest_order_files(store: TableStore, lines: DataFrame) -> dict[str, int]:
    """Overwrite the parsed and rejected partitions for the dates in `lines` and return counts."""
    load_dates = get_partition_values(lines, "load_date")
    tables = dict(
        zip((FILE_ORDERS, REJECTED_LINES), parse_order_lines(lines), strict=True)
    )
    with store.transaction() as txn:
        parsed_df, rejected_df = parallel_map(
            store.spark,
            lambda name: txn.replace_partitions(
                name, tables[name], "load_date", load_dates
            ),
            tables,
        )
    counts = parsed_df.unionByName(rejected_df, allowMissingColumns=True).agg(
        count("bad_cells").alias("typed_lines"),
        count_if(isnull("bad_cells")).alias("rejected_lines"),
        coalesce(F.sum("bad_cells"), lit(0)).alias("nulled_cells"),
    )
    summary = counts.first().asDict()
    log.info("ingested order files: %s", summary)
    return summary
