"""Ingestion commands. A source is a Parquet folder or a JDBC URL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tallyhouse.errors import MissingInputError, QualityError
from tallyhouse.ingest import incremental, merges, order_files
from tallyhouse.ingest.backfill import backfill_missing_days, restate_days
from tallyhouse.ingest.extract import extract_shop
from tallyhouse.sources.locations import open_source
from tallyhouse.sources.raw_zone import RawDay, list_data_files, get_latest_load_date
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore


def _read_by_load_date(
    spark: SparkSession, source: str, table: str, load_date: date
) -> DataFrame:
    return open_source(spark, source).read(table).filter(col("load_date") == load_date)


def extract(
    spark: SparkSession, source: str, raw_zone: str, run_date: date
) -> DataFrame:
    """Extract the shop tables to CSV for a run date, failing if they don't match the source."""
    partition = RawDay(spark, raw_zone, run_date)
    report = materialize(
        extract_shop(open_source(spark, source), partition), "extract-report"
    )
    if mismatches := report.filter(col("differing_rows") > 0).collect():
        raise QualityError([f"{row.table_name}.round_trip" for row in mismatches])
    return report


def list_files(spark: SparkSession, raw_zone: str) -> DataFrame:
    """List the raw zone's files with their size and modification time."""
    return list_data_files(spark, raw_zone).orderBy("object_key")


def preview(spark: SparkSession, raw_zone: str, table: str, rows: int = 3) -> DataFrame:
    """Show a few rows of a table's latest extract."""
    return (
        RawDay(spark, raw_zone, get_latest_load_date(spark, raw_zone, table))
        .read(table)
        .limit(rows)
    )


def check_files(
    spark: SparkSession, source: str, reports: str, run_date: date
) -> DataFrame:
    """Validate a date's order files and save the report, failing if none exist or any is invalid."""
    results = order_files.validate_order_files(
        _read_by_load_date(spark, source, "order_csv_lines", run_date)
    )
    with TableStore(spark, reports).transaction() as txn:
        report = txn.replace_partitions(
            order_files.FILE_REPORT, results, "load_date", [run_date]
        )
    file_count, invalid_count = report.agg(
        count("*"), count_if(~col("file_ok"))
    ).first()
    if not file_count:
        raise MissingInputError(f"no order file landed on {run_date}")
    if invalid_count:
        raise QualityError(
            [f"{invalid_count} of {file_count} order files of {run_date}"]
        )
    return report


def load_files(
    spark: SparkSession, source: str, warehouse: str, run_date: date
) -> None:
    """Parse and load a date's order files, overwriting any previous load for that date."""
    lines = _read_by_load_date(spark, source, "order_csv_lines", run_date)
    order_files.ingest_order_files(TableStore(spark, warehouse), lines)


def extract_new(spark: SparkSession, source: str, raw_zone: str) -> None:
    """Extract only the orders placed after the stored watermark."""
    orders = open_source(spark, source).read("raw_orders")
    incremental.extract_new_orders(TableStore(spark, raw_zone), orders)


def append_new(spark: SparkSession, source: str, warehouse: str) -> None:
    """Append the orders whose ID is above the highest one already loaded."""
    orders = open_source(spark, source).read("raw_orders")
    incremental.append_new_orders(TableStore(spark, warehouse), orders)


def backfill(
    spark: SparkSession, source: str, warehouse: str, first: date, end: date
) -> None:
    """Overwrite the daily order partitions in `[first, end)`, resuming an interrupted run."""
    orders = open_source(spark, source).read("raw_orders")
    restate_days(TableStore(spark, warehouse), orders, first, end)


def load_missing(
    spark: SparkSession, source: str, warehouse: str, first: date, end: date
) -> str:
    """Load missing daily order partitions in `[first, end)`, leaving existing ones unchanged."""
    orders = open_source(spark, source).read("raw_orders")
    return f"loaded {len(backfill_missing_days(TableStore(spark, warehouse), orders, first, end))} days"


def upsert(spark: SparkSession, source: str, warehouse: str, since: date) -> None:
    """Upsert the orders landed since a date, keeping the latest version of each order."""
    batch_df = (
        open_source(spark, source).read("raw_orders").filter(col("load_date") >= since)
    )
    merges.upsert_orders(TableStore(spark, warehouse), batch_df)


def refresh_daily(
    spark: SparkSession, source: str, warehouse: str, since: date
) -> None:
    """Refresh the daily summary for the days affected by orders landed since a date."""
    all_orders = open_source(spark, source).read("raw_orders")
    batch_df = all_orders.filter(col("load_date") >= since)
    merges.refresh_daily_orders(TableStore(spark, warehouse), all_orders, batch_df)
