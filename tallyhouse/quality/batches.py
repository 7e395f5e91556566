"""Per-batch validation of the order feed, and the quality gate applied before loading."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    format_string,
    isnull,
    size,
    when,
)

from tallyhouse.operators.joins import join_salted
from tallyhouse.quality.declared import BATCH_EXPECTATIONS
from tallyhouse.quality.suites import run_suite, suite_statistics
from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import TableStore, Transaction

BATCH_RESULTS_TABLE = "batch_results"
LOADED_ORDERS_TABLE = "feed_orders"
HELD_ORDERS_TABLE = "feed_orders_held"
ALERTS_TABLE = "feed_alerts"


def validate_batches(batches: DataFrame) -> DataFrame:
    """Validate each batch against the feed expectations and return its statistics and failures."""
    report_df = run_suite(
        BATCH_EXPECTATIONS, {"order_batches": batches}, by=["batch_id"]
    )
    return suite_statistics(report_df, ["batch_id"])


def quick_check_batches(batches: DataFrame) -> DataFrame:
    """Run only the four core checks on each batch and return its error messages.

    Unlike the full suite, this allows null customer IDs and treats null order IDs as duplicates
    of each other.
    """
    order_stats_df = batches.groupBy("batch_id", "order_id").agg(
        count("*").alias("copies"),
        count_if(col("amount") <= 0).alias("low_amounts"),
        count_if(col("customer_id") < 1).alias("low_customers"),
    )

    def format_error(template: str, count_col: str) -> Column:
        return when(F.sum(count_col) > 0, format_string(template, F.sum(count_col)))

    messages = array(
        when(bool_or(isnull("order_id")), "order_id has nulls"),
        format_error("amount <= 0 in %d rows", "low_amounts"),
        format_error("customer_id < 1 in %d rows", "low_customers"),
        when(F.max("copies") > 1, "duplicate order_ids found"),
    )
    return (
        order_stats_df.groupBy("batch_id")
        .agg(
            F.sum("copies").alias("row_count"), array_compact(messages).alias("errors")
        )
        .withColumn("passed", size("errors") == 0)
    )


def load_valid_batches(store: TableStore, batches: DataFrame) -> DataFrame:
    """Load the batches that pass validation, quarantine the rest, and return the alerts."""
    with store.transaction() as txn:
        apply_quality_gate(
            txn, batches, lambda valid_df: txn.append(LOADED_ORDERS_TABLE, valid_df)
        )
        return txn.read(ALERTS_TABLE)


def apply_quality_gate(
    txn: Transaction,
    batches: DataFrame,
    load: Callable[[DataFrame], object],
    results_table: str = BATCH_RESULTS_TABLE,
) -> None:
    """Pass the rows of valid batches to `load`, and quarantine each invalid batch with an alert.

    Batches already marked successful in `results_table` are skipped. A resubmitted quarantined
    batch is revalidated and, if it passes, removed from the quarantine and alerts tables.
    """
    pending_df = batches
    if results_table in txn:
        loaded_batch_ids = txn.read(results_table).filter("success").select("batch_id")
        pending_df = join_salted(batches, loaded_batch_ids, "batch_id", "left_anti")
    results_df = txn.append(results_table, validate_batches(pending_df))
    failed_df = results_df.filter(~col("success"))

    def join_failed_batches(how: str) -> DataFrame:
        return join_salted(
            pending_df, failed_df.select("batch_id"), "batch_id", how, like=batches
        )

    def replace_batch_rows(table_name: str, df: DataFrame) -> None:
        if table_name in txn:
            checked_batch_ids = results_df.select("batch_id")
            df = join_salted(
                txn.read(table_name), checked_batch_ids, "batch_id", "anti"
            ).unionByName(df)
        txn.replace(table_name, df)

    run_concurrently(
        txn.spark,
        lambda: load(join_failed_batches("left_anti")),
        lambda: replace_batch_rows(HELD_ORDERS_TABLE, join_failed_batches("left_semi")),
        lambda: replace_batch_rows(
            ALERTS_TABLE,
            failed_df.select("batch_id", "row_count", "failed_expectations"),
        ),
    )
