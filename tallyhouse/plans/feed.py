"""Incremental order feed pipeline: quality gate, staging, customers, facts and daily summary."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, monotonically_increasing_id

from tallyhouse.functions.clock import date_key, utc_day
from tallyhouse.functions.measures import money_mean, money_sum
from tallyhouse.operators.joins import join_null_safe, join_salted
from tallyhouse.plans.steps import Journal, Tables
from tallyhouse.quality.batches import HELD_ORDERS_TABLE, apply_quality_gate
from tallyhouse.sources.changes import get_partition_values
from tallyhouse.sources.store import TableStore, Transaction
from tallyhouse.warehouse.dimensions import Dimension
from tallyhouse.warehouse.staging import prepare_for_staging

STAGING_TABLE = "stg_feed_orders"
FACT_TABLE = "fact_feed_orders"
DAILY_SUMMARY_TABLE = "agg_daily_feed_orders"
LINEAGE_TABLE = "_feed_lineage"
FEED_CUSTOMER = Dimension("dim_feed_customer", "customer_key", ["customer_id"])

_BATCH_RESULTS_TABLE = "feed_batch_results"
_FINISHED_RUNS_KEY = "finished_feed_runs"
_LAST_ORDER_KEY = "last_feed_order_key"


@dataclass(frozen=True)
class FeedRun:
    """A pipeline run over all feed batches available at `now`."""

    batches: DataFrame
    warehouse: TableStore
    now: datetime

    def run(self) -> DataFrame:
        """Load valid batches that have not been loaded yet and return the run's lineage.

        An interrupted run is completed first, using its staged data.
        """
        if self._journal().finished_steps(self.warehouse.latest()):
            self._finish(self._journal())
        return self._finish(self._journal())

    def stage(self, txn: Transaction) -> Tables:
        """Overwrite the staging table with new valid batches and quarantine the invalid ones."""

        def write_staging(valid_df: DataFrame) -> None:
            txn.replace(STAGING_TABLE, prepare_for_staging(valid_df, self.now))

        apply_quality_gate(txn, self.batches, write_staging, _BATCH_RESULTS_TABLE)
        return {name: txn.read(name) for name in (STAGING_TABLE, HELD_ORDERS_TABLE)}

    def merge_customers(self, txn: Transaction) -> Tables:
        """Add new customers to the dimension and assign their surrogate keys."""
        return {
            FEED_CUSTOMER.table: FEED_CUSTOMER.add_new_members(txn, _read_staging(txn))
        }

    def load_facts(self, txn: Transaction) -> Tables:
        """Append one fact per staged row, with a surrogate key greater than all existing keys."""
        last_key = txn.progress.get(_LAST_ORDER_KEY, 0)
        order_key = (monotonically_increasing_id() + last_key + 1).alias("order_key")
        joined_df = join_salted(
            _read_staging(txn), txn.read(FEED_CUSTOMER.table), "customer_id"
        )
        facts_df = joined_df.select(
            order_key, "order_id", FEED_CUSTOMER.key, "amount", _processed_date_key()
        )
        appended_df = txn.append(FACT_TABLE, facts_df, "date_key")
        txn.progress[_LAST_ORDER_KEY] = (
            appended_df.agg(F.max("order_key")).first()[0] or last_key
        )
        return {FACT_TABLE: appended_df}

    def summarize(self, txn: Transaction) -> Tables:
        """Recompute affected days from all their facts, since distinct counts are not additive."""
        affected_days = _read_staging(txn).select(_processed_date_key()).distinct()
        summary_df = (
            txn.read(FACT_TABLE, get_partition_values(affected_days, "date_key"))
            .groupBy("date_key")
            .agg(
                count("*").alias("order_count"),
                count_distinct(FEED_CUSTOMER.key).alias("customer_count"),
                money_sum("amount").alias("total_revenue"),
            )
            .withColumn("avg_order_value", money_mean("total_revenue", "order_count"))
        )
        if DAILY_SUMMARY_TABLE in txn:
            unchanged_df = join_null_safe(
                txn.read(DAILY_SUMMARY_TABLE), affected_days, ["date_key"], "left_anti"
            )
            summary_df = unchanged_df.unionByName(summary_df)
        return txn.replace_tables({DAILY_SUMMARY_TABLE: summary_df.hint("rebalance")})

    def _journal(self) -> Journal:
        return Journal(
            LINEAGE_TABLE,
            "run",
            self.warehouse.latest().progress.get(_FINISHED_RUNS_KEY, 0) + 1,
        )

    def _finish(self, tracker: Journal) -> DataFrame:
        finished_steps = tracker.finished_steps(self.warehouse.latest())
        for step, source_table in (
            (self.stage, "source.order_batches"),
            (self.merge_customers, STAGING_TABLE),
            (self.load_facts, STAGING_TABLE),
            (self.summarize, FACT_TABLE),
        ):
            if step.__name__ not in finished_steps:
                with self.warehouse.transaction() as txn:
                    tracker.run_step(txn, step, source_table, lambda: self.batches)
        with self.warehouse.transaction() as txn:
            txn.progress[_FINISHED_RUNS_KEY] = tracker.run
            return tracker.write_lineage(txn)


def _read_staging(txn: Transaction) -> DataFrame:
    staged_df = txn.read(STAGING_TABLE)
    return staged_df.toDF(*(column.lower() for column in staged_df.columns))


def _processed_date_key() -> Column:
    return date_key(utc_day("processed_timestamp")).alias("date_key")
