"""Nightly pipeline: raw zone extract, enrichment, quarantine, star schema and revenue.

Steps write to the store's draft, so readers see the last successful load until this one passes
validation. A rerun for the same date resumes from the first incomplete step.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tallyhouse.errors import JobError
from tallyhouse.functions.measures import money_sum, coalesce_zero
from tallyhouse.ingest.extract import find_empty_tables, land_shop
from tallyhouse.plans.steps import Journal, Tables
from tallyhouse.quality.checks import Between, InSet, NotNull
from tallyhouse.quality.suites import split_by_checks
from tallyhouse.session import create_small_df
from tallyhouse.sources.raw_zone import RawDay
from tallyhouse.sources.store import Snapshot, TableStore, Transaction
from tallyhouse.sources.tables import Shop, Source
from tallyhouse.warehouse.orders import ACTIVE_STATUSES, enrich_orders
from tallyhouse.warehouse.revenue import category_revenue
from tallyhouse.warehouse.star import (
    FACT_ORDERS,
    read_star_as_shop,
    find_unresolved_keys,
    write_order_star,
)

LINEAGE_TABLE = "_lineage"
ALERTS_TABLE = "_nightly_alerts"
QUARANTINE_TABLE = "orders_quarantine"

# Checks an enriched order must pass to be loaded into the fact table.
FACT_RULES = [
    NotNull("order_id"),
    NotNull("customer_name"),
    NotNull("category"),
    Between("quantity", minimum=0, rule="non_negative"),
    Between("total_amount", minimum=0, rule="non_negative"),
    InSet("status", ACTIVE_STATUSES),
]

_LAST_LOADED_DATE_KEY = "loaded_night"


class RefusedNight(JobError):
    """Raised when a nightly extract must not be published. `outcome` is the failure category."""

    def __init__(self, outcome: str, cause: str):
        self.outcome = outcome
        super().__init__(cause)


@dataclass(frozen=True)
class NightlyRun:
    """A nightly pipeline run for the partition date of `raw`.

    An extract that is empty or produces no facts is rejected. With `may_start_empty`, this applies
    only if the warehouse already contains facts that would be overwritten.
    """

    source: Source
    raw: RawDay
    warehouse: TableStore
    may_start_empty: bool = False

    def run(self) -> DataFrame:
        """Run the remaining steps and return the run's lineage, one row per table.

        A rejected extract leaves only an alert, so the next run starts from the first step.
        """
        try:
            self._step(self.land, reads="source.raw_orders")
            self._step(self.enrich, reads="raw_orders")
            self._step(self.quarantine, reads="orders_enriched")
            self._step(self.load_star, reads="orders_enriched")
            self._step(self.sum_revenue, reads=FACT_ORDERS)
        except RefusedNight as error:
            self._give_up(error)
            raise
        with self.warehouse.transaction() as txn:
            txn.publish_draft()
            txn.progress[_LAST_LOADED_DATE_KEY] = self.raw.day.isoformat()
            return self._journal.write_lineage(txn)

    def reset(self) -> None:
        """Clear the draft and step checkpoints so the next run starts with a new extract."""
        with self.warehouse.transaction() as txn:
            txn.draft = {}
            self._journal.forget(txn)

    def land(self, txn: Transaction) -> Tables:
        """Extract the source tables to the raw zone and check that none is empty."""
        land_shop(self.source, self.raw)
        if empty_tables := find_empty_tables(Shop.read(self.raw)):
            self._refuse_emptiness(
                "empty_extract", f"no data rows in {', '.join(empty_tables)}"
            )
        return {"raw_orders": self.raw.read("raw_orders")}

    def enrich(self, txn: Transaction) -> Tables:
        """Join the raw orders with their customers and products."""
        return txn.replace_tables(
            {"orders_enriched": enrich_orders(Shop.read(self.raw))}
        )

    def quarantine(self, txn: Transaction) -> Tables:
        """Write invalid orders and their failure reasons to the quarantine table."""
        _, invalid_df = split_by_checks(txn.read("orders_enriched"), FACT_RULES)
        return txn.replace_tables({QUARANTINE_TABLE: invalid_df})

    def load_star(self, txn: Transaction) -> Tables:
        """Write valid orders to the star schema, then check row counts and foreign keys."""
        valid_df, _ = split_by_checks(txn.read("orders_enriched"), FACT_RULES)
        star_tables = write_order_star(txn, valid_df)
        fact_count = star_tables[FACT_ORDERS].count()
        row_counts = self._journal.sizes(txn)
        if fact_count + row_counts[QUARANTINE_TABLE] != row_counts["orders_enriched"]:
            raise RefusedNight(
                "inconsistent", "facts and quarantine don't add up to the orders"
            )
        if unresolved_keys := find_unresolved_keys(txn):
            raise RefusedNight(
                "inconsistent",
                f"some facts have an unknown {' or '.join(unresolved_keys)}",
            )
        if not fact_count:
            self._refuse_emptiness("no_facts", "no order is fit to become a fact")
        return star_tables

    def sum_revenue(self, txn: Transaction) -> Tables:
        """Aggregate revenue by category from the fact table."""
        revenue_df = category_revenue(read_star_as_shop(txn), self.raw.day)
        return txn.replace_tables({"revenue_by_category": revenue_df})

    @property
    def _journal(self) -> Journal:
        return Journal(LINEAGE_TABLE, "run_date", self.raw.day)

    def _step(self, step: Callable[[Transaction], Tables], reads: str) -> None:
        finished_steps = self._journal.finished_steps(
            self.warehouse.latest().with_draft()
        )
        if step.__name__ in finished_steps:
            return
        with self.warehouse.transaction() as txn:
            if not finished_steps:
                txn.draft = {}
            with txn.drafting() as draft:
                self._journal.run_step(
                    draft, step, reads, lambda: self.source.read("raw_orders")
                )

    def _refuse_emptiness(self, outcome: str, cause: str) -> None:
        snapshot = self.warehouse.latest()
        has_facts = FACT_ORDERS in snapshot and not snapshot.read(FACT_ORDERS).isEmpty()
        if has_facts or not self.may_start_empty:
            raise RefusedNight(outcome, cause)

    def _give_up(self, error: RefusedNight) -> None:
        alert_rows = [(error.outcome, str(error), self.raw.day)]
        with self.warehouse.transaction() as txn:
            txn.draft = {}
            alert_df = create_small_df(
                txn.spark, alert_rows, "outcome string, cause string, run_date date"
            )
            txn.replace_partitions(ALERTS_TABLE, alert_df, "run_date", [self.raw.day])


def summarize_last_load(snapshot: Snapshot) -> DataFrame:
    """Return the last successful load's date, fact and quarantine row counts, and revenue."""
    schema = "as_of_date date, fact_rows bigint, quarantine_rows bigint, revenue decimal(18,2)"
    if _LAST_LOADED_DATE_KEY not in snapshot.progress:
        return create_small_df(snapshot.spark, [(None, 0, 0, 0)], schema)
    return snapshot.read(FACT_ORDERS).agg(
        lit(date.fromisoformat(snapshot.progress[_LAST_LOADED_DATE_KEY])).alias(
            "as_of_date"
        ),
        count("*").alias("fact_rows"),
        lit(snapshot.read(QUARANTINE_TABLE).count())
        .cast("bigint")
        .alias("quarantine_rows"),
        coalesce_zero(money_sum("total_amount")).alias("revenue"),
    )
