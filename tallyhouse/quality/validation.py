"""Validation jobs that run a suite and save its results. The caller decides whether to raise."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.quality.suites import (
    Suite,
    run_suite,
    save_suite,
    write_markdown_report,
)
from tallyhouse.sources.store import TableStore


def validate_tables(
    report_store: TableStore,
    name: str,
    suite: Suite,
    tables: Mapping[str, DataFrame],
    today: date,
) -> DataFrame:
    """Run every check in a suite, and return the results.

    The results are saved as the table `name`, alongside a Markdown report (`<name>.md`) and the
    suite definition for reruns (`<name>.json`).
    """
    report = report_store.replace(name, run_suite(suite, tables, today))
    save_suite(report_store.spark, suite, f"{report_store.root}/{name}.json")
    write_markdown_report(report, f"{report_store.root}/{name}.md")
    return report


@dataclass(frozen=True)
class Audit:
    """A SQL query that selects failing rows. `{model}` in `sql` refers to the audited model."""

    name: str
    model: str
    sql: str

    def run(
        self, report_store: TableStore, models: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Save the failing rows to a table named after the audit, and return them."""
        return report_store.replace(
            self.name, report_store.spark.sql(self.sql, model=models[self.model])
        )


POSITIVE_AMOUNTS = Audit(
    name="positive_amounts",
    model="stg_orders_enriched",
    sql="SELECT order_id, total_amount FROM {model} WHERE total_amount <= 0",
)
