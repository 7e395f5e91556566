"""Track a run's completed steps, both for lineage and as checkpoints for resuming."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, inline, lit

from tallyhouse.functions.clock import utc_now
from tallyhouse.operators.summary import table_totals
from tallyhouse.sources.store import Snapshot, Transaction

log = logging.getLogger(__name__)

Tables = dict[str, DataFrame]

_LINEAGE_RECORDS_SCHEMA = (
    "array<struct<process_name: string, source_table: string, target_table: string, "
    "records_in: bigint, records_out: bigint, revenue: decimal(18,2), executed_at: timestamp>>"
)


@dataclass(frozen=True)
class Journal:
    """Records the steps of one `run` in the lineage `table`, partitioned by `run_column`."""

    table: str
    run_column: str
    run: date | int

    def finished_steps(self, snapshot: Snapshot) -> set[str]:
        """Return the names of the steps this run has committed."""
        return {record["process_name"] for record in self._records(snapshot)}

    def sizes(self, snapshot: Snapshot) -> dict[str, int]:
        """Return the number of rows this run has written to each table."""
        return {
            record["target_table"]: record["records_out"]
            for record in self._records(snapshot)
        }

    def run_step(
        self,
        txn: Transaction,
        step: Callable[[Transaction], Tables],
        source_table: str,
        read_external_input: Callable[[], DataFrame],
    ) -> None:
        """Run and record a step whose input is an earlier step's output or the external input."""
        row_counts = self.sizes(txn)
        records = list(self._records(txn))
        rows_in = (
            row_counts[source_table]
            if source_table in row_counts
            else read_external_input().count()
        )
        for table, rows_out, revenue in table_totals(step(txn)).collect():
            log.info(
                "step %s: %d rows in, %d rows to %s",
                step.__name__,
                rows_in,
                rows_out,
                table,
            )
            record = dict(
                process_name=step.__name__,
                source_table=source_table,
                target_table=table,
                records_in=rows_in,
                records_out=rows_out,
                revenue=None if revenue is None else str(revenue),
                executed_at=utc_now().isoformat(),
            )
            records.append(record)
        txn.progress[self._key] = {str(self.run): records}

    def write_lineage(self, txn: Transaction) -> DataFrame:
        """Overwrite this run's lineage partition with the recorded steps and return them."""
        records = from_json(
            lit(json.dumps(self._records(txn))), _LINEAGE_RECORDS_SCHEMA
        )
        run_col = lit(self.run).alias(self.run_column)
        lineage_df = txn.spark.range(1).select(run_col, inline(records))
        return txn.replace_partitions(
            self.table, lineage_df, self.run_column, [self.run]
        )

    def forget(self, txn: Transaction) -> None:
        """Clear the checkpoints so that all steps run again."""
        txn.progress.pop(self._key, None)

    @property
    def _key(self) -> str:
        return f"{self.table}_steps"

    def _records(self, snapshot: Snapshot) -> list[dict[str, Any]]:
        return snapshot.progress.get(self._key, {}).get(str(self.run), [])
