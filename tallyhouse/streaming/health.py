"""Streaming evaluation of the rollout gate over the request log."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.clock import utc_day
from tallyhouse.monitoring.requests import RolloutGate
from tallyhouse.sources.changes import upsert_totals
from tallyhouse.sources.store import TableStore, Transaction
from tallyhouse.streaming.runner import exactly_once_sink
from tallyhouse.streaming.totals import SEEN_REQUESTS

SERVICE_HEALTH = "service_health"


def service_health_sink(
    requests: DataFrame, store: TableStore, gate: RolloutGate
) -> DataStreamWriter:
    """Maintain request counts, error counts and gate results per service and sliding window.

    Each request is counted once, even if it arrives late or is redelivered. Late records update
    their event-time windows, because a gate that misses errors could promote a bad release.
    """
    detail_columns = ["service", "status"]
    key_columns = ["service", "evaluated_at", "day"]
    health_checks = {
        "success_ok": ~gate.has_low_success(),
        "error_ok": ~gate.has_many_errors(),
    }

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_requests = SEEN_REQUESTS.record(
            txn, SEEN_REQUESTS.unseen(txn, batch_df).distinct(), *detail_columns
        )
        counts = gate.count_requests(new_requests).withColumn(
            "day", utc_day("evaluated_at")
        )
        upsert_totals(
            txn, SERVICE_HEALTH, counts, key_columns, "day", derived=health_checks
        )

    return exactly_once_sink(
        requests.select("request_id", "requested_at", *detail_columns),
        store,
        write_batch,
    )
