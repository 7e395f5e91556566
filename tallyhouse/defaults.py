"""Default dates for queries, fixed so that results are reproducible.

Scheduled jobs don't use them: the CLI defaults the run date and "now" to the current date and time.
"""

from datetime import UTC, date, datetime

RUN_DATE = date(2025, 7, 1)
NOW = datetime(2025, 7, 1, tzinfo=UTC)

# Exclusive end dates for the backfill batches of incremental jobs.
MAY_FIRST = date(2025, 5, 1)
JUNE_FIRST = date(2025, 6, 1)
