"""Exceptions that jobs raise to stop downstream processing."""

from collections.abc import Sequence


class JobError(Exception):
    """Base class for expected job failures. The CLI logs the message and exits with code 1."""


class UsageError(JobError, ValueError):
    """A job received an unknown or out-of-range argument."""


class MissingInputError(JobError):
    """A required input is missing, incomplete or empty."""


class ConcurrentWriteError(JobError):
    """Another job committed to the same store first. No changes were applied; retry the job."""


class QualityError(JobError):
    """One or more data quality checks failed."""

    def __init__(self, failed_checks: Sequence[str]):
        self.failed = list(failed_checks)
        super().__init__(f"failed checks: {', '.join(self.failed)}")
