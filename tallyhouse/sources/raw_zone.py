"""The raw zone: full extracts stored as CSV under `<root>/<table>/<yyyy-MM-dd>/`."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, regexp_extract, substring

from tallyhouse.errors import MissingInputError
from tallyhouse.functions.parsing import ISO_TIME_FORMAT
from tallyhouse.schemas import SOURCE_TABLES
from tallyhouse.sources import files

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "timeZone": "UTC",
}

# Multiline CSV files can't be split across tasks, so keep them small.
_ROWS_PER_FILE = 500_000

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_PATH_DATE_PATTERN = rf"(?:^|[/=])({_DATE_PATTERN})/"
_PATH_FILE_ID_PATTERN = r"(?:file_id=|/part-)(-?\d+)"


@dataclass(frozen=True)
class RawDay:
    """A date partition of the raw zone, usable like any other table source."""

    spark: SparkSession
    root: str
    day: date

    def folder(self, name: str) -> str:
        """Return the path of a table's folder for this date."""
        return f"{self.root.rstrip('/')}/{name}/{self.day.isoformat()}"

    def land(self, name: str, df: DataFrame) -> None:
        """Write a table to this date's partition, overwriting any previous attempt.

        Nulls are written as empty fields and empty strings as `""`. Whitespace and microsecond
        precision are preserved.
        """
        df.write.mode("overwrite").options(
            **_CSV_OPTIONS,
            emptyValue='""',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            timestampFormat=ISO_TIME_FORMAT,
            maxRecordsPerFile=_ROWS_PER_FILE,
        ).csv(self.folder(name))

    def read(self, name: str) -> DataFrame:
        """Read a landed table with its declared schema. Malformed values become null.

        Raises `MissingInputError` if this date's files are missing or still being written.
        Never falls back to an earlier date.
        """
        if not self._is_finished(self.folder(name)):
            raise MissingInputError(f"no finished files in {self.folder(name)}")
        # Spark replaces empty fields with `nullValue`, then converts all matching strings to null.
        # A sentinel that never occurs in the data therefore keeps null and "" distinct.
        return (
            self.spark.read.schema(SOURCE_TABLES[name])
            .options(
                **_CSV_OPTIONS, multiLine=True, mode="PERMISSIVE", nullValue=uuid4().hex
            )
            .csv(self.folder(name))
        )

    def _is_finished(self, folder: str) -> bool:
        """Check Spark's commit markers, or look for CSV files, as external writers leave no markers."""
        if files.exists(self.spark, f"{folder}/_temporary"):
            return False
        has_success_marker = files.exists(self.spark, f"{folder}/_SUCCESS")
        return has_success_marker or files.has_glob_match(self.spark, folder, "*.csv")


def get_latest_load_date(spark: SparkSession, root: str, name: str) -> date:
    """Return a table's latest load date in the raw zone."""
    load_dates = [
        day
        for day in files.list_names(spark, f"{root}/{name}")
        if re.fullmatch(_DATE_PATTERN, day)
    ]
    if not load_dates:
        raise MissingInputError(f"{name} was never landed in {root}")
    return date.fromisoformat(max(load_dates))


def list_data_files(
    spark: SparkSession, root: str, folders: Sequence[str] = ()
) -> DataFrame:
    """List data files in the raw zone, or in the given folders, and flag the latest load date.

    Reads only file metadata, and excludes marker and checksum files. The load date and file id
    are parsed from the path, and are null if it doesn't contain them.
    """
    listing = files.list_files(
        spark, (folders or [root]) if files.exists(spark, root) else []
    )
    root_path = urlparse(files.qualify_path(spark, root)).path.rstrip("/")
    object_key = substring("path", len(root_path) + 2, length("path"))
    files_df = listing.select(
        regexp_extract(object_key, _PATH_DATE_PATTERN, 1)
        .try_cast("date")
        .alias("load_date"),
        regexp_extract(object_key, _PATH_FILE_ID_PATTERN, 1)
        .try_cast("bigint")
        .alias("file_id"),
        object_key.alias("object_key"),
        "size_bytes",
        F.round(col("size_bytes").cast("decimal(19,0)") / 1024, 1)
        .cast("decimal(18,1)")
        .alias("size_kb"),
        "modified_at",
    )
    latest_date = files_df.agg(F.max("load_date")).scalar()
    return files_df.withColumn(
        "is_latest", coalesce(col("load_date") == latest_date, lit(False))
    )
