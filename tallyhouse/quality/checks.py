"""Data quality check types. Each is a dataclass that compiles to one aggregate expression.

Nulls count as violations only for `NotNull`, and for `References` with `allow_null=False`.
"""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import TimestampType

from tallyhouse.functions.clock import utc_day
from tallyhouse.functions.parsing import is_full_match
from tallyhouse.operators.joins import flag_key_exists

TODAY_COLUMN = "_today"
FREQUENCY_COLUMN = "_copies"


def count_rows_where(condition: Column) -> Column:
    """Count the source rows matching `condition` by summing the frequencies of distinct values."""
    return coalesce(F.sum(when(condition, col(FREQUENCY_COLUMN))), lit(0))


def _is_out_of_range(
    value: Column, minimum: float | None, maximum: float | None
) -> Column:
    return coalesce((value < lit(minimum)) | (value > lit(maximum)), lit(False))


def _describe_range(minimum: float | None, maximum: float | None) -> str:
    bounds = {"at least": minimum, "at most": maximum}
    return " and ".join(
        f"{label} {bound}" for label, bound in bounds.items() if bound is not None
    )


@dataclass(frozen=True)
class Check:
    """Base class for a column-level check. `rule` is its name in reports.

    By default, a check counts the rows flagged by `offends` and passes if there are none.
    """

    column: str | None
    rule: str = field(default="", kw_only=True)
    unit: ClassVar[str] = "offending rows"

    @property
    def columns(self) -> list[str]:
        """The columns required to evaluate the check."""
        return [self.column] if self.column else []

    @property
    def scope(self) -> Hashable:
        """Key for grouping a table's checks into a single pass. None means unaggregated rows."""
        return None

    def expectation(self) -> str:
        """Return a human-readable description of the expectation."""
        raise NotImplementedError

    def offends(self, value: Column) -> Column:
        """Return a predicate that is true when `value` violates the rule."""
        raise NotImplementedError

    def prepare(
        self, df: DataFrame, by: Sequence[str], tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Return the DataFrame to aggregate: value counts if the check has a scope, else `df`."""
        if self.scope is None:
            return df
        return df.groupBy(*by, self.column).agg(count("*").alias(FREQUENCY_COLUMN))

    def evaluated(self) -> Column:
        """Count the rows in which all checked columns are non-null."""
        if self.scope is None:
            return call_function("count", lit(1), *map(col, self.columns))
        return count_rows_where(isnotnull(self.column))

    def measure(self, df: DataFrame) -> Column:
        """Return the aggregate metric that determines whether the check passes."""
        return count_if(self.offends(col(self.column)))

    def verdict(self, actual: Column, evaluated_count: Column) -> Column:
        """Return a predicate that is true when the measured value passes the check."""
        return actual == 0


@dataclass(frozen=True)
class RowCount(Check):
    """Check that the row count is within inclusive bounds."""

    column: None = None
    minimum: int | None = 1
    maximum: int | None = None
    rule: str = field(default="row_count", kw_only=True)
    unit = "rows"

    def expectation(self) -> str:
        return f"{_describe_range(self.minimum, self.maximum)} rows"

    def measure(self, df: DataFrame) -> Column:
        return count("*")

    def verdict(self, actual: Column, evaluated_count: Column) -> Column:
        return ~_is_out_of_range(actual, self.minimum, self.maximum)


@dataclass(frozen=True)
class Exists(Check):
    """Check that the column exists in the table."""

    rule: str = field(default="exists", kw_only=True)

    def expectation(self) -> str:
        return "the column to exist"

    def measure(self, df: DataFrame) -> Column:
        return lit(None)

    def verdict(self, actual: Column, evaluated_count: Column) -> Column:
        return lit(True)


@dataclass(frozen=True)
class NotNull(Check):
    """Check that the column contains no nulls."""

    rule: str = field(default="not_null", kw_only=True)

    def expectation(self) -> str:
        return "no nulls"

    def offends(self, value: Column) -> Column:
        return value.isNull()


@dataclass(frozen=True)
class Between(Check):
    """Check that every value is within inclusive bounds. Either bound may be omitted."""

    minimum: float | None = None
    maximum: float | None = None
    rule: str = field(default="between", kw_only=True)

    def expectation(self) -> str:
        return f"values of {_describe_range(self.minimum, self.maximum)}"

    def offends(self, value: Column) -> Column:
        return _is_out_of_range(value, self.minimum, self.maximum)


@dataclass(frozen=True)
class Positive(Check):
    """Check that every value is greater than zero."""

    rule: str = field(default="positive", kw_only=True)

    def expectation(self) -> str:
        return "values above 0"

    def offends(self, value: Column) -> Column:
        return value <= 0


@dataclass(frozen=True)
class GreaterThan(Check):
    """Check that every value is strictly greater than the `other` column in the same row."""

    other: str
    rule: str = field(default="greater_than", kw_only=True)

    @property
    def columns(self) -> list[str]:
        return [self.column, self.other]

    def expectation(self) -> str:
        return f"values above {self.other}"

    def offends(self, value: Column) -> Column:
        return value <= col(self.other)


@dataclass(frozen=True)
class Matches(Check):
    """Check that every string fully matches a regular expression."""

    pattern: str
    rule: str = field(default="matches", kw_only=True)

    def expectation(self) -> str:
        return f"text of the form {self.pattern}"

    def offends(self, value: Column) -> Column:
        return ~is_full_match(value, self.pattern)


@dataclass(frozen=True)
class InSet(Check):
    """Check that every value is in a list of allowed values."""

    values: list[str]
    rule: str = field(default="in_set", kw_only=True)

    def expectation(self) -> str:
        return f"only {', '.join(map(str, self.values))}"

    def offends(self, value: Column) -> Column:
        return ~value.isin(self.values)


@dataclass(frozen=True)
class AcceptedValues(InSet):
    """Like `InSet`, but counts distinct invalid values instead of rows."""

    rule: str = field(default="accepted_values", kw_only=True)
    unit = "offending values"

    @property
    def scope(self) -> Hashable:
        return self.column


@dataclass(frozen=True)
class Fresh(Check):
    """Check that the latest UTC date is at most `max_age_days` old. Fails if there are no dates."""

    max_age_days: int = 2
    rule: str = field(default="freshness", kw_only=True)
    unit = "days"

    def expectation(self) -> str:
        return f"an age of at most {self.max_age_days} days"

    def measure(self, df: DataFrame) -> Column:
        is_timestamp = isinstance(df.schema[self.column].dataType, TimestampType)
        return F.min(
            datediff(
                TODAY_COLUMN, utc_day(self.column) if is_timestamp else self.column
            )
        )

    def verdict(self, actual: Column, evaluated_count: Column) -> Column:
        return actual.isNotNull() & (actual <= self.max_age_days)


@dataclass(frozen=True)
class Unique(Check):
    """Check that non-null values are unique. Counts every row with a duplicated value."""

    rule: str = field(default="unique", kw_only=True)

    @property
    def scope(self) -> Hashable:
        return self.column

    def expectation(self) -> str:
        return "no value twice"

    def offends(self, value: Column) -> Column:
        return value.isNotNull() & (col(FREQUENCY_COLUMN) > 1)

    def measure(self, df: DataFrame) -> Column:
        return count_rows_where(self.offends(col(self.column)))


@dataclass(frozen=True)
class UniqueValues(Unique):
    """Like `Unique`, but counts distinct duplicated values instead of rows."""

    unit = "offending values"

    def measure(self, df: DataFrame) -> Column:
        return count_if(self.offends(col(self.column)))


@dataclass(frozen=True)
class UniqueRatio(Check):
    """Check that the ratio of distinct values to non-null rows is at least `minimum`."""

    minimum: float
    rule: str = field(default="unique_ratio", kw_only=True)
    unit = "distinct values"

    @property
    def scope(self) -> Hashable:
        return self.column

    def expectation(self) -> str:
        return f"a share of at least {self.minimum} distinct values"

    def measure(self, df: DataFrame) -> Column:
        return count(self.column)

    def verdict(self, actual: Column, evaluated_count: Column) -> Column:
        return (evaluated_count == 0) | (
            try_divide(actual, evaluated_count) >= self.minimum
        )


@dataclass(frozen=True)
class References(Check):
    """Check referential integrity against a parent table. `parent_column` defaults to `column`."""

    parent: str
    parent_column: str | None = None
    allow_null: bool = True
    rule: str = field(default="relationships", kw_only=True)

    @property
    def scope(self) -> Hashable:
        return self.column, self.parent, self.parent_column

    def expectation(self) -> str:
        return f"only keys of {self.parent}"

    def prepare(
        self, df: DataFrame, by: Sequence[str], tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        join_key = col(self.parent_column or self.column).alias(self.column)
        parent_keys = tables[self.parent].select(join_key).distinct()
        return flag_key_exists(
            super().prepare(df, by, tables), self.column, parent_keys, "_known"
        )

    def measure(self, df: DataFrame) -> Column:
        is_allowed_null = isnull(self.column) & lit(self.allow_null)
        return count_rows_where(~col("_known") & ~is_allowed_null)


CHECK_TYPES = {
    check_type.__name__: check_type
    for check_type in (
        AcceptedValues,
        Between,
        Exists,
        Fresh,
        GreaterThan,
        InSet,
        Matches,
        NotNull,
        Positive,
        References,
        RowCount,
        Unique,
        UniqueRatio,
        UniqueValues,
    )
}
