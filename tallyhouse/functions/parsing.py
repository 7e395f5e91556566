"""Strict parsers for external text. Malformed values become null instead of failing the job.

Spark's casts and parsers are lenient: they accept '1e3' as a decimal and '2025-6' as a timestamp,
and ignore anything after the first JSON value. These parsers validate the format first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampType,
)

ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"
# JSON options that keep timestamps in UTC with microsecond precision.
EXACT_JSON = {"timeZone": "UTC", "timestampFormat": ISO_TIME_FORMAT}

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
# Possessive quantifiers keep the regex engine from recursing on very long cells.
_CSV_CELL = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_TRAILING_BRACE = r"\}[ \t\r\n]*+\z"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a pattern. Unlike `$`, rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse an integer, decimal or UTC timestamp (`yyyy-MM-dd HH:mm:ss[.f]`) as `data_type`."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        pattern, value = r"-?\d+", text
    elif isinstance(data_type, DecimalType):
        pattern = rf"-?\d+(?:\.\d{{1,{data_type.scale}}})?"
        value = text
    elif isinstance(data_type, TimestampType):
        pattern = f"{_DATE} {_TIME}"
        value = concat(text, lit("Z"))
    else:
        raise ValueError(f"no strict reader for {data_type.simpleString()}")
    return when(is_full_match(text, pattern), value.try_cast(data_type))


def parse_iso_time(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss[.f]` with an optional Z, +HH:MM or -HH:MM offset (default UTC)."""
    local_pattern = f"{_DATE}T{_TIME}"
    with_offset = when(is_full_match(text, local_pattern + _ZONE), text).when(
        is_full_match(text, local_pattern), concat(text, lit("Z"))
    )
    return with_offset.try_cast("timestamp")


def csv_cells(line: Column) -> Column:
    """Split a CSV line into unquoted cells, or return null if its quoting is malformed."""
    terminated_line = concat(line, lit(","))
    unquoted_cells = transform(
        regexp_extract_all(terminated_line, lit(f"({_CSV_CELL}),")),
        lambda cell: replace(regexp_replace(cell, r'\A"|"\z', ""), lit('""'), lit('"')),
    )
    return when(~line.contains('"'), split(line, ",")).when(
        is_full_match(terminated_line, f"(?:{_CSV_CELL},)++"), unquoted_cells
    )


def with_json_object(
    df: DataFrame, output_col: str, json_col: str, schema_ddl: str
) -> DataFrame:
    """Parse `json_col` into a struct column that is null unless the input is one JSON object.

    Fields with the wrong JSON type are null. Spark coerces any value to a string, so to require a
    JSON string, declare the field as a variant in `schema_ddl` and pass it to `json_string`.

    To detect trailing content, a hash of the input is injected as a final sentinel field. It is
    parsed back only if the first object extends to the end of the input.
    """
    sentinel = xxhash64(json_col)
    separator = when(col(json_col).contains(":"), ",").otherwise("")
    suffix = concat(separator, lit('"_seal":'), sentinel, lit("}"))
    json_with_sentinel = regexp_replace(json_col, _TRAILING_BRACE, suffix)
    parsed = from_json(json_with_sentinel, f"{schema_ddl}, _seal bigint", _STRICT_JSON)
    validated = when(
        col(output_col)["_seal"] == sentinel, col(output_col).dropFields("_seal")
    )
    return df.withColumn(output_col, parsed).withColumn(output_col, validated)


def json_string(field: Column) -> Column:
    """Return a variant's value if it is a JSON string, else null. Only strings cast to binary."""
    return field.try_cast("binary").cast("string")
