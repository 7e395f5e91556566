"""Helpers for building column expressions."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat_ws,
    lit,
    regexp_extract_all,
    substring,
    transform,
    translate,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `body`.

    Otherwise, Spark re-evaluates it at every reference, and for every element inside a lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def interleave(parts: Column, separators: Column) -> Column:
    """Concatenate the parts of a split string, inserting the n-th separator after the n-th part."""
    return array_join(zip_with(parts, separators, lambda a, b: concat_ws("", a, b)), "")


def split_chars(text: Column) -> Column:
    """Split text into an array with one string per code point."""
    return regexp_extract_all(text, lit("(?s)."), 0)


def byte_range(data: Column, start: Column, end: Column) -> Column:
    """Return the bytes from zero-based `start` (inclusive) to `end` (exclusive)."""
    return substring(data, start + 1, end - start)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)
