"""String helpers for default values, keys and masking."""

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    lit,
    lower,
    replace,
    sha2,
    unhex,
    when,
)

UNKNOWN = "Unknown"


def coalesce_unknown(text: Column | str) -> Column:
    """Replace null with 'Unknown'. Empty strings are unchanged."""
    return coalesce(text, lit(UNKNOWN))


def slug(text: Column | str) -> Column:
    """Lowercase the text and replace spaces with underscores."""
    return replace(lower(text), lit(" "), lit("_"))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted names of the conditions that are true. Null is treated as false."""
    names = [when(conditions[name], name).otherwise("") for name in sorted(conditions)]
    # Unlike `array_compact`, `array_remove` supports codegen.
    return array_remove(array(*names).cast("array<string>"), "")


def hmac_sha256(text: Column, secret: bytes) -> Column:
    """Return the hex-encoded HMAC-SHA256 (RFC 2104) of the text, or null for null input."""
    block_size = hashlib.sha256().block_size
    key = secret if len(secret) <= block_size else hashlib.sha256(secret).digest()
    key = key.ljust(block_size, b"\0")

    def digest(pad: int, message: Column) -> Column:
        return sha2(concat(lit(bytes(byte ^ pad for byte in key)), message), 256)

    return digest(0x5C, unhex(digest(0x36, text.cast("binary"))))
