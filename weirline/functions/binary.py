"""Conversions between bytes and strings or numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utf8_bytes(value: Column) -> Column:
    """Encode a string, or a number's decimal representation, as UTF-8 bytes."""
    return value.cast("string").cast("binary")


def lenient_text(data: Column) -> Column:
    """Decode UTF-8, replacing each invalid byte sequence with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def strict_text(data: Column) -> Column:
    """Decode UTF-8, returning null if any byte sequence is invalid."""
    return F.try_validate_utf8(data.cast("string"))


def long_bytes(number: Column) -> Column:
    """Encode a 64-bit integer as eight big-endian two's-complement bytes."""
    return F.unhex(F.lpad(F.hex(number.cast("long")), 16, "0"))


def bytes_long(data: Column) -> Column:
    """Decode an integer encoded by ``long_bytes``; null unless the input is exactly eight bytes."""
    return F.conv(F.hex(F.when(F.length(data) == 8, data)), 16, -10).cast("long")
