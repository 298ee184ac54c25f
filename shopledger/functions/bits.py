"""Bitwise helpers for splitting a sequence into blocks whose sizes are powers of two."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, length


def shift_right(value: Column, bits: Column) -> Column:
    return call_function("shiftright", value, bits)


def bit_length(value: Column) -> Column:
    """Return the number of binary digits in a non-negative integer (1 for zero)."""
    return length(F.bin(value))


def is_odd(value: Column) -> Column:
    return value.bitwiseAND(1) == 1
