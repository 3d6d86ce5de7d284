"""Strict parsers for delimited text fields. Each returns null for invalid input.

Spark's built-in casts and ``trim`` are insufficient: the casts accept padding, ``NaN`` and suffixes
such as ``1d``, and ``trim`` does not strip tabs or control characters.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

_TRIM_CHARS = "".join(map(chr, range(0x21)))
_INT_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[\x00-\x20]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[\x00-\x20]*+\z"


def split_fields(line: Column, delimiter: str) -> Column:
    """Split on ``delimiter``, dropping trailing empty fields. An empty line returns ``['']``."""
    return F.split(F.rtrim(line, F.lit(delimiter)), re.escape(delimiter))


def split_once(line: Column, delimiter: str) -> Column:
    """Split on the first ``delimiter`` only."""
    return F.split(line, re.escape(delimiter), 2)


def trimmed(text: Column) -> Column:
    """Strip leading and trailing characters in the range U+0000 to U+0020."""
    return F.btrim(text, F.lit(_TRIM_CHARS))


def as_int(text: Column) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional sign."""
    return F.when(text.rlike(_INT_PATTERN), text.try_cast("int"))


def as_id(text: Column) -> Column:
    """Parse a 32-bit integer ID and cast it to ``bigint``, the ID type of every table."""
    return as_int(text).cast("bigint")


def as_number(text: Column) -> Column:
    """Parse a finite ASCII decimal with optional sign, exponent and padding."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def as_truncated_id(text: Column) -> Column:
    """Parse a decimal as an ID, truncating toward zero. The result must fit in 32 bits."""
    number = text.try_cast("double")
    in_range = (number > float(INT_MIN - 1)) & (number < float(INT_MAX + 1))
    return F.when(in_range & text.rlike(_NUMBER_PATTERN), number.try_cast("bigint"))
