"""Numeric parsing of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: digits with an optional fraction and exponent, white space around it.
# Spark's own cast would also accept 'NaN', 'Infinity' and a trailing 'd'.
PLAIN_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
FIRST_NUMBER = r"(\d+\.?\d*)"


def parse_number(c: Column | str) -> Column:
    """Text to double when it is a plain decimal number, else NULL."""
    t = F.col(c) if isinstance(c, str) else c
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def first_number(c: Column | str) -> Column:
    """The first run of digits, optionally with '.' and digits; no unit conversion."""
    col = F.col(c) if isinstance(c, str) else c
    found = F.regexp_extract(col, FIRST_NUMBER, 1)
    return F.when(found != "", found.try_cast("double"))


def strict_voltage_kv(c: Column | str) -> Column:
    """Delete every 'kV', trim, and read the rest as a decimal number; else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return parse_number(F.replace(col, F.lit("kV"), F.lit("")))


def nan_to_null(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)
