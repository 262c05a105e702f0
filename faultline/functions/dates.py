"""Date parsing and day arithmetic.

Exports mix day-first layouts (``d.M.yyyy``, ``d-M-yyyy``, ``d/M/yyyy``) and
the year-first ``yyyy-M-d``, each optionally followed by `` H:m`` or
`` H:m:s``. One regular expression empties text in any other layout (the
separator must repeat), another one puts the year first, and the cast rejects
impossible dates. The text is used once in that chain, so the expression stays
small wherever the optimizer copies it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DATE = r"(?:\d{1,2}([./-])\d{1,2}\1(?!0000)\d{4}|(?!0000)\d{4}-\d{1,2}-\d{1,2})"
_TIME = r"(?: \d{1,2}:\d{1,2}(?::\d{1,2})?)?"
OTHER_LAYOUT = r"^(?!\s*" + _DATE + _TIME + r"\s*$)[\s\S]*$"
DAY_FIRST = r"^\s*(\d{1,2})[./-](\d{1,2})[./-](\d{4})"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000


def parse_mixed_dates(c: Column | str) -> Column:
    """Parse a text column in the mixed export layouts; anything else is NULL."""
    known = F.regexp_replace(F.col(c) if isinstance(c, str) else c, OTHER_LAYOUT, "")
    return F.regexp_replace(known, DAY_FIRST, "$3-$2-$1").try_cast("timestamp_ntz")


def evaluate_once(df: DataFrame, keep: list[Column | str], **columns: Column) -> DataFrame:
    """Select ``keep`` and the named expressions, which each row computes a single time.

    The optimizer copies a projected expression into every filter that names
    it. As the fields of a generated row they are not copied; columns that
    nobody reads are still pruned from ``keep``.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end`` (floored; may be negative)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    micros = F.timestamp_diff("MICROSECOND", s, e)
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Fractional elapsed minutes from ``start`` to ``end``."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e) / F.lit(float(MICROS_PER_MINUTE))


def midnight(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.date_trunc("day", col).cast("timestamp_ntz")


def minus_days(c: Column, days: int) -> Column:
    return c - F.make_dt_interval(F.lit(days))


def month_start(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.date_trunc("month", col).cast("timestamp_ntz")
