"""String column functions: ids, asset types, whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffixes that fault exports append to the network element type
# ("faults" in Turkish, in two spellings), removed in this order.
TYPE_SUFFIXES = (" Arızaları", " Ariza")


#: What the regular expression class ``\\s`` matches.
WHITE_SPACE = " \t\n\v\f\r"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and newlines included."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITE_SPACE))


def fold_id(c: Column | str) -> Column:
    """An id lower-cased, without edge white space."""
    return F.lower(strip_ws(c))


def blank_to_null(c: Column | str) -> Column:
    """Empty text as NULL. ``c`` is read twice, so it should be a column rather than a longer expression."""
    v = F.col(c) if isinstance(c, str) else c
    return F.when(v != "", v)


def normalize_id(c: Column | str) -> Column:
    """Asset id as a key: lower-cased, edge white space removed; empty is NULL."""
    return blank_to_null(fold_id(c))


def normalize_register_id(c: Column | str) -> Column:
    """As :func:`normalize_id`, and the text ``nan`` (a spreadsheet artefact) is NULL."""
    v = normalize_id(c)
    return F.when(v != "nan", v)


def clean_asset_type(c: Column | str) -> Column:
    """Trim, delete the fault suffixes anywhere in the text, trim again."""
    v = strip_ws(F.col(c) if isinstance(c, str) else c)
    for suffix in TYPE_SUFFIXES:
        v = F.replace(v, F.lit(suffix), F.lit(""))
    return strip_ws(v)


def quoted(name: str) -> str:
    """A column's name as Spark reads it, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"
