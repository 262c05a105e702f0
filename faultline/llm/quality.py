"""Judge texts line by line, then drop documents that lose too much of themselves.

Lines fail when they are navigation, boilerplate, mostly symbols, or repeat an
earlier line. What is left is the cleaned text. All rules are SQL functions, so
texts never leave the JVM and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[^\x20\x09-\x0D]+"
_BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Share of words in repeated three-word windows above which a document is dropped, in percent.
MAX_REPEATED = 50
#: Share of its characters that a document keeps at least.
MIN_KEPT = 0.5
#: Phrases of page furniture, matched in lower case.
BOILERPLATE = ("accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript", "log in to", "privacy policy",
               "read more", "sign up for", "skip to content", "subscribe to", "terms of use")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _length_without(text: Column, pattern: str) -> Column:
    return F.char_length(F.regexp_replace(text, pattern, ""))


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found twice or more."""
    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        step = lambda s, p: F.struct((s.total + p + 3 - F.greatest(s.end, p)).alias("total"), (p + 3).alias("end"))
        return F.aggregate(places, start, step, lambda s: s.total)

    def repeats(windows: Column) -> Column:
        same = lambda x, i: (F.get(windows, i - 1).h == x.h) | F.coalesce(F.get(windows, i + 1).h == x.h, F.lit(False))
        twice = F.filter(windows, lambda x, i: F.coalesce(same(x, i), F.get(windows, i + 1).h == x.h, F.lit(False)))
        return covered(F.sort_array(F.transform(twice, lambda x: x.i)))

    def windows(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(w) - 3)
        hashed = lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))
        return _let(F.sort_array(F.transform(at, hashed)), repeats)

    return _let(words, lambda w: F.when(F.size(w) >= 3, windows(w)).otherwise(0)).cast("bigint")


def clean_lines(text: Column) -> Column:
    """The lines that pass all rules, without repeats."""
    def good(line: Column) -> Column:
        filled = _length_without(line, _BLANK)
        letters = _length_without(line, r"[^\p{L}\p{M}\p{N}]")
        navigation = F.regexp_count(line, F.lit(r"[|>»•]")) >= 3
        furniture = F.lower(line).rlike("|".join(BOILERPLATE)) & (filled < 100)
        return (filled > 0) & ~navigation & ~furniture & (letters >= 0.6 * filled)

    return F.array_distinct(F.filter(F.split(text, "\n"), good))


def quality_columns(text: str = "text") -> dict[str, Column]:
    """Measures of a text; NULL counts as empty."""
    t = F.coalesce(F.col(text), F.lit(""))
    filled_lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(_WORD))
    return {
        "n_words": F.regexp_count(t, F.lit(_WORD)).cast("bigint"),
        "word_chars": _length_without(t, _BLANK).cast("bigint"),
        "n_symbols": (F.char_length(t) - F.char_length(F.translate(t, SYMBOLS, ""))).cast("bigint"),
        "n_dup_lines": _let(filled_lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        "n_repeat_words": repeated_words(F.regexp_extract_all(t, F.lit(_WORD), F.lit(0))),
        "clean_chars": _length_without(F.array_join(clean_lines(t), "\n"), _BLANK).cast("bigint"),
    }


def quality_report(docs: DataFrame) -> DataFrame:
    """Measures and verdict for each document. NULL and empty texts fail."""
    measured = docs.select("doc_id", *[c.alias(n) for n, c in quality_columns().items()])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("clean_chars") >= MIN_KEPT * F.col("word_chars")))
