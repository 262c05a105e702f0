"""Audit how text filters overlap: what each removes first, alone, or after another.

Five filters judge every document: too few words, too many repeated words, too
many capitals, symbols, and a text that stands under a smaller id already. The
last one needs all texts at once, so a sketch goes before it:

1. Every text adds one to a few counters of a counting Bloom filter. Counts
   are merged by cell; a text with a cell of its own is surely unique.
2. Only the other texts, possible repeats, are shuffled. Grouped by the full
   text, they give each text's least id.
3. Failures become bits of a mask, counted by part and label. Every order of the
   filters is then read off these few counts.

The sketch has 16 cells a text and at most ``MAX_CELLS``. Beyond that it clears
fewer texts and more are shuffled; results stay the same.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.session import materialize

FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SYMBOLS = "#$%&*|"

CELLS_PER_TEXT = 16
PROBES = 3
#: A bitmap of 32 MB, the most that is sent to every executor.
MAX_CELLS = 1 << 28
#: Cells in one of Spark's bitmaps.
BITMAP_CELLS = 32768

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def failure_mask(text: Column) -> Column:
    """Bits 0 to 3 for the filters that need no other document; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, _CAPITALS, ""))
    fails = [F.size(words) < MIN_WORDS,
             100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
             100 * capitals > MAX_CAPITALS_PERCENT * F.length(text),
             F.length(F.translate(text, SYMBOLS, "")) < F.length(text)]
    return sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(fails)), F.lit(0))


def _cells(fingerprint: str, size: int) -> Column:
    return F.array(*[F.pmod(F.xxhash64(fingerprint, F.lit(k)), F.lit(size)) for k in range(PROBES)])


def shared_cells(texts: DataFrame, fingerprint: str, size: int) -> bytes:
    """A bitmap of the sketch's cells that were counted more than once."""
    counts = texts.select(F.explode(_cells(fingerprint, size)).alias("cell")).groupBy("cell").count().where("count > 1")
    maps = counts.groupBy(F.bitmap_bucket_number(F.col("cell") + 1).alias("at")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col("cell") + 1)).alias("bits"))
    out = np.zeros((size // BITMAP_CELLS, BITMAP_CELLS // 8), np.uint8)
    for at, bits in maps.collect():
        out[at - 1] = np.frombuffer(bits, np.uint8)
    return out.tobytes()


def _all_shared(bitmap):
    @F.arrow_udf("boolean")
    def all_shared(cells: pa.Array) -> pa.Array:
        at = cells.flatten().to_numpy().reshape(-1, PROBES)
        bits = np.frombuffer(bitmap.value, np.uint8)
        return pa.array((bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(axis=1))

    return all_shared


def failure_masks(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", part: str = "lang") -> DataFrame:
    """``(id, part, mask)`` of every document; bit 4 marks a text that a smaller id holds too.

    NULL texts count as empty ones, and those as equal. Rows that repeat an id
    with its text don't mark each other. A row without an id is never marked
    and marks no other. A NULL part becomes the empty string.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    seen = materialize(docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                                   F.xxhash64(whole).alias("print"), failure_mask(F.col(text)).alias("mask")))
    size = min(MAX_CELLS, max(BITMAP_CELLS, 1 << (CELLS_PER_TEXT * seen.count()).bit_length()))
    repeated = _all_shared(docs.sparkSession.sparkContext.broadcast(shared_cells(seen, "print", size)))
    possible = (docs.select(F.col(doc_id).alias("id"), whole.alias("text")).withColumn("print", F.xxhash64("text"))
                .where(repeated(_cells("print", size))))
    first = possible.groupBy("text").agg(F.min("id").alias("id")).select("id", F.xxhash64("text").alias("print"), F.lit(True).alias("first"))
    again = F.col("id").isNotNull() & F.col("first").isNull() & F.col("possible")
    return (seen.withColumn("possible", repeated(_cells("print", size))).join(first, ["id", "print"], "left")
            .select("id", "part", (F.col("mask") + F.when(again, 16).otherwise(0)).alias("mask")))


def interactions(masks: DataFrame) -> DataFrame:
    """Counts for each part, order of the filters and step, from ``(part, mask, good, toxic)`` rows."""
    orders = ["".join(p) for p in permutations(FILTERS)]
    bit = {f: 1 << k for k, f in enumerate(FILTERS)}
    steps = len(FILTERS)
    at = F.col("at") + 1
    own = F.element_at(F.lit([bit[f] for o in orders for f in o]), at)
    before = F.element_at(F.lit([sum(bit[f] for f in o[:k]) for o in orders for k in range(steps)]), at)
    counts = masks.groupBy("part", "mask", "good", "toxic").agg(F.count(F.lit(1)).alias("n"))
    each = (counts.withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(len(orders) * steps - 1))))
            .withColumn("fails", F.col("mask").bitwiseAND(own) > 0).withColumn("gone", F.col("mask").bitwiseAND(before) > 0)
            .withColumn("alone", F.col("mask") == own))
    removed = F.col("fails") & ~F.col("gone")
    # Among the orders, each of a document's failing filters comes first equally often.
    share = F.lit(len(orders)) / F.bit_count("mask")

    def total(rows: Column, n: Column | str = "n") -> Column:
        return F.sum(F.when(rows, F.col(n) if isinstance(n, str) else n).otherwise(0)).cast("long")

    return each.groupBy("part", "at").agg(
        total(~F.col("fails") & ~F.col("gone")).alias("kept"), total(removed).alias("removed"),
        total(F.col("fails") & F.col("gone")).alias("redundant"), total(F.col("alone")).alias("unique_fails"),
        total(removed & F.col("good")).alias("good_lost"), total(removed & F.col("toxic")).alias("toxic_lost"),
        total(F.col("fails"), (F.col("n") * share).cast("long")).alias("shapley"),
    ).select("part", F.element_at(F.lit(orders), (F.col("at") / steps).cast("int") + 1).alias("filter_order"),
             (F.col("at") % steps + 1).cast("int").alias("step"), "kept", "removed", "redundant", "unique_fails",
             "good_lost", "toxic_lost", "shapley")


def filter_audit(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", part: str = "lang") -> DataFrame:
    """How five text filters interact, for each part of ``docs`` and each order of the filters.

    ``labels`` names good (quality 1) and toxic (toxic 1) documents; without a
    label a document is neither, and repeated labels count if one of them says
    so. One row per part, order and step, zeros included; no documents, no rows.
    """
    known = labels.groupBy(F.col(doc_id).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    masks = failure_masks(docs, text, doc_id, part).join(known, "id", "left")
    return interactions(masks.select("part", "mask", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")))
