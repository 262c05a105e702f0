"""Mix sources to target weights with a temperature, without losing a document.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (as they come). The exponent is the lowest that keeps
every repetition within a limit or, if an entropy is asked for, the highest that
reaches it. Weights are met by going through a source several times; the last
pass is cut where the source's budget of tokens ends. Documents are hashed into
blocks, every pass visits them in another order, and only the block in which the
budget ends is looked at row by row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import materialize

MAX_REPEATS = 4.0
BLOCK_DOCS = 5_000
#: Sources that are sent to every task at most; more are joined by a shuffle.
BROADCAST_SOURCES = 50_000
_STEPS = 32


def n_tokens(text: str) -> Column:
    """Words between blanks, and one for the end of the text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint") + 1


def choose_exponent(totals: DataFrame, max_repeats: float = MAX_REPEATS, min_entropy: float | None = None) -> float:
    """The exponent for sources of ``tokens``, searched by narrowing [0, 1].

    The repetition limit wins where both wishes can't be met.
    """
    low, high = 0.0, 1.0
    for _ in range(3):
        grid = [low + (high - low) * i / _STEPS for i in range(_STEPS + 1)]
        log = F.log(F.col("tokens").cast("double"))
        row = totals.agg(F.min(log).alias("small"), F.max(log).alias("large"), F.array(*[F.sum(F.exp(log * t)) for t in grid]).alias("z"),
                         F.array(*[F.sum(F.exp(log * t) * log) for t in grid]).alias("a")).first()
        if row["small"] is None:
            return 1.0
        repeats_fit = [math.exp((row["large"] - row["small"]) * (1 - t)) <= max_repeats for t in grid]
        if min_entropy is None:
            at = repeats_fit.index(True) if True in repeats_fit else _STEPS
            low, high = grid[max(0, at - 1)], grid[at]
            continue
        entropy = [math.log(z) - t * a / z for t, z, a in zip(grid, row["z"], row["a"])]
        at = max([i for i, h in enumerate(entropy) if h >= min_entropy], default=0)
        if not repeats_fit[at]:
            return choose_exponent(totals, max_repeats)
        low, high = grid[at], grid[min(_STEPS, at + 1)]
    return high if min_entropy is None else low


def _passes(docs: DataFrame, text: str, doc_id: str, source: str, max_repeats: float, min_entropy: float | None, budget: int | None) -> tuple[DataFrame, int]:
    """Per source: full passes, and the block and hash up to which one more pass goes."""
    rows = materialize(docs.select(F.col(source).alias("s"), n_tokens(text).alias("tokens"), F.xxhash64(doc_id, text).alias("h")))
    blocks = max(16, rows.count() // BLOCK_DOCS)
    per_block = materialize(rows.groupBy("s", F.pmod("h", F.lit(blocks)).alias("block")).agg(F.sum("tokens").alias("tokens")))
    totals = per_block.groupBy("s").agg(F.sum("tokens").alias("tokens"))
    exponent = choose_exponent(totals, max_repeats, min_entropy)
    weight = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    sums = totals.agg(F.sum(weight).alias("z"), F.max(F.col("tokens") / weight).alias("once")).first()
    # Without a budget the source repeated least is read exactly once.
    scale = budget / sums["z"] if budget and sums["z"] else sums["once"] or 0.0
    goal = F.round(weight * scale).cast("bigint")
    goals = totals.select("s", goal.alias("goal"), F.col("tokens").alias("all"))
    goals = goals.select("s", F.expr("goal div all").alias("full"), F.expr("goal % all").alias("rest"))
    running = F.sum("tokens").over(Window.partitionBy("s").orderBy("block")) - F.col("tokens")
    reached = per_block.select("s", "block", "tokens", running.alias("before")).withColumnRenamed("s", "s_")
    last = (reached.join(goals, F.col("s_").eqNullSafe(F.col("s"))).where("before <= rest and rest < before + tokens")
            .select("s", "full", F.col("block").alias("last_block"), (F.col("rest") - F.col("before")).alias("left")))
    last = materialize(last)
    inside = rows.withColumnsRenamed({"s": "s_", "tokens": "t"}).withColumn("block", F.pmod("h", F.lit(blocks)))
    inside = inside.join(last, F.col("s_").eqNullSafe(F.col("s")) & (F.col("block") == F.col("last_block")))
    upto = F.sum("t").over(Window.partitionBy("s", "block").orderBy("h"))
    cut = inside.select("s", "h", "left", upto.alias("upto")).where("upto <= left").groupBy(F.col("s").alias("s_")).agg(F.max("h").alias("last_hash"))
    return materialize(last.join(cut, F.col("s").eqNullSafe(F.col("s_")), "left").select(F.struct("s", "full", "last_block", "last_hash").alias("plan"))), blocks


def mix_sources(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source", max_repeats: float = MAX_REPEATS,
                min_entropy: float | None = None, budget: int | None = None) -> DataFrame:
    """Repeat documents so that sources meet their weights; adds a column ``pass``.

    ``pass`` holds ``epoch`` (from 0), ``block`` and ``place``: sorting by them
    gives the training order. Without a ``budget`` of tokens every document
    occurs at least once, and at most ``max_repeats`` times, rounded up. NULL
    is a source like any other; a text without words counts one token. Rows
    with the same id and text are repeated alike.
    """
    plans, blocks = _passes(docs, text, doc_id, source, max_repeats, min_entropy, budget)
    if plans.count() <= BROADCAST_SOURCES:
        plans = F.broadcast(plans)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c != "pass"]).alias("doc"), F.xxhash64(doc_id, text).alias("h"))
    joined = rows.join(plans, F.col(f"doc.{source}").eqNullSafe(F.col("plan.s")))
    block = F.pmod("h", F.lit(blocks))
    more = (block < F.col("plan.last_block")) | ((block == F.col("plan.last_block")) & F.coalesce(F.col("h") <= F.col("plan.last_hash"), F.lit(False)))
    times = (F.col("plan.full") + more.cast("int")).cast("int")
    each = joined.where(times > 0).select("doc", "h", F.explode(F.sequence(F.lit(0), times - 1)).alias("epoch"))
    order = F.struct("epoch", F.xxhash64("epoch", F.pmod("h", F.lit(blocks))).alias("block"), F.xxhash64("epoch", "h").alias("place"))
    return each.select("doc.*", order.alias("pass"))


def mixture_report(docs: DataFrame) -> DataFrame:
    """The training order: a row for each time a document is read."""
    mixed = mix_sources(docs.select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", n_tokens("text").alias("n_tokens"), "pass.*")
