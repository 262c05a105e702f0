"""Order statistics that stay distributed when one group holds most rows.

A window ``partitionBy(g).orderBy(v)`` runs each group in a single task, so
one hot group (an asset type, a model source, the whole table) would be
processed serially. :func:`running_totals` instead cuts the rows into ranges of
``(g, v)`` so a large group is split across tasks, computes running sums
inside each range, and adds per-range offsets. The offset table has at
most one row per range, so broadcasting it is bounded by the number of
ranges, not by the data.

:func:`exact_percentiles` builds on it: values are first reduced to
``(group, value, count)`` with a map-side combine, and the interpolated
order statistics are read off the running counts. For whole-table
percentiles, :func:`counted_percentiles` narrows value ranges instead: each
step counts a fixed number of ranges and goes on in those that hold a
wanted position.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import materialize

#: Ranges that one narrowing step counts.
VALUE_RANGES = 4096
LARGEST = 1.7976931348623157e308


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column | None:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _range_number(df: DataFrame, keys: Sequence[str], n: int) -> Column:
    """The range, from 0 to at most ``n - 1``, that a row falls into by ``keys``.

    The cut points are read once, from the rows with the smallest hashes, and
    become literals of the expression. However often Spark evaluates it, a row
    keeps its range.
    """
    drawn = df.select(*keys).orderBy(F.xxhash64(*keys)).limit(20 * n).orderBy(*keys).collect()
    key = F.struct(*keys)
    cuts = [drawn[i * len(drawn) // n] for i in range(1, n)] if len(drawn) >= n else drawn[1:]
    types = [df.schema[k].dataType for k in keys]

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        cut = F.struct(*[F.lit(v).cast(t).alias(k) for v, t, k in zip(cuts[mid], types, keys)])
        return F.when(key < cut, search(lo, mid)).otherwise(search(mid + 1, hi))

    return search(0, len(cuts))


def running_totals(df: DataFrame, order_by: Sequence[str], sums: Sequence[str],
                   partition_by: Sequence[str] = (), prefix: str = "cum_",
                   num_partitions: int | None = None, descending: bool = False) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows of the same ``partition_by``
    group that sort at or before this row by ``order_by``.

    ``order_by`` must be unique within a group (aggregate ties first, or add
    a tie-break column); the result is then independent of partitioning.
    """
    part_cols, order_cols = list(partition_by), list(order_by)
    n = _partitions(df, num_partitions)
    # Cut points, running sums and range totals all read these rows.
    df = materialize(df)
    ranged = df.withColumn("_pid", _range_number(df, [*part_cols, *order_cols], n))
    turn = F.desc if descending else F.asc
    local_w = (Window.partitionBy("_pid", *part_cols).orderBy(*[turn(c) for c in order_cols])
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.select("*", *[F.sum(c).over(local_w).alias(f"_loc_{c}") for c in sums])

    totals = ranged.groupBy("_pid", *part_cols).agg(*[F.sum(c).alias(f"_tot_{c}") for c in sums])
    before_w = (Window.partitionBy(*part_cols).orderBy(turn("_pid"))
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*[F.col(c).alias(f"_o_{c}") for c in ["_pid", *part_cols]],
                            *[F.sum(f"_tot_{c}").over(before_w).alias(f"_off_{c}") for c in sums])
    # A group continues from another range at most once per range border:
    # no more rows than ranges survive, a bounded broadcast.
    offsets = F.broadcast(offsets.where(F.col(f"_off_{sums[0]}").isNotNull()))
    cond = local["_pid"] == offsets["_o__pid"]
    for c in part_cols:
        cond = cond & local[c].eqNullSafe(offsets[f"_o_{c}"])
    return local.join(offsets, cond, "left").select(
        *[local[c] for c in df.columns],
        *[(F.col(f"_loc_{c}") + F.coalesce(F.col(f"_off_{c}"), F.lit(0))).alias(f"{prefix}{c}")
          for c in sums])


def row_positions(df: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = (),
                  name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """0-based position of each row within its group, in a total order."""
    ones = df.withColumn("_one", F.lit(1).cast("bigint"))
    out = running_totals(ones, order_by, ["_one"], partition_by, num_partitions=num_partitions)
    return out.withColumn(name, F.col("cum__one") - 1).drop("_one", "cum__one")


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float],
                      by: Sequence[str] = (), names: Sequence[str] | None = None,
                      count_name: str | None = None, weight: str | None = None) -> DataFrame:
    """Exact, linearly interpolated percentiles of ``value`` per ``by`` group.

    Same definition as pandas ``quantile`` and DuckDB ``quantile_cont``:
    position ``q × (n − 1)`` among the sorted non-NULL values. Returns one row
    per group that has values, with one column per probability (named by
    ``names``, default ``p<q>``) and optionally the value count. A row counts
    ``weight`` times, once by default.
    """
    by = list(by)
    names = list(names) if names else [f"p{q}" for q in probs]
    key = by if by else ["_all"]
    base = df if by else df.withColumn("_all", F.lit(0))
    counts = materialize(base.where(F.col(value).isNotNull())
                         .groupBy(*key, F.col(value).alias("_v")).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_n")))
    ranked = running_totals(counts, ["_v"], ["_n"], key)
    totals = counts.groupBy(*key).agg(F.sum("_n").alias("_total"))
    joined = ranked.join(totals, _null_safe_on(ranked, totals, key), "inner").select(
        *[ranked[c] for c in key], "_v", "_n", "cum__n", "_total")

    def covers(pos: Column) -> Column:
        return (F.col("cum__n") - F.col("_n") <= pos) & (pos < F.col("cum__n"))

    position = {q: F.lit(float(q)) * (F.col("_total") - 1) for q in probs}
    lo = {q: F.floor(position[q]) for q in probs}
    hi = {q: F.ceil(position[q]) for q in probs}
    keep = None
    for q in probs:
        term = covers(lo[q]) | covers(hi[q])
        keep = term if keep is None else keep | term
    picked = joined.where(keep)
    aggs = [F.first("_total").alias("_total")]
    for i, q in enumerate(probs):
        aggs.append(F.max(F.when(covers(lo[q]), F.col("_v"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(covers(hi[q]), F.col("_v"))).alias(f"_hi{i}"))
    grouped = picked.groupBy(*key).agg(*aggs)
    cols = [F.col(c) for c in by]
    for i, q in enumerate(probs):
        pos = F.lit(float(q)) * (F.col("_total") - 1)
        frac = pos - F.floor(pos)
        cols.append((F.col(f"_lo{i}") + frac * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(names[i]))
    if count_name:
        cols.append(F.col("_total").alias(count_name))
    return grouped.select(*cols)


def _count_ranges(counts: DataFrame, low: float, high: float) -> list[tuple[int, float, float]]:
    """Weight, least and greatest value of each range between two values, in order."""
    v = F.col("v")
    # Halves keep the difference of very large values finite.
    part = F.floor((v / 2 - low / 2) / (high / 2 - low / 2) * VALUE_RANGES) if high > low else F.lit(0)
    rows = (counts.where((v >= low) & (v <= high)).groupBy(part.alias("part"))
            .agg(F.sum("n").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect())
    return [(r["n"], r["low"], r["high"]) for r in sorted(rows, key=lambda r: r["part"])]


def counted_percentiles(counts: DataFrame, value: Column, weight: Column, probs: Sequence[float]) -> list:
    """Exact, linearly interpolated percentiles of values that occur ``weight`` times.

    Rows without a value or with no weight don't count; without any other row
    the results are None. ``counts`` is read a few times, so store it first.
    """
    v = F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), value.cast("double")))
    rows = counts.select(v.alias("v"), weight.cast("long").alias("n")).where("v is not null and n > 0")
    total, low, high = rows.agg(F.sum("n"), F.min("v"), F.max("v")).first()
    if total is None:
        return [None] * len(probs)
    places = [q * (total - 1) for q in probs]
    found: dict[int, float] = {}
    # Ranges still to be narrowed: rows before them, and the positions wanted in them.
    todo = [(0, low, high, sorted({k for p in places for k in (math.floor(p), math.ceil(p))}))]
    while todo:
        before, low, high, wanted = todo.pop()
        for n, least, greatest in _count_ranges(rows, low, high):
            inside = [k for k in wanted if before <= k < before + n]
            if inside and (least == greatest or inside == [before]):
                found |= dict.fromkeys(inside, least)
            elif inside:
                todo.append((before, least, greatest, inside))
            before += n
    return [found[math.floor(p)] + (p - math.floor(p)) * (found[math.ceil(p)] - found[math.floor(p)]) for p in places]


def exact_percentile_values(df: DataFrame, value: str, probs: Sequence[float]) -> list:
    """Global exact, linearly interpolated percentiles as Python floats; None without values."""
    counts = materialize(df.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n")))
    return counted_percentiles(counts, F.col("v"), F.col("n"), probs)
