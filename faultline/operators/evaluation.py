"""Ranking metrics, survival curves, labels and splits, without pairwise joins.

AUC, average precision and Harrell's concordance are computed from counts
per distinct score and running totals (see ``functions.stats``), so the
cost is a sort of the distinct scores rather than a comparison of pairs,
and a large group (one model source, one asset type) is split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.stats import row_positions, running_totals

HORIZONS_MONTHS = (12, 36, 60)
DAYS_PER_MONTH = 30


def _score(col: str) -> F.Column:
    # Adding 0.0 turns -0.0 into 0.0, so both count as one score.
    return (F.col(col).cast("double") + F.lit(0.0)).alias("_s")


def roc_auc(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact AUC per group (ties count one half); NULL when one label is absent."""
    by = list(by)
    counts = df.groupBy(*by, _score(score)).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    rt = running_totals(counts, ["_s"], ["_neg"], by)
    contrib = F.col("_pos") * (F.col("cum__neg") - F.col("_neg")) + F.lit(0.5) * F.col("_pos") * F.col("_neg")
    g = rt.groupBy(*by).agg(F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
                            F.sum(contrib).alias("_c"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_c") / (F.col("positives") * F.col("negatives")))
    return g.select(*by, (F.col("positives") + F.col("negatives")).alias("rows"),
                    "positives", auc.alias("auc"))


def average_precision(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Σ (recall change × precision) over distinct thresholds, highest first; no interpolation."""
    by = list(by)
    counts = df.groupBy(*by, _score(score)).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg"))
    rt = running_totals(counts, ["_s"], ["_pos", "_neg"], by, descending=True)
    precision = F.col("cum__pos") / (F.col("cum__pos") + F.col("cum__neg"))
    g = rt.groupBy(*by).agg(F.sum("_pos").alias("_p"), F.sum(F.col("_pos") * precision).alias("_w"))
    return g.select(*by, F.when(F.col("_p") > 0, F.col("_w") / F.col("_p")).alias("ap"))


def concordance(df: DataFrame, score: str, duration: str, event: str,
                by: Sequence[str] = ()) -> DataFrame:
    """Harrell's C: higher score should fail sooner; score ties count one half.

    A pair (i, j) is comparable when i had the event and key_j > key_i with
    key = 2 × duration + (1 − event). The comparable j of i are split by the
    highest bit in which key_j and key_i differ: for that bit b, both keys
    share the bits above b, key_i has 0 and key_j has 1. Each row is emitted
    once per bit of the largest key, and within each (bit, prefix) group the number of
    j rows with a lower score is a running count over distinct scores. Total
    work is O(bits · n log n), with no pairs materialised.
    """
    by = list(by)
    key = (F.col(duration).cast("bigint") * 2 + (1 - F.col(event).cast("bigint")))
    base = df.select(*by, key.alias("_key"), F.col(event).cast("int").alias("_e"), _score(score))
    # comparable pairs: for each event row, the rows with a strictly greater key
    per_key = base.groupBy(*by, "_key").agg(F.count(F.lit(1)).alias("_n"),
                                            F.count_if(F.col("_e") == 1).alias("_ev"))
    suffix = running_totals(per_key, ["_key"], ["_n"], by, descending=True)
    pairs = suffix.groupBy(*by).agg(
        F.sum(F.col("_ev") * (F.col("cum__n") - F.col("_n"))).alias("pairs"))
    # concordant pairs, one bit level at a time
    largest = base.agg(F.max("_key").alias("k")).first()["k"] or 0
    bits = F.explode(F.sequence(F.lit(0), F.lit(max(int(largest).bit_length(), 1) - 1))).alias("_b")
    levels = base.select(*by, "_key", "_e", "_s", bits)
    bit = F.expr("shiftright(_key, _b) & 1")
    levels = levels.select(*by, "_b", F.expr("shiftright(_key, _b + 1)").alias("_prefix"),
                           bit.alias("_bit"), "_e", "_s")
    grouped = levels.groupBy(*by, "_b", "_prefix", "_s").agg(
        F.count_if((F.col("_bit") == 0) & (F.col("_e") == 1)).alias("_probe"),
        F.count_if(F.col("_bit") == 1).alias("_target"))
    grouped = grouped.where((F.col("_probe") > 0) | (F.col("_target") > 0))
    rt = running_totals(grouped, ["_s"], ["_target"], [*by, "_b", "_prefix"])
    contrib = F.col("_probe") * ((F.col("cum__target") - F.col("_target")) + F.lit(0.5) * F.col("_target"))
    conc = rt.groupBy(*by).agg(F.sum(contrib).alias("_conc"))
    if by:
        j = pairs.join(conc, by, "left")
    else:
        j = pairs.withColumn("_k", F.lit(1)).join(conc.withColumn("_k", F.lit(1)), "_k", "left")
    return j.select(*by, F.col("pairs").cast("bigint").alias("pairs"),
                    F.when(F.col("pairs") > 0, F.coalesce(F.col("_conc"), F.lit(0.0)) / F.col("pairs"))
                    .alias("c_index"))


def horizon_labels(survival: DataFrame, horizons: Sequence[int] = HORIZONS_MONTHS) -> DataFrame:
    """Label = failed within h = 30 × months days; rows censored at or before h are dropped."""
    h = F.explode(F.array(*[F.lit(m) for m in horizons])).alias("horizon_months")
    x = survival.select("asset_id", "event", "duration_days", h)
    days = F.col("horizon_months") * DAYS_PER_MONTH
    kept = x.where(~((F.col("event") == 0) & (F.col("duration_days") <= days)))
    return kept.select("asset_id", F.col("horizon_months").cast("int").alias("horizon_months"),
                       (F.col("duration_days") <= days).cast("int").alias("label"))


TEST_SHARE = 0.3
SPLIT_SEED = 42


def stratified_split(labels: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE,
                     strata: Sequence[str] = ("horizon_months", "label")) -> DataFrame:
    """Seeded split: within each stratum, the first round(share × n) rows of a
    hash order go to test. The order depends only on seed, stratum and id."""
    strata = list(strata)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in strata if c != "label"], F.col("asset_id"))
    keyed = labels.withColumn("_h", h)
    pos = row_positions(keyed, ["_h", "asset_id"], strata)
    sizes = labels.groupBy(*strata).agg(F.count(F.lit(1)).alias("_n"))
    j = pos.join(sizes, strata)
    test = F.col("position") < F.floor(F.col("_n") * F.lit(test_share) + F.lit(0.5))
    return j.select(*labels.columns, F.when(test, "test").otherwise("train").alias("part"))


def expanding_folds(labels: DataFrame, master: DataFrame, k: int = 3, horizon: int = 12) -> DataFrame:
    """Test blocks are the last k runs of floor(n / (k + 1)) rows in install order."""
    rows = (labels.where(F.col("horizon_months") == horizon).select("asset_id")
            .join(master.select("asset_id", "installed_at"), "asset_id"))
    pos = row_positions(rows, ["installed_at", "asset_id"])
    n = rows.count()
    s = n // (k + 1)
    parts = []
    for f in range(1, k + 1):
        start, stop = n - (k + 1 - f) * s, n - (k - f) * s
        role = F.when(F.col("position") < start, "train").otherwise("test")
        parts.append(pos.where(F.col("position") < stop).select(
            F.lit(f).alias("fold"), "asset_id", F.col("position").cast("bigint").alias("position"),
            role.alias("role")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kaplan_meier(survival: DataFrame, group: str = "asset_type", min_rows: int = 5) -> DataFrame:
    """Product-limit survival per group, at each distinct duration of the group."""
    s = survival.where(F.col(group).isNotNull())
    counts = s.groupBy(group, "duration_days").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("event") == 1).alias("deaths"))
    sizes = counts.groupBy(group).agg(F.sum("_n").alias("_size")).where(F.col("_size") >= min_rows)
    counts = counts.join(sizes.select(group), group)
    at_risk = running_totals(counts, ["duration_days"], ["_n"], [group], descending=True)
    at_risk = at_risk.withColumn("at_risk", F.col("cum__n")).drop("cum__n")
    factor = 1 - F.col("deaths") / F.col("at_risk")
    logged = at_risk.select("*", F.when(factor > 0, F.log(factor)).otherwise(F.lit(0.0)).alias("_log"),
                            (factor <= 0).cast("bigint").alias("_zero"))
    prod = running_totals(logged, ["duration_days"], ["_log", "_zero"], [group])
    survival_value = F.when(F.col("cum__zero") > 0, F.lit(0.0)).otherwise(F.exp(F.col("cum__log")))
    return prod.select(group, "duration_days", F.col("at_risk").cast("bigint").alias("at_risk"),
                       F.col("deaths").cast("bigint").alias("deaths"),
                       (F.col("_n") - F.col("deaths")).cast("bigint").alias("censored"),
                       survival_value.alias("survival"))


BAND_DEVIATIONS = 1.959964


def survival_bands(curves: DataFrame, group: str = "asset_type") -> DataFrame:
    """95% band around :func:`kaplan_meier` curves, from Greenwood's variance on the log-log scale.

    Before the first death the band is 1; where survival is 0 there is none.
    """
    alive = F.col("at_risk") - F.col("deaths")
    terms = curves.withColumn("_v", F.when(alive > 0, F.col("deaths") / (F.col("at_risk") * alive)).otherwise(0.0))
    summed = running_totals(terms, ["duration_days"], ["_v"], [group])
    s = F.col("survival")
    q = F.exp(BAND_DEVIATIONS * F.sqrt("cum__v") / F.abs(F.log(s)))
    inside = (s > 0) & (s < 1)
    return summed.select(group, "duration_days", "survival",
                         F.when(inside, F.pow(s, q)).when(s == 1, 1.0).alias("lower"),
                         F.when(inside, F.pow(s, 1 / q)).when(s == 1, 1.0).alias("upper"))


def curve_at_horizons(curves: DataFrame, group: str, time: str, value: str,
                      horizons: Sequence[int] = HORIZONS_MONTHS, default: float = 1.0) -> DataFrame:
    """Value of a step curve at the latest time <= 30 × months, per group and horizon."""
    h = F.explode(F.array(*[F.lit(m) for m in horizons])).alias("horizon_months")
    groups = curves.select(group).distinct().select(group, h)
    pts = curves.select(group, time, value, h).where(F.col(time) <= F.col("horizon_months") * DAYS_PER_MONTH)
    at = pts.groupBy(group, "horizon_months").agg(F.max_by(value, time).alias("_v"))
    return groups.join(at, [group, "horizon_months"], "left").select(
        group, F.col("horizon_months").cast("int").alias("horizon_months"),
        F.coalesce(F.col("_v"), F.lit(default)).alias(value))
