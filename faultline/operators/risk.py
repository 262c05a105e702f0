"""Supplied scores, consequence of failure (CoF) and risk classes.

Quantile cut points are exact distributed order statistics returned to the
driver as a handful of numbers; classing is then a column expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.stats import counted_percentiles, exact_percentile_values, exact_percentiles
from faultline.functions.text import normalize_id
from faultline.session import materialize

POF_KINDS = ("pof_12m", "static_pof")
COF_KIND = "cof"
# Sources of a supplied 12-month PoF, in report column order.
POF_SOURCES = ["cox", "rsf", "ensemble", "ml", "consultant"]

# Base financial cost of a failure by asset type; any other type costs DEFAULT_COST.
BASE_COST = {"Trafo": 50000.0, "Pano": 25000.0, "Ayırıcı": 15000.0, "Hat": 10000.0,
             "Sigorta": 5000.0, "Direk": 3000.0}
DEFAULT_COST = 5000.0
# Voltage multipliers: above 30 kV ×2.0, above 1 kV ×1.5, else ×1.0.
HIGH_KV, MID_KV = 30.0, 1.0
URBAN_MV_FACTOR = 1.5
COF_WEIGHTS = (0.7, 0.3)

# Hazard-scale ensemble weights per model.
ENSEMBLE_WEIGHTS = {"cox": 0.10, "weibull": 0.15, "rsf": 0.25, "ml": 0.50}
SURVIVAL_CLIP = (1e-6, 0.999999)


def score_validity(kind: Column, score: Column) -> Column:
    """NULL when valid, else the reason the score is rejected."""
    return (F.when(score.isNull(), "null").when(F.isnan(score), "nan")
            .when(kind.isin(*POF_KINDS) & ((score < 0) | (score > 1)), "out_of_range")
            .when((kind == COF_KIND) & (score < 0), "out_of_range"))


def valid_scores(raw: DataFrame) -> DataFrame:
    """Supplied scores with a known asset id and a value that their kind allows."""
    rows = raw.select(normalize_id("asset_ref").alias("asset_id"), "score_kind", "source",
                      "score", "delivered_at")
    return rows.where(F.col("asset_id").isNotNull()
                      & score_validity(F.col("score_kind"), F.col("score")).isNull())


def conform_supplied_scores(raw: DataFrame) -> DataFrame:
    """One valid, latest score per (asset, kind, source); ties go to the larger score."""
    picked = valid_scores(raw).groupBy("asset_id", "score_kind", "source").agg(
        F.max_by(F.struct("score", "delivered_at"), F.struct("delivered_at", "score")).alias("_p"))
    return picked.select("asset_id", "score_kind", "source", "_p.score", "_p.delivered_at")


def invalid_score_counts(raw: DataFrame) -> DataFrame:
    reason = score_validity(F.col("score_kind"), F.col("score"))
    return (raw.where(reason.isNotNull()).groupBy("score_kind", reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("rows")))


def latest_by_kind(conformed: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Per asset and kind, the latest score over all sources (ties: larger score)."""
    picked = conformed.where(F.col("score_kind").isin(*kinds)).groupBy("asset_id").agg(
        *[F.max_by(F.col("score"), F.when(F.col("score_kind") == k,
                                          F.struct("delivered_at", "score"))).alias(k)
          for k in kinds])
    return picked


def quantile_classes(value: Column, cuts: Sequence[float | None], labels: Sequence[str],
                     inclusive_upper: bool, default: str) -> Column:
    """Bucket ``value`` by ascending ``cuts``.

    ``inclusive_upper``: value <= cut[i] gets labels[i] (first match), else the
    last label. Otherwise: value >= cut[i] from the top gets labels[i+1].
    """
    if inclusive_upper:
        expr = None
        for cut, label in zip(cuts, labels):
            cond = value <= F.lit(cut)
            expr = F.when(cond, label) if expr is None else expr.when(cond, label)
        return expr.when(value.isNotNull(), labels[-1]).otherwise(default)
    expr = None
    for cut, label in reversed(list(zip(cuts, labels[1:]))):
        cond = value >= F.lit(cut)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(labels[0]) if expr is not None else F.lit(labels[0])


def supplied_score_risk(conformed: DataFrame, master: DataFrame) -> tuple[DataFrame, list]:
    """Risk = supplied PoF × supplied CoF with quantile tiers (exact p50/p80/p95)."""
    scores = latest_by_kind(conformed, ["pof_12m", "cof", "static_pof"])
    both = scores.where(F.col("pof_12m").isNotNull() & F.col("cof").isNotNull()).select(
        "asset_id", F.col("pof_12m").alias("pof"), "cof", "static_pof",
        (F.col("pof_12m") * F.col("cof")).alias("risk"))
    cuts = exact_percentile_values(both, "risk", [0.5, 0.8, 0.95])
    tier = quantile_classes(F.col("risk"), cuts, ["Düşük", "Orta", "Yüksek", "Kritik"],
                            inclusive_upper=True, default="Bilinmiyor")
    out = both.join(master.select("asset_id", "asset_type"), "asset_id", "left").select(
        "asset_id", "asset_type", "pof", "cof", "static_pof", "risk", tier.alias("risk_tier"))
    return out, cuts


def risk_by_type(risk: DataFrame) -> DataFrame:
    stats = risk.groupBy("asset_type").agg(F.count(F.lit(1)).alias("assets"),
                                          F.avg("risk").alias("mean_risk"))
    med = exact_percentiles(risk, "risk", [0.5], by=["asset_type"], names=["median_risk"])
    return stats.join(med, stats["asset_type"].eqNullSafe(med["asset_type"]), "left").select(
        stats["asset_type"], "assets", "mean_risk", "median_risk")


def prediction_matrix(conformed: DataFrame, sources: Sequence[str] = POF_SOURCES) -> DataFrame:
    pof = conformed.where(F.col("score_kind") == "pof_12m")
    return pof.groupBy("asset_id").agg(
        *[F.max(F.when(F.col("source") == s, F.col("score"))).alias(f"pof_{s}") for s in sources])


def hazard_from_survival(s: Column) -> Column:
    lo, hi = SURVIVAL_CLIP
    return -F.log(F.least(F.greatest(s, F.lit(lo)), F.lit(hi)))


def health_score(pof: Column) -> Column:
    raw = F.lit(100.0) * F.exp(F.lit(-2.0) * pof)
    return F.bround(F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0)), 1)


def health_class(score: Column) -> Column:
    return (F.when(score >= 80, "Excellent").when(score >= 60, "Good").when(score >= 40, "Moderate")
            .when(score.isNotNull(), "Critical").otherwise("Unknown"))


def supplied_hazard_ensemble(conformed: DataFrame) -> DataFrame:
    """Ensemble PoF on the hazard scale from supplied cox, rsf and ml scores."""
    sources = ["cox", "rsf", "ml"]
    pof = conformed.where((F.col("score_kind") == "pof_12m") & F.col("source").isin(*sources))
    wide = pof.groupBy("asset_id").agg(
        *[F.max(F.when(F.col("source") == s, F.col("score"))).alias(s) for s in sources])
    hazard = sum((F.coalesce(F.lit(ENSEMBLE_WEIGHTS[s]) * hazard_from_survival(1 - F.col(s)), F.lit(0.0))
                  for s in sources), F.lit(0.0))
    used = sum((F.col(s).isNotNull().cast("int") for s in sources), F.lit(0))
    out = wide.select("asset_id", hazard.alias("hazard"), used.alias("models_used"))
    out = out.withColumn("pof_12m", 1 - F.exp(-F.col("hazard")))
    out = out.withColumn("health_score", health_score(F.col("pof_12m")))
    return out.select("asset_id", "hazard", "pof_12m", "models_used", "health_score",
                      health_class(F.col("health_score")).alias("health_class"))


# --- consequence of failure ---------------------------------------------------

def repair_time(counts: DataFrame) -> DataFrame:
    """Exact median outage minutes per type, plus the fleet median (type NULL).

    ``counts`` holds the clean faults as ``n`` by ``asset_type`` and ``outage_minutes``.
    """
    per_type = exact_percentiles(counts.where("asset_type is not null"), "outage_minutes", [0.5], by=["asset_type"],
                                 names=["repair_minutes"], count_name="faults", weight="n")
    (median,) = counted_percentiles(counts, F.col("outage_minutes"), F.col("n"), [0.5])
    fleet = counts.agg(F.sum("n").alias("faults")).where("faults is not null")
    return per_type.select("asset_type", "faults", "repair_minutes").unionByName(
        fleet.select(F.lit(None).cast("string").alias("asset_type"), "faults", F.lit(median).cast("double").alias("repair_minutes")))


def financial_consequence(master: DataFrame, ratings: DataFrame) -> DataFrame:
    cost_map = F.create_map(*[x for k, v in BASE_COST.items() for x in (F.lit(k), F.lit(v))])
    j = master.select("asset_id", "asset_type").join(ratings.select("asset_id", "voltage_kv"),
                                                     "asset_id", "left")
    base = F.coalesce(F.try_element_at(cost_map, F.col("asset_type")), F.lit(DEFAULT_COST))
    kv = F.col("voltage_kv")
    mult = F.when(kv > HIGH_KV, 2.0).when(kv > MID_KV, 1.5).otherwise(1.0)
    return j.select("asset_id", "asset_type", "voltage_kv", base.alias("base_cost"),
                    mult.alias("multiplier"), (base * mult).alias("financial"))


def operational_consequence(master: DataFrame, activity: DataFrame, repair: DataFrame) -> DataFrame:
    urban = activity.select("asset_id", F.col("urban_mv").alias("_urban_mv"))
    typed = repair.where(F.col("asset_type").isNotNull()).select(
        "asset_type", F.col("repair_minutes").alias("_type_minutes"))
    fleet = repair.where(F.col("asset_type").isNull()).select(
        F.col("repair_minutes").alias("_fleet_minutes"), F.lit(1).alias("_k"))
    j = (master.select("asset_id", "asset_type", "customers").join(urban, "asset_id", "left")
         .join(typed, "asset_type", "left").withColumn("_k", F.lit(1))
         .join(F.broadcast(fleet), "_k", "left"))
    c = F.col("customers")
    customers_used = F.greatest(F.lit(1.0), F.when(c.isNull() | (c < 0), F.lit(0.0)).otherwise(c))
    minutes = F.coalesce(F.col("_type_minutes"), F.col("_fleet_minutes"))
    factor = F.when(F.coalesce(F.col("_urban_mv"), F.lit(0.0)) > 0, URBAN_MV_FACTOR).otherwise(1.0)
    return j.select("asset_id", customers_used.alias("customers_used"),
                    minutes.alias("repair_minutes"), factor.alias("urban_factor"),
                    (customers_used * minutes * factor).alias("operational"))


def _scaled(value: Column, lo, hi) -> Column:
    if lo is None or hi is None or lo == hi:
        return F.lit(1.0)
    return 1 + 99 * (value - F.lit(lo)) / F.lit(hi - lo)


def cof_score(financial: DataFrame, operational: DataFrame) -> DataFrame:
    # The scales need all assets before the first score.
    j = materialize(financial.select("asset_id", "financial").join(operational.select("asset_id", "operational"), "asset_id"))
    log_op = F.log1p("operational")
    b = j.agg(F.min(log_op), F.max(log_op), F.min("financial"), F.max("financial")).first()
    op_scaled = _scaled(log_op, b[0], b[1])
    fin_scaled = _scaled(F.col("financial"), b[2], b[3])
    w_op, w_fin = COF_WEIGHTS
    return j.select("asset_id", "financial", "operational", op_scaled.alias("op_scaled"),
                    fin_scaled.alias("fin_scaled"),
                    (F.lit(w_op) * op_scaled + F.lit(w_fin) * fin_scaled).alias("cof"))


RISK_LABELS = ["Low", "Medium", "High", "Critical"]
RISK_PROBS = [0.4, 0.7, 0.9]


def risk_class(risk: Column, cuts: Sequence[float | None]) -> Column:
    """>= p90 Critical, >= p70 High, >= p40 Medium, else Low (NULL risk too)."""
    if any(c is None for c in cuts):
        return F.lit("Low")
    return quantile_classes(risk, cuts, RISK_LABELS, inclusive_upper=False, default="Low")


def consequence_risk(master: DataFrame, cof: DataFrame, conformed: DataFrame,
                     approx_accuracy: int | None = None) -> tuple[DataFrame, list]:
    pof = conformed.where((F.col("score_kind") == "pof_12m") & (F.col("source") == "ensemble")) \
        .select("asset_id", F.col("score").alias("pof_12m"))
    j = (master.select("asset_id", "asset_type", "customers").join(pof, "asset_id", "left")
         .join(cof.select("asset_id", "financial", "operational", "cof"), "asset_id", "left"))
    j = materialize(j.withColumn("risk", F.col("pof_12m") * F.col("cof")))
    if approx_accuracy:
        row = j.agg(F.percentile_approx("risk", RISK_PROBS, approx_accuracy)).first()
        cuts = list(row[0]) if row[0] is not None else [None] * 3
    else:
        cuts = exact_percentile_values(j, "risk", RISK_PROBS)
    out = j.select("asset_id", "asset_type", "customers", "pof_12m", "financial", "operational",
                   "cof", "risk", risk_class(F.col("risk"), cuts).alias("risk_class"))
    return out, cuts
