"""Feature statistics for model selection: moments, Gram matrices, votes.

Each statistic is one aggregation over the rows (sums of products,
covariances); only the p × p result reaches the driver, where the small
linear algebra (inverse, lasso path) runs on matrices sized by the feature
count, not the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.stats import exact_percentiles
from faultline.functions.text import quoted

# Numeric candidates for failure models, in report order.
CANDIDATE_FEATURES = ["age_days", "fault_count", "faults_last_365d", "decay_index", "days_since_fault",
                      "log_customers", "stress", "voltage_kv", "kva"]
VIF_LIMIT = 10.0


def gram_matrix(df: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, int]:
    """Σ x xᵀ over rows (uncentred) and the row count, from one aggregation."""
    p = len(cols)
    exprs = [F.count(F.lit(1)).alias("_n")]
    for i in range(p):
        for j in range(i, p):
            exprs.append(F.sum(F.col(cols[i]).cast("double") * F.col(cols[j]).cast("double")).alias(f"g{i}_{j}"))
    row = df.agg(*exprs).first()
    g = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            v = row[f"g{i}_{j}"] or 0.0
            g[i, j] = g[j, i] = v
    return g, row["_n"]


def variance_inflation(spark: SparkSession, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """VIF_j = G_jj (G⁻¹)_jj of the uncentred Gram matrix; singular G passes everything."""
    g, _ = gram_matrix(df, cols)
    rows = []
    singular = np.linalg.matrix_rank(g) < len(cols)
    inv = None if singular else np.linalg.inv(g)
    for j, c in enumerate(cols):
        if inv is None:
            rows.append((c, None, True))
        else:
            vif = float(g[j, j] * inv[j, j])
            rows.append((c, vif, vif < VIF_LIMIT))
    return spark.createDataFrame(rows, "feature string, vif double, passes boolean")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair; NULL when a column is constant."""
    exprs = [F.stddev_samp(c).alias(f"sd{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            exprs.append(F.covar_samp(cols[i], cols[j]).alias(f"cv{i}_{j}"))
    agg = df.agg(*exprs)
    structs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            sd_a, sd_b = F.col(f"sd{i}"), F.col(f"sd{j}")
            ok = (sd_a > 0) & (sd_b > 0)
            if i == j:
                corr = F.when(ok, F.lit(1.0))
            else:
                lo, hi = min(i, j), max(i, j)
                corr = F.when(ok, F.col(f"cv{lo}_{hi}") / (sd_a * sd_b))
            structs.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                    corr.alias("corr")))
    return agg.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def long_features(df: DataFrame, cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Unpivot feature columns to (feature, value) rows next to ``keep`` columns."""
    structs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols]
    return df.select(*keep, F.explode(F.array(*structs)).alias("_f")).select(*keep, "_f.*")


def standardize(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, dict]:
    """Centre and scale by the population standard deviation; constant columns become 0."""
    row = df.agg(*[F.avg(quoted(c)).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(quoted(c)).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    stats = {c: (row[f"m{i}"] or 0.0, row[f"s{i}"] or 0.0) for i, c in enumerate(cols)}
    out = df.select(*[c for c in df.columns if c not in cols],
                    *[((F.col(quoted(c)) - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0)).alias(c)
                      for c, (m, s) in stats.items()])
    return out, stats


def impute_median(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, dict]:
    """Fill NULLs with each column's exact median (0 for a column with no values)."""
    long = long_features(df, cols, [])
    med = {r["feature"]: r["m"] for r in
           exact_percentiles(long, "value", [0.5], by=["feature"], names=["m"]).collect()}
    fills = {c: (med.get(c) if med.get(c) is not None else 0.0) for c in cols}
    return df.select(*[F.coalesce(F.col(c), F.lit(fills[c])).alias(c) if c in cols else F.col(c)
                       for c in df.columns]), fills


def impute(df: DataFrame, strategies: dict[str, str | tuple[str, float]]) -> DataFrame:
    """Fill missing numbers (NULL or NaN) per column by 'zero', 'mean', 'median' or ('value', number).

    A column without any number gets 0 for its mean or median. Other columns stay.
    """
    unknown = {c: s for c, s in strategies.items() if s not in ("zero", "mean", "median") and not (isinstance(s, tuple) and s[0] == "value")}
    if unknown:
        raise ValueError(f"unknown fill strategies: {unknown}")
    known = df.select(*[F.when(~F.isnan(F.col(c).cast("double")), F.col(c)).alias(c) if c in strategies else F.col(c) for c in df.columns])
    fills = {c: float(s[1]) if isinstance(s, tuple) else 0.0 for c, s in strategies.items()}
    means = [c for c, s in strategies.items() if s == "mean"]
    if means:
        fills |= {c: v or 0.0 for c, v in known.agg(*[F.avg(c).alias(c) for c in means]).first().asDict().items()}
    medians = [c for c, s in strategies.items() if s == "median"]
    if medians:
        fills |= impute_median(known, medians)[1]
    return known.fillna(fills)


def fold_rare_by_share(df: DataFrame, cols: Sequence[str], share: float = 0.02,
                       other: str = "Other") -> DataFrame:
    """Values below ``share`` of a column's non-NULL rows become ``other``."""
    out = df
    for c in cols:
        counts = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias(f"_n_{c}"))
        total = counts.agg(F.sum(f"_n_{c}").alias(f"_t_{c}"))
        counts = counts.withColumn("_k", F.lit(1)).join(total.withColumn("_k", F.lit(1)), "_k").drop("_k")
        out = out.join(counts, c, "left")
        out = out.withColumn(c, F.when(F.col(f"_n_{c}") < F.lit(share) * F.col(f"_t_{c}"), F.lit(other))
                             .otherwise(F.col(c))).drop(f"_n_{c}", f"_t_{c}")
    return out


def dummy_encode(df: DataFrame, cols: Sequence[str], sep: str = "_", levels: dict[str, Sequence[str]] | None = None) -> tuple[DataFrame, list]:
    """One 0/1 double column per level, the first level in sort order left out; NULL is all zeros.

    ``levels`` names the levels of a column; without it they are its distinct
    values. Read new columns by :func:`quoted` names, as levels may hold dots.
    """
    new = {}
    for c in cols:
        found = (levels or {}).get(c) or [r[0] for r in df.where(F.col(c).isNotNull()).select(c).distinct().collect()]
        new |= {f"{c}{sep}{level}": F.coalesce((F.col(c) == F.lit(level)).cast("double"), F.lit(0.0)) for level in sorted(found)[1:]}
    return df.select("*", *[column.alias(name) for name, column in new.items()]), list(new)


def constant_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sample std of each column; dropped when 0 or undefined, Cox-dropped when <= 0.001."""
    agg = df.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"s{i}").alias("std"),
                        (F.col(f"s{i}").isNull() | (F.col(f"s{i}") == 0)).alias("dropped"),
                        (F.col(f"s{i}").isNull() | (F.col(f"s{i}") <= 0.001)).alias("cox_dropped"))
               for i, c in enumerate(cols)]
    return agg.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")
