"""Score evaluation, survival curves, labels, splits and feature statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.operators import evaluation as EV
from faultline.operators import risk as R
from faultline.operators import selection as SEL
from faultline.plans.context import Pipeline


def _pof_joined(p: Pipeline) -> DataFrame:
    """Supplied 12-month PoF scores joined to the censored lifetimes."""
    pof = R.conform_supplied_scores(p.raw_scores).where(F.col("score_kind") == "pof_12m")
    return pof.select("asset_id", "source", "score").join(
        p.survival_base.select("asset_id", "asset_type", "event", "duration_days"), "asset_id")


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact ROC AUC of each supplied PoF source against the failure event."""
    return EV.roc_auc(_pof_joined(Pipeline(spark, source_dir)), "score", "event", ["source"])


def average_precision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average precision of each supplied PoF source."""
    return EV.average_precision(_pof_joined(Pipeline(spark, source_dir)), "score", "event", ["source"])


def auc_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """AUC per source and asset type with more than 10 rows and both outcomes."""
    j = _pof_joined(Pipeline(spark, source_dir)).where(F.col("asset_type").isNotNull())
    a = EV.roc_auc(j, "score", "event", ["source", "asset_type"])
    return a.where((F.col("rows") > 10) & F.col("auc").isNotNull()).select(
        "source", "asset_type", "rows", "auc")


def concordance_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Harrell's concordance of each supplied PoF source with the lifetimes."""
    return EV.concordance(_pof_joined(Pipeline(spark, source_dir)), "score", "duration_days", "event",
                          ["source"])


def horizon_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure labels at 12, 36 and 60 months."""
    return EV.horizon_labels(Pipeline(spark, source_dir).survival_base)


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded 70/30 split within each horizon and label."""
    return EV.stratified_split(EV.horizon_labels(Pipeline(spark, source_dir).survival_base))


def expanding_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three expanding-window folds over the 12-month labels in install order."""
    p = Pipeline(spark, source_dir)
    return EV.expanding_folds(EV.horizon_labels(p.survival_base), p.master)


def kaplan_meier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kaplan–Meier survival curve per asset type."""
    return EV.kaplan_meier(Pipeline(spark, source_dir).survival_base)


def km_horizon_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each type's Kaplan–Meier survival, PoF and hazard at 12, 36 and 60 months."""
    km = EV.kaplan_meier(Pipeline(spark, source_dir).survival_base)
    at = EV.curve_at_horizons(km, "asset_type", "duration_days", "survival")
    return at.select("asset_type", "horizon_months", "survival", (1 - F.col("survival")).alias("pof"),
                     R.hazard_from_survival(F.col("survival")).alias("hazard"))


def _candidates(p: Pipeline) -> DataFrame:
    return p.candidates


def variance_inflation(spark: SparkSession, source_dir: str) -> DataFrame:
    """VIF of each candidate feature (uncentred, no intercept)."""
    p = Pipeline(spark, source_dir)
    return SEL.variance_inflation(spark, p.candidates, SEL.CANDIDATE_FEATURES)


def correlation_matrix(spark: SparkSession, source_dir: str, p: Pipeline | None = None) -> DataFrame:
    """Pearson correlation of candidates, lifetime and event."""
    p = p or Pipeline(spark, source_dir)
    c = p.candidates
    cols = SEL.CANDIDATE_FEATURES + ["duration_days", "event"]
    return SEL.correlation_matrix(c.select(*[F.col(x).cast("double").alias(x) for x in cols]), cols)


def leakage_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidates whose |correlation with the event| exceeds 0.5."""
    corr = correlation_matrix(spark, source_dir)
    hits = corr.where((F.col("column_b") == "event") & F.col("column_a").isin(*SEL.CANDIDATE_FEATURES)
                      & (F.abs("corr") > 0.5))
    ranked = hits.select(F.col("column_a").alias("feature"), F.abs("corr").alias("abs_corr"))
    w = Window.orderBy(F.col("abs_corr").desc(), F.col("feature"))
    return ranked.select("feature", "abs_corr", F.row_number().over(w).cast("int").alias("rank"))


def leakage_single_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidates that alone separate failed from never-failed assets (AUC > 0.85 either way)."""
    c = Pipeline(spark, source_dir).candidates
    long = SEL.long_features(c, SEL.CANDIDATE_FEATURES, ["event"])
    auc = EV.roc_auc(long, "value", "event", ["feature"])
    hits = auc.select("feature", "auc", F.greatest("auc", 1 - F.col("auc")).alias("auc_max")) \
        .where(F.col("auc_max") > 0.85)
    w = Window.orderBy(F.col("auc_max").desc(), F.col("feature"))
    return hits.select("feature", "auc", "auc_max", F.row_number().over(w).cast("int").alias("rank"))


def drop_constant_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which numeric feature columns are constant and would be dropped."""
    f = Pipeline(spark, source_dir).features
    numeric = [c for c, t in f.dtypes if c != "asset_id" and t in ("bigint", "int", "double")]
    return SEL.constant_columns(f, numeric)


def impute_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register attributes with NULLs filled by the column's exact median."""
    reg = Pipeline(spark, source_dir).register.select(
        "asset_id", "maintenance_count", "days_since_maintenance", "kva")
    out, _ = SEL.impute_median(reg, ["maintenance_count", "days_since_maintenance", "kva"])
    return out


def fold_rare_by_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brand and voltage class with rare values (< 2% of rows) folded into 'Other'."""
    reg = Pipeline(spark, source_dir).register.select("asset_id", "brand", "voltage_class")
    return SEL.fold_rare_by_share(reg, ["brand", "voltage_class"]).select("asset_id", "brand", "voltage_class")


def dummy_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """0/1 columns per asset type, brand and voltage class level (first level left out)."""
    p = Pipeline(spark, source_dir)
    attrs = asset_categories(p)
    out, _ = SEL.dummy_encode(attrs, ["asset_type", "brand", "voltage_class"])
    return out


def asset_categories(p: Pipeline) -> DataFrame:
    """Per master asset: type, and the most frequent brand and voltage class of its rows."""
    fault = p.clean_full.groupBy("asset_id").agg(F.mode("brand", True).alias("_fb"),
                                                 F.mode("voltage_level", True).alias("_fv"))
    reg = p.register.groupBy("asset_id").agg(F.mode("brand", True).alias("_rb"),
                                             F.mode("voltage_class", True).alias("_rv"))
    j = p.master.select("asset_id", "asset_type", "fault_count").join(fault, "asset_id", "left") \
        .join(reg, "asset_id", "left")
    faulted = F.col("fault_count") > 0
    return j.select("asset_id", "asset_type",
                    F.when(faulted, F.col("_fb")).otherwise(F.col("_rb")).alias("brand"),
                    F.when(faulted, F.col("_fv")).otherwise(F.col("_rv")).alias("voltage_class"))


def _ranked_importances(spark: SparkSession, source_dir: str) -> DataFrame:
    r = Pipeline(spark, source_dir).raw_rankings
    w = Window.partitionBy("ranking").orderBy(F.col("importance").desc(), F.col("feature"))
    return r.select("ranking", "feature", "importance", F.row_number().over(w).cast("int").alias("rank"))


def select_by_importance(spark: SparkSession, source_dir: str, top_k: int | None = None) -> DataFrame:
    """Per ranking: the top k features, or (default) those with importance >= 0.01."""
    r = _ranked_importances(spark, source_dir)
    cond = F.col("rank") <= top_k if top_k else F.col("importance") >= 0.01
    return r.where(cond).select("ranking", "feature", "importance", "rank")


def top_importances(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 15 most important features of each ranking."""
    r = _ranked_importances(spark, source_dir)
    return r.where(F.col("rank") <= 15).select("ranking", "rank", "feature", "importance")


def compare_importances(spark: SparkSession, source_dir: str, ranking_a: str = "forest_permutation",
                        ranking_b: str = "shap_mean_abs", top: int = 15) -> DataFrame:
    """Top features of two rankings aligned, each scaled to its maximum, ordered by their mean."""
    r = _ranked_importances(spark, source_dir).where(F.col("rank") <= top)
    a = r.where(F.col("ranking") == ranking_a).select("feature", F.col("importance").alias("imp_a"))
    b = r.where(F.col("ranking") == ranking_b).select("feature", F.col("importance").alias("imp_b"))
    j = a.join(b, "feature", "full").select(
        "feature", F.coalesce("imp_a", F.lit(0.0)).alias("imp_a"), F.coalesce("imp_b", F.lit(0.0)).alias("imp_b"))
    mx = Window.partitionBy(F.lit(1))
    scaled = j.select("feature", "imp_a", "imp_b",
                      F.coalesce(F.try_divide(F.col("imp_a"), F.max("imp_a").over(mx)), F.lit(0.0)).alias("scaled_a"),
                      F.coalesce(F.try_divide(F.col("imp_b"), F.max("imp_b").over(mx)), F.lit(0.0)).alias("scaled_b"))
    scaled = scaled.withColumn("mean_scaled", (F.col("scaled_a") + F.col("scaled_b")) / 2)
    w = Window.orderBy(F.col("mean_scaled").desc(), F.col("feature"))
    return scaled.select("*", F.row_number().over(w).cast("int").alias("rank"))
