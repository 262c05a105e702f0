"""Model fitting jobs: selection votes, survival models, classifiers, PoF ensemble."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.literals import ts_lit
from faultline.functions.text import quoted
from faultline.operators import evaluation as EV
from faultline.operators import features as FE
from faultline.operators import models as M
from faultline.operators import risk as R
from faultline.operators import selection as SEL
from faultline.operators import survival as SV
from faultline.operators.forest import forest_survival
from faultline.plans.context import Pipeline
from faultline.session import concurrently, materialize

log = logging.getLogger(__name__)

# Covariates of the reported Cox and Weibull fits.
RATING_COVARIATES = ["voltage_kv", "kva"]
# Features hidden from the classifiers because they encode the outcome.
LEAKY_FEATURES = ["days_since_fault", "faults_last_365d", "decay_index", "fault_count", "log_customers"]
CLASSIFIER_FEATURES = ["season_sin", "season_cos", "stress", "voltage_kv", "kva"]
# Features kept whatever the votes, unless constant.
FORCED_FEATURES = ["age_days", "voltage_kv", "maintenance_count", "days_since_fault", "fault_count",
                   "decay_index", "chronic_trend", "season_sin", "season_cos"]
MIN_HORIZON_ROWS = 50
# Features of the point-in-time snapshots.
SNAPSHOT_FEATURES = ["age_days", "past_faults", "mtbf_days", "recency_days"]
HORIZON_WEIGHTS = R.ENSEMBLE_WEIGHTS


def _rated_lifetimes(p: Pipeline) -> DataFrame:
    r = p.ratings.select("asset_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in RATING_COVARIATES])
    return p.survival_base.join(r, "asset_id", "left").na.fill(0.0, RATING_COVARIATES)


def cox_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Penalised Cox fit on voltage and kVA with hazard ratios and Wald p-values."""
    p = Pipeline(spark, source_dir)
    fit, _, c = SV.cox_model(_rated_lifetimes(p), RATING_COVARIATES, spark)
    log.info("cox training concordance %s over %s pairs", c["c_index"], c["pairs"])
    return fit.summary(spark)


def weibull_aft(spark: SparkSession, source_dir: str) -> DataFrame:
    """Penalised Weibull AFT fit: intercept, coefficients, shape and concordance."""
    out, _, _ = SV.weibull_model(_rated_lifetimes(Pipeline(spark, source_dir)), RATING_COVARIATES, spark)
    return out


def horizon_classifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two boosted-tree classifiers per horizon; mean failure probability per asset."""
    p = Pipeline(spark, source_dir)
    fits = _horizon_fits(p)
    _log_quality(p, fits)
    return _horizon_probabilities(p, fits)


def _horizon_fits(p: Pipeline) -> dict[int, tuple[DataFrame, list]]:
    """Per horizon with enough labels: the split rows with their features, and the fitted classifiers."""
    split = materialize(EV.stratified_split(EV.horizon_labels(p.survival_base)).join(p.model_table.drop("event", "duration_days"), "asset_id"))
    sizes = {r["horizon_months"]: r["count"] for r in split.groupBy("horizon_months").count().collect()}
    rows = {h: split.where(F.col("horizon_months") == h) for h in EV.HORIZONS_MONTHS if sizes.get(h, 0) >= MIN_HORIZON_ROWS}
    fitted = concurrently({h: lambda r=r: M.fit_boosters(r.where("part = 'train'"), CLASSIFIER_FEATURES, "label")
                           for h, r in rows.items()})
    return {h: (rows[h], fitted[h]) for h in rows}


def _horizon_probabilities(p: Pipeline, fits: dict[int, tuple[DataFrame, list]]) -> DataFrame:
    out = spark_empty(p.spark, "asset_id string, horizon_months int, p double")
    for h, (_, models) in fits.items():
        out = out.unionByName(M.booster_probability(models, p.model_table, CLASSIFIER_FEATURES)
                              .select("asset_id", F.lit(h).alias("horizon_months"), "p"))
    return out


MIN_TYPE_TEST_ROWS = 10
QUALITY_COLUMNS = "horizon_months int, measure string, model int, asset_type string, rows bigint, auc double"


def _holdout_quality(p: Pipeline, fits: dict[int, tuple[DataFrame, list]]) -> DataFrame:
    """AUC on the held-out rows per horizon and model, and per asset type for the first model."""
    scored = spark_empty(p.spark, "horizon_months int, model int, asset_type string, label int, p double")
    for h, (rows, models) in fits.items():
        for i, model in enumerate(models, 1):
            scored = scored.unionByName(M.booster_probability([model], rows.where("part = 'test'"), CLASSIFIER_FEATURES).select(
                F.lit(h).alias("horizon_months"), F.lit(i).alias("model"), "asset_type", "label", "p"))
    scored = materialize(scored)
    whole = EV.roc_auc(scored, "p", "label", ["horizon_months", "model"]).select(
        "horizon_months", F.lit("holdout").alias("measure"), "model", F.lit(None).cast("string").alias("asset_type"), "rows", "auc")
    typed = EV.roc_auc(scored.where("model = 1 and asset_type is not null"), "p", "label", ["horizon_months", "model", "asset_type"])
    return whole.unionByName(typed.where((F.col("rows") > MIN_TYPE_TEST_ROWS) & F.col("auc").isNotNull()).select(
        "horizon_months", F.lit("type").alias("measure"), "model", "asset_type", "rows", "auc"))


def _log_quality(p: Pipeline, fits: dict[int, tuple[DataFrame, list]]) -> None:
    for r in _holdout_quality(p, fits).collect():
        log.info("holdout AUC horizon=%s model=%s type=%s auc=%s", r["horizon_months"], r["model"], r["asset_type"], r["auc"])


def _backtest(p: Pipeline, horizon: int) -> tuple[int, float]:
    """Test rows behind, and mean of, the first classifier's AUC over blocks that follow their training rows in time."""
    labels = EV.horizon_labels(p.survival_base, [horizon])
    folds = materialize(EV.expanding_folds(labels, p.master, horizon=horizon).join(labels.select("asset_id", "label"), "asset_id")
                        .join(p.model_table.select("asset_id", *CLASSIFIER_FEATURES), "asset_id"))

    def fold(f: int):
        rows = folds.where(F.col("fold") == f)
        train, test = rows.where("role = 'train'"), rows.where("role = 'test'")
        if train.select("label").distinct().count() < 2:
            return None
        models = M.fit_boosters(train, CLASSIFIER_FEATURES, "label", M.BOOSTER_SETTINGS[:1])
        return EV.roc_auc(M.booster_probability(models, test, CLASSIFIER_FEATURES), "p", "label").first()

    used = [r for r in concurrently({f: lambda f=f: fold(f) for f in (1, 2, 3)}).values() if r and r["auc"] is not None]
    return sum(r["rows"] for r in used), float(np.mean([r["auc"] for r in used])) if used else 0.0


def classifier_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdout AUC per horizon, model and asset type, and a backtest in time for each horizon."""
    p = Pipeline(spark, source_dir)
    fits = _horizon_fits(p)
    tests = concurrently({h: lambda h=h: _backtest(p, h) for h in fits})
    rows = [(h, "backtest", 1, None, n, auc) for h, (n, auc) in tests.items()]
    return _holdout_quality(p, fits).unionByName(spark.createDataFrame(rows, QUALITY_COLUMNS))


def walk_forward_validation(spark: SparkSession, source_dir: str, windows: int = 4) -> DataFrame:
    """Learn from one year's snapshot and predict the next year, over successive years.

    The snapshot as of a year before the cut-off is labelled by the faults up to
    the cut-off, so neither model nor scores use a later fault.
    """
    p = Pipeline(spark, source_dir)
    cuts = [p.end0 - dt.timedelta(days=365 * k) for k in range(1, windows + 2)]
    data = materialize(FE.snapshots(p.master, p.clean_full, cuts).select(
        "cutoff", "asset_id", "label", *[F.col(c).cast("double").alias(c) for c in SNAPSHOT_FEATURES]))

    def scores(test: dt.datetime, train: dt.datetime) -> DataFrame | None:
        past = data.where(F.col("cutoff") == ts_lit(train))
        if past.select("label").distinct().count() < 2:
            return None
        std, stats = SEL.standardize(past, SNAPSHOT_FEATURES)
        b0, w = M.logistic_irls(std, SNAPSHOT_FEATURES, "label")
        eta = sum((F.lit(float(b / stats[c][1])) * (F.col(c) - F.lit(stats[c][0]))
                   for c, b in zip(SNAPSHOT_FEATURES, w) if stats[c][1] > 0), F.lit(b0))
        return data.where(F.col("cutoff") == ts_lit(test)).select("cutoff", "label", eta.alias("score"))

    scored = spark_empty(spark, "cutoff timestamp_ntz, label int, score double")
    for part in concurrently({k: lambda k=k: scores(cuts[k], cuts[k + 1]) for k in range(windows)}).values():
        scored = scored if part is None else scored.unionByName(part)
    scored = materialize(scored)
    sizes = data.groupBy("cutoff").agg(F.count(F.lit(1)).alias("n"), F.sum("label").cast("long").alias("positives"))
    known = {r["cutoff"]: (r["n"], r["positives"]) for r in sizes.collect()}
    base = spark.createDataFrame([(t, known.get(before, (0, 0))[0], *known.get(t, (0, 0))) for t, before in zip(cuts, cuts[1:])],
                                 "cutoff timestamp_ntz, train_assets bigint, test_assets bigint, positives bigint")
    auc = EV.roc_auc(scored, "score", "label", ["cutoff"]).select("cutoff", "auc")
    precision = EV.average_precision(scored, "score", "label", ["cutoff"])
    return base.join(auc, "cutoff", "left").join(precision, "cutoff", "left").select(
        *base.columns, "auc", F.when(F.col("auc").isNotNull(), F.col("ap")).alias("average_precision"))


def spark_empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def second_window_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forward-looking classifier on the point-in-time snapshot."""
    p = Pipeline(spark, source_dir)
    snap = FE.point_in_time_snapshot(p.master, p.clean_full, p.end)
    feats = SNAPSHOT_FEATURES
    split = EV.stratified_split(snap.select("asset_id", "label"), strata=["label"])
    data = split.join(snap.select("asset_id", *feats), "asset_id")
    std, _ = SEL.standardize(data.select("asset_id", "label", "part", *[F.col(c).cast("double").alias(c)
                                                                        for c in feats]), feats)
    b0, w = M.logistic_irls(std.where(F.col("part") == "train"), feats, "label")
    eta = F.lit(b0)
    for c, v in zip(feats, w):
        eta = eta + F.col(c) * F.lit(float(v))
    scored = std.select("asset_id", "label", "part", (1 / (1 + F.exp(-eta))).alias("pof"))
    test = scored.where(F.col("part") == "test")
    auc = EV.roc_auc(test, "pof", "label").first()
    ap = EV.average_precision(test, "pof", "label").first()
    log.info("second window test auc=%s ap=%s positives=%s total=%s",
             auc["auc"] if auc else None, ap["ap"] if ap else None,
             auc["positives"] if auc else 0, auc["rows"] if auc else 0)
    return scored


def temporal_cv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expanding-window CV of a boosted classifier at 12 months: AUC and AP per fold."""
    p = Pipeline(spark, source_dir)
    labels = EV.horizon_labels(p.survival_base)
    folds = EV.expanding_folds(labels, p.master)
    table = p.model_table
    lab12 = labels.where(F.col("horizon_months") == 12).select("asset_id", "label")
    rows = []
    for f in (1, 2, 3):
        fold = folds.where(F.col("fold") == f).join(lab12, "asset_id").join(table, "asset_id")
        train = fold.where(F.col("role") == "train")
        test = fold.where(F.col("role") == "test")
        n_train, n_test = train.count(), test.count()
        models = M.fit_boosters(train, CLASSIFIER_FEATURES, "label", M.BOOSTER_SETTINGS[:1])
        scored = M.booster_probability(models, test, CLASSIFIER_FEATURES)
        auc = EV.roc_auc(scored, "p", "label").first()
        ap = EV.average_precision(scored, "p", "label").first()
        a = auc["auc"] if auc else None
        rows.append((f, n_train, n_test, a, ap["ap"] if (ap and a is not None) else None))
    aucs = [r[3] for r in rows if r[3] is not None]
    aps = [r[4] for r in rows if r[4] is not None]
    summary = (0, None, None, float(np.mean(aucs)) if aucs else 0.0, float(np.mean(aps)) if aps else 0.0,
               float(np.std(aucs)) if aucs else None, float(np.std(aps)) if aps else None)
    data = [(f, tr, te, a, ap, None, None) for f, tr, te, a, ap in rows] + [summary]
    return spark.createDataFrame(data, "fold int, train_rows bigint, test_rows bigint, auc double, "
                                       "ap double, auc_std double, ap_std double")


def _standard_candidates(p: Pipeline):
    c = p.candidates
    std, stats = SEL.standardize(c, SEL.CANDIDATE_FEATURES)
    return std, stats


def _lasso_coefficients(p: Pipeline) -> dict[str, float]:
    std, _ = _standard_candidates(p)
    _, _, w = M.lasso_cv(std, SEL.CANDIDATE_FEATURES, "event")
    return {c: float(v) for c, v in zip(SEL.CANDIDATE_FEATURES, w)}


def lasso_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """5-fold cross-validated lasso of the event on standardised candidates."""
    rows = [(c, v, v != 0) for c, v in _lasso_coefficients(Pipeline(spark, source_dir)).items()]
    return spark.createDataFrame(rows, "feature string, coef double, selected boolean")


def _elimination_ranks(p: Pipeline) -> dict[str, int]:
    types = [r[0] for r in p.master.where("asset_type is not null").select("asset_type").distinct().collect()]
    coded, names = SEL.dummy_encode(p.candidates.withColumnRenamed("asset_type", "type"), ["type"], levels={"type": types})
    cols = SEL.CANDIDATE_FEATURES + names
    std, _ = SEL.standardize(coded.select("asset_id", "event", *map(quoted, cols)), cols)
    return M.recursive_elimination(std, cols, "event")


def recursive_elimination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eliminate features by smallest |coefficient| of L2 logistic regression down to 15."""
    rows = [(c, int(rank), rank == 1) for c, rank in _elimination_ranks(Pipeline(spark, source_dir)).items()]
    return spark.createDataFrame(rows, "feature string, rank int, selected boolean")


def _consensus(p: Pipeline) -> list[tuple]:
    """Votes, score and verdict of every candidate; the three selections run side by side."""
    candidates = p.candidates
    votes = concurrently({
        "vif": lambda: {r["feature"]: r["passes"] for r in SEL.variance_inflation(p.spark, candidates, SEL.CANDIDATE_FEATURES).collect()},
        "lasso": lambda: _lasso_coefficients(p), "rfe": lambda: _elimination_ranks(p)})
    spread = candidates.agg(*[F.stddev_samp(c).alias(c) for c in SEL.CANDIDATE_FEATURES]).first()
    rows = []
    for c in SEL.CANDIDATE_FEATURES:
        v, la, rf = int(bool(votes["vif"][c])), int(votes["lasso"][c] != 0), int(votes["rfe"][c] == 1)
        score = 2 * la + 2 * rf + v
        rows.append((c, v, la, rf, score, score >= 3 or (c in FORCED_FEATURES and bool(spread[c]))))
    return rows


def feature_consensus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Votes from VIF, lasso and elimination, plus the forced-keep list."""
    return spark.createDataFrame(_consensus(Pipeline(spark, source_dir)),
                                 "feature string, vif_vote int, lasso_vote int, rfe_vote int, score int, kept boolean")


def _kept_features(p: Pipeline) -> list[str]:
    return [r[0] for r in _consensus(p) if r[-1]]


def leakage_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features that leak the label: correlation, single-feature AUC or top tree importance."""
    from faultline.plans import evaluation_jobs as EJ
    p = Pipeline(spark, source_dir)
    c = p.candidates
    corr = {r["column_a"]: r["corr"] for r in EJ.correlation_matrix(spark, source_dir, p)
            .where(F.col("column_b") == "event").collect()}
    long = SEL.long_features(c, SEL.CANDIDATE_FEATURES, ["event"])
    auc = {r["feature"]: r["auc"] for r in EV.roc_auc(long, "value", "event", ["feature"]).collect()}
    models = M.fit_boosters(c, SEL.CANDIDATE_FEATURES, "event",
                            [dict(maxIter=50, maxDepth=3, stepSize=0.1, subsamplingRate=1.0)])
    imp = models[0].model.featureImportances.toArray()
    order = sorted(range(len(imp)), key=lambda i: (-imp[i], SEL.CANDIDATE_FEATURES[i]))
    tree_rank = {SEL.CANDIDATE_FEATURES[i]: k + 1 for k, i in enumerate(order)}
    rows = []
    for f in SEL.CANDIDATE_FEATURES:
        ac = abs(corr[f]) if corr.get(f) is not None else None
        a = auc.get(f)
        am = max(a, 1 - a) if a is not None else None
        tr = tree_rank[f]
        if (ac is not None and ac > 0.5) or (am is not None and am > 0.85) or tr <= 3:
            rows.append((f, ac, am, tr if tr <= 5 else None))
    return spark.createDataFrame(rows, "feature string, abs_corr double, auc_max double, tree_rank int")


def model_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survival labels with features, trend, folded and dummy-coded categories, sanitised, selected."""
    p = Pipeline(spark, source_dir)
    from faultline.plans.evaluation_jobs import asset_categories
    table = p.model_table.join(p.trend, "asset_id", "left").na.fill(0, ["chronic_trend"])
    cats = asset_categories(p).select("asset_id", "brand", "voltage_class")
    j = table.join(cats, "asset_id", "left")
    j = SEL.fold_rare_by_share(j, ["asset_type", "brand", "voltage_class"])
    j, dummies = SEL.dummy_encode(j, ["asset_type", "brand", "voltage_class"])
    extra = [c for c in ["chronic_trend", "season_sin", "season_cos"] if c in j.columns]
    cols = list(dict.fromkeys(_kept_features(p) + extra + dummies))

    def sane(c: str):
        """Missing and infinite values become 0."""
        v = F.col(quoted(c)).cast("double")
        return F.when(F.abs(v) < float("inf"), v).otherwise(0.0)

    return j.select("asset_id", "event", "duration_days", *[sane(c).alias(c) for c in cols])


#: Errors of a fit itself; anything else, such as a lost executor, ends the run.
FIT_ERRORS = (np.linalg.LinAlgError, ArithmeticError)


def _fitted(name: str, fit: Callable):
    """The fit's result, or None where the data allow none."""
    try:
        return fit()
    except FIT_ERRORS as error:
        log.warning("%s fit failed: %s", name, error)
        return None


def _wide(values: DataFrame, value: str, months: Sequence[int], prefix: str) -> DataFrame:
    return values.groupBy("asset_id").agg(*[F.max(F.when(F.col("horizon_months") == m, F.col(value))).alias(f"{prefix}{m}") for m in months])


def ensemble_pof(p: Pipeline, months: Sequence[int] = EV.HORIZONS_MONTHS, models: Sequence[str] = tuple(HORIZON_WEIGHTS),
                 cox_alone: bool = False) -> DataFrame:
    """``pof_<m>m`` per survival-base asset from the weighted hazards of all models.

    The models are fitted at the same time on one stored table. Weights of the
    chosen ``models`` add up to 1, and one that can't be fitted adds nothing. With
    ``cox_alone``, Cox has the full weight where no other model could be fitted.
    The classifiers ('ml') only speak at their own horizons.
    """
    kept = [c for c in _kept_features(p) if c in p.model_table.columns]
    std, stats = SEL.standardize(p.model_table, kept)
    live = [c for c in kept if stats[c][1] > 0]

    def cox():
        fit = SV.fit_cox(std, live)
        return fit, _breslow(std, live, fit.coef, [30 * m for m in months])

    fits = dict.fromkeys(HORIZON_WEIGHTS) | concurrently({name: fit for name, fit in {
        "cox": lambda: _fitted("cox", cox), "weibull": lambda: _fitted("weibull", lambda: SV.fit_weibull(std, live)),
        "rsf": lambda: _fitted("forest", lambda: _wide(forest_survival(p.model_table, kept, months), "survival", months, "_rsf")),
        "ml": lambda: _fitted("classifiers", lambda: _horizon_fits(p))}.items() if name in models})
    frame, survival = std, {}
    if fits["cox"]:
        fit, base = fits["cox"]
        risk = F.exp(SV._linear(live, fit.coef))
        survival["cox"] = {m: F.exp(-F.lit(base[30 * m]) * risk) for m in months}
    if fits["weibull"]:
        survival["weibull"] = {m: F.exp(-_weibull_h(fits["weibull"], live, 30 * m)) for m in months}
    if fits["rsf"]:
        frame = frame.join(fits["rsf"], "asset_id", "left")
        survival["rsf"] = {m: F.col(f"_rsf{m}") for m in months}
    if fits["ml"]:
        _log_quality(p, fits["ml"])
        frame = frame.join(_wide(_horizon_probabilities(p, fits["ml"]), "p", months, "_ml"), "asset_id", "left")
        survival["ml"] = {m: 1 - F.col(f"_ml{m}") for m in months}
    weights = {name: HORIZON_WEIGHTS[name] / sum(HORIZON_WEIGHTS[m] for m in models) for name in models}
    if cox_alone and set(survival) == {"cox"}:
        weights["cox"] = 1.0
    hazard = {m: sum((F.lit(weights[name]) * F.coalesce(F.when(s[m].isNotNull(), R.hazard_from_survival(s[m])), F.lit(0.0))
                      for name, s in survival.items()), F.lit(0.0)) for m in months}
    return frame.select("asset_id", *[(1 - F.exp(-hazard[m])).alias(f"pof_{m}m") for m in months])


def fit_failure_probability(spark: SparkSession, source_dir: str, p: Pipeline | None = None) -> DataFrame:
    """12/36/60-month PoF from the hazard-scale ensemble of Cox, Weibull, forest and boosters."""
    p = p or Pipeline(spark, source_dir)
    out = materialize(ensemble_pof(p)).join(p.trend, "asset_id", "left")
    out = out.withColumn("chronic_trend", F.coalesce(F.col("chronic_trend"), F.lit(0)).cast("bigint"))
    out = out.withColumn("health_score", R.health_score(F.col("pof_12m")))
    return out.select("asset_id", "pof_12m", "pof_36m", "pof_60m", "chronic_trend", "health_score",
                      R.health_class(F.col("health_score")).alias("health_class"))


def _breslow(df: DataFrame, cols, beta, times) -> dict:
    """Breslow cumulative baseline hazard at each of ``times`` (latest event time <= t)."""
    w = F.exp(SV._linear(cols, beta))
    rows = df.groupBy("duration_days").agg(F.sum(w).alias("s0"), F.count_if(F.col("event") == 1).alias("d")) \
        .orderBy(F.col("duration_days").desc()).collect()
    risk, steps = 0.0, []
    for r in rows:
        risk += r["s0"]
        if r["d"]:
            steps.append((r["duration_days"], r["d"] / risk))
    steps.sort()
    out = {}
    for t in times:
        out[t] = float(sum(h for d, h in steps if d <= t))
    return out


def _weibull_h(fit: SV.WeibullFit, cols, t_days: float | Column) -> Column:
    """Cumulative hazard after ``t_days``, a number or a column."""
    mu = F.lit(fit.intercept) + SV._linear(cols, fit.coef)
    return F.pow((t_days if isinstance(t_days, Column) else F.lit(float(t_days))) / F.exp(mu), F.lit(fit.shape))



def survival_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random survival forest PoF at 12, 36 and 60 months for every survival-base asset."""
    p = Pipeline(spark, source_dir)
    table = p.model_table
    feats = [c for c in table.columns if c not in ("asset_id", "asset_type", "event", "duration_days")]
    forest = forest_survival(table, feats, EV.HORIZONS_MONTHS)
    out = materialize(forest.select("asset_id", "horizon_months", "survival",
                                          (1 - F.col("survival")).alias("pof")))
    scored = out.where(F.col("horizon_months") == 12).join(table.select("asset_id", "duration_days", "event"),
                                                           "asset_id")
    c = EV.concordance(scored, "pof", "duration_days", "event").first()
    log.info("forest training concordance %s", c["c_index"] if c else None)
    return out


SHAP_SAMPLE = 1000


def shap_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean |tree-SHAP| per feature of the 12-month booster on a seeded sample of 1000 assets."""
    from pyspark.sql import Window

    from faultline.operators.shap import booster_trees, shap_values
    p = Pipeline(spark, source_dir)
    table = p.model_table
    split = EV.stratified_split(EV.horizon_labels(p.survival_base)).where(F.col("horizon_months") == 12)
    train = split.where(F.col("part") == "train").join(table, "asset_id")
    (booster,) = M.fit_boosters(train, CLASSIFIER_FEATURES, "label", M.BOOSTER_SETTINGS[:1])
    trees, weights = booster_trees(spark, booster.model)
    # A seeded sample: the first 1000 assets in a hash order of (seed, asset id).
    sample = table.orderBy(F.xxhash64(F.lit(M.SEED), F.col("asset_id")), "asset_id").limit(SHAP_SAMPLE)
    rows, inputs = booster.inputs(sample, CLASSIFIER_FEATURES)
    read = rows.select("asset_id", *[F.col(i).alias(c) for i, c in zip(inputs, CLASSIFIER_FEATURES)])
    sv = shap_values(read, CLASSIFIER_FEATURES, trees, weights)
    imp = sv.groupBy("feature").agg(F.avg(F.abs("shap")).alias("importance"))
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return imp.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"))
