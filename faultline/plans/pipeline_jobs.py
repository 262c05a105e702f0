"""Whole-run jobs: incremental upsert, resumable monthly refresh, report pack."""

from __future__ import annotations

import hashlib
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import __version__
from faultline.functions.stats import exact_percentiles
from faultline.operators import reports as RP
from faultline.operators.cleaning import WindowTooShort, observation_window_frame
from faultline.operators.features import chronic_list
from faultline.plans import quality_jobs
from faultline.plans.context import Pipeline
from faultline.plans.model_jobs import ensemble_pof
from faultline.session import materialize, shared_work_dir
from faultline.sources.tables import SCHEMAS, read_table, table_path
from faultline.sources.releases import exists, publish
from faultline.streaming.upsert import apply_extracts

log = logging.getLogger(__name__)


def _source_key(spark: SparkSession, source_dir: str, tables=("fault_log", "asset_register", "score_feed",
                                                              "feature_rankings")) -> str:
    """Stable key of the library's version, a source folder and its input files (names, sizes, times)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [__version__, os.path.abspath(source_dir) if "://" not in source_dir else source_dir]
    for t in tables:
        path = jvm.org.apache.hadoop.fs.Path(table_path(source_dir, t))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            for st in fs.listStatus(path):
                parts.append(f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def incremental_fault_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fault table keyed by ticket, latest extract winning, resumable between extracts."""
    table_dir = shared_work_dir(spark, f"fault_table/{_source_key(spark, source_dir, ('fault_log',))}")
    return apply_extracts(spark, read_table(spark, source_dir, "fault_log"), table_dir)


class MissingTable(FileNotFoundError):
    """A required stage table was found in none of its candidate locations."""


def scan_first_available(spark: SparkSession, candidates, schema=None, required: bool = True,
                         fmt: str = "parquet") -> DataFrame:
    """Read the first existing table among ``candidates``.

    A missing required table raises :class:`MissingTable`; a missing optional
    one yields an empty table with ``schema``.
    """
    for path in candidates:
        if exists(spark, path):
            reader = spark.read.schema(schema) if schema is not None else spark.read
            if fmt == "csv":
                return reader.option("header", True).csv(path)
            return reader.format(fmt).load(path)
    if required:
        raise MissingTable(f"none of {list(candidates)} exists")
    return spark.createDataFrame([], schema)


def scan_first_available_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk inputs from the first present stage table: a risk master, features, or the raw log."""
    # Stage tables carry their own schema; the raw log is checked against its declared one.
    stages = [os.path.join(source_dir, name) for name in ("risk_equipment_master", "features")]
    if any(exists(spark, path) for path in stages):
        return scan_first_available(spark, stages)
    return scan_first_available(spark, [table_path(source_dir, "fault_log")], SCHEMAS["fault_log"])


# --- tables published together ------------------------------------------------------

def stage_table_root(spark: SparkSession, source_dir: str) -> str:
    """Where the stage tables of a source folder are published."""
    return shared_work_dir(spark, "stage_tables/" + hashlib.sha1(source_dir.encode()).hexdigest()[:16])


def publish_stage_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cleaning, asset, feature and chronic tables of one run and publish them together.

    Read them with ``releases.read_published``. If clean faults span under two
    years, the run fails and the tables published before stay current.
    """
    p = Pipeline(spark, source_dir, require_window=True)
    if not p.window.passes:
        raise WindowTooShort("there are no clean faults")
    outliers = p.cleaning.outliers.select("record_no", "asset_id", "started_at", "outage_minutes",
                                          F.lit(p.cleaning.rule.limit_minutes).alias("limit_minutes"))
    rejects = p.cleaning.rejects.select("record_no", "asset_id", "installed_at", "started_at", "ended_at", "outage_minutes", "reasons")
    rows = publish(spark, stage_table_root(spark, source_dir), {
        "missingness_report": quality_jobs.missingness_report(spark, source_dir),
        "clean_fault_log": p.clean_faults, "fault_rejects": rejects, "duration_outlier_rejects": outliers,
        "observation_window": observation_window_frame(p.clean_full), "clean_asset_register": p.register,
        "build_asset_master": p.master, "survival_base": p.survival_base, "build_feature_table": p.features,
        "chronic_equipment_report": p.chronic, "chronic_list": chronic_list(p.chronic)})
    return spark.createDataFrame(list(rows.items()), "stage string, rows bigint")


# --- resumable monthly run -------------------------------------------------------

def _stage(spark: SparkSession, run_dir: str, name: str, build) -> DataFrame:
    """Write a stage table once; a rerun after a stop reuses stages already committed."""
    path = os.path.join(run_dir, name)
    marker = os.path.join(path, "_SUCCESS")
    if not exists(spark, marker):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def monthly_risk_refresh(spark: SparkSession, source_dir: str, with_models: bool = True) -> DataFrame:
    """The monthly full run; each stage is committed to the shared work folder.

    Stages whose table is already committed for the same inputs are skipped,
    so a run stopped midway resumes where it stopped. Returns one row per
    stage with its row count and location.
    """
    from faultline.plans import model_jobs
    p = Pipeline(spark, source_dir, require_window=True)
    run_dir = shared_work_dir(spark, f"monthly_refresh/{_source_key(spark, source_dir)}")
    stages = [
        ("clean_faults", lambda: p.clean_faults),
        ("fault_rejects", lambda: p.cleaning.rejects),
        ("duration_outliers", lambda: p.cleaning.outliers.select(
            "record_no", "asset_id", "started_at", "outage_minutes")),
        ("asset_register", lambda: p.register),
        ("asset_master", lambda: p.master),
        ("survival_base", lambda: p.survival_base),
        ("features", lambda: p.features),
        ("risk_equipment_master", lambda: p.chronic),
        ("chronic_list", lambda: p.chronic.where(F.col("chronic_level").isin("KRITIK", "YUKSEK", "ORTA"))),
        ("risk_scores", lambda: p.risk),
    ]
    if with_models:
        stages.append(("ensemble_pof", lambda: model_jobs.fit_failure_probability(spark, source_dir, p)))
    stages.append(("action_lists", lambda: RP.action_lists(
        spark.read.parquet(os.path.join(run_dir, "risk_scores")),
        spark.read.parquet(os.path.join(run_dir, "risk_equipment_master")))))
    rows = []
    for name, build in stages:
        df = _stage(spark, run_dir, name, build)
        rows.append((name, df.count(), os.path.join(run_dir, name)))
    return spark.createDataFrame(rows, "stage string, rows bigint, path string")


# --- report pack -----------------------------------------------------------------

POF_REPORT_MONTHS = (3, 6, 12, 24)


def pof_histograms(spark: SparkSession, source_dir: str, bins: int = 50, p: Pipeline | None = None) -> DataFrame:
    """50-bin histograms and medians of ensemble PoF at 3, 6, 12 and 24 months.

    The ensemble is that of the survival models, which speak at any horizon;
    where the others can't be fitted, Cox stands alone.
    """
    p = p or Pipeline(spark, source_dir)
    wide = materialize(ensemble_pof(p, POF_REPORT_MONTHS, ("cox", "weibull", "rsf"), cox_alone=True))
    pof = wide.select("asset_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("horizon_months"), F.col(f"pof_{m}m").alias("pof"))
        for m in POF_REPORT_MONTHS])).alias("_h")).select("asset_id", "_h.*")
    med = exact_percentiles(pof, "pof", [0.5], by=["horizon_months"], names=["median"])
    out = None
    for m in POF_REPORT_MONTHS:
        h = RP.histogram(pof.where(F.col("horizon_months") == m), "pof", bins, spark) \
            .withColumn("horizon_months", F.lit(m))
        out = h if out is None else out.unionByName(h)
    return out.join(med, "horizon_months", "left").select("horizon_months", "bin", "lower", "upper",
                                                          "assets", "median")


def deliverables_report_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the tables behind the management workbook and slides; return their index.

    All tables come from one :class:`Pipeline`, so what they share is computed once.
    """
    from faultline.plans import core_jobs, evaluation_jobs, risk_jobs
    p = Pipeline(spark, source_dir)
    out_dir = shared_work_dir(spark, f"deliverables/{_source_key(spark, source_dir)}")
    tables = {
        "fleet_kpis": risk_jobs.fleet_kpis, "chronic_kpis": risk_jobs.chronic_kpis,
        "chronic_distribution": risk_jobs.chronic_distribution,
        "type_distribution": risk_jobs.type_distribution, "health_histogram": risk_jobs.health_histogram,
        "pof_histograms": pof_histograms, "top_risk": risk_jobs.top_risk, "top_pof": risk_jobs.top_pof,
        "prediction_matrix": risk_jobs.prediction_matrix, "risk_quadrants": risk_jobs.risk_quadrants,
        "top_importances": lambda spark, source_dir, p: evaluation_jobs.top_importances(spark, source_dir),
        "yearly_fault_trend": core_jobs.yearly_fault_trend,
        "chronic_list": core_jobs.chronic_list,
    }
    rows = []
    for name, job in tables.items():
        df = _stage(spark, out_dir, name, lambda job=job: job(spark, source_dir, p=p))
        rows.append((name, df.count(), os.path.join(out_dir, name)))
    return spark.createDataFrame(rows, "table string, rows bigint, path string")

