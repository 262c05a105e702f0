"""Cleaning, asset and chronic-analysis jobs over a folder of raw tables.

Each job takes ``(spark, source_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import assets as A
from faultline.operators import cleaning as C
from faultline.operators import features as FE
from faultline.plans.context import Pipeline


def clean_fault_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean fault events: parsed, validated, outliers and rejects set aside."""
    return Pipeline(spark, source_dir).clean_faults


def fault_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of rows failing a temporal check, with pipe-joined reasons."""
    return Pipeline(spark, source_dir).cleaning.rejects.select(
        "record_no", "asset_id", "installed_at", "started_at", "ended_at", "outage_minutes", "reasons")


def duration_outlier_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose log duration exceeds the robust median + 6 × scaled-MAD limit."""
    cl = Pipeline(spark, source_dir).cleaning
    return cl.outliers.select("record_no", "asset_id", "started_at", "outage_minutes",
                              F.lit(cl.rule.limit_minutes).alias("limit_minutes"))


def clean_asset_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """Never-failed assets with normalised ids, types and dates."""
    return Pipeline(spark, source_dir).register


def observation_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last clean fault start, span, and the two-year gate."""
    return C.observation_window_frame(Pipeline(spark, source_dir).clean_full)


def build_asset_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per asset with age, fault history and folded rare types."""
    return Pipeline(spark, source_dir).master


def survival_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Censored lifetimes per asset (install to first fault, else window end)."""
    return Pipeline(spark, source_dir).survival_base


def extreme_lifetimes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assets whose raw lifetime exceeds 60 years, before clipping."""
    p = Pipeline(spark, source_dir)
    return A.extreme_lifetimes(p.master, p.end)


def build_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-asset reliability features."""
    return Pipeline(spark, source_dir).features


def chronic_equipment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chronic level, Poisson repeat-failure odds, dominant cause and fault rate."""
    return Pipeline(spark, source_dir).chronic


def chronic_list(spark: SparkSession, source_dir: str, p: Pipeline | None = None) -> DataFrame:
    """Chronic assets (KRITIK, YUKSEK, ORTA) and their odds of four or more faults next year."""
    p = p or Pipeline(spark, source_dir)
    return FE.chronic_list(p.chronic)


def extract_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Voltage text, kV and kVA per asset from free-text ratings."""
    return Pipeline(spark, source_dir).ratings


def days_since_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from each register row's last maintenance to the window end."""
    p = Pipeline(spark, source_dir)
    return A.days_since_maintenance(p.register, p.end0)


def cause_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct causes per asset in order of first occurrence."""
    return FE.cause_history(Pipeline(spark, source_dir).clean_full)


def mtbf(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean of whole-day gaps between consecutive faults per asset."""
    return FE.mtbf(Pipeline(spark, source_dir).clean_full)


def point_in_time_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leak-free snapshot: features up to T = END0 − 180 d, label for (T, T + 365 d]."""
    p = Pipeline(spark, source_dir)
    return FE.point_in_time_snapshot(p.master, p.clean_full, p.end)


def yearly_fault_trend(spark: SparkSession, source_dir: str, p: Pipeline | None = None) -> DataFrame:
    """Clean faults and distinct assets per calendar year of fault start."""
    p = p or Pipeline(spark, source_dir)
    clean = p.clean_full
    return (clean.groupBy(F.year("started_at").alias("year"))
            .agg(F.count(F.lit(1)).alias("faults"), F.countDistinct("asset_id").alias("assets")))


def voltage_to_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict kV conversion of each distinct voltage text, with its row count."""
    from faultline.functions.numbers import strict_voltage_kv
    raw = Pipeline(spark, source_dir).raw_faults
    counts = raw.groupBy("component_voltage").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("component_voltage", strict_voltage_kv("component_voltage").alias("voltage_kv"), "rows")
