"""Jobs that build on each other compute what they share once."""

from pyspark.sql import functions as F

from faultline.operators import cleaning
from faultline.plans import model_jobs, pipeline_jobs


def test_monthly_refresh_cleans_the_faults_once(spark, sf0001, monkeypatch, tmp_path):
    clean, calls = cleaning.clean_fault_log, []
    monkeypatch.setattr(cleaning, "clean_fault_log", lambda raw: calls.append(1) or clean(raw))
    monkeypatch.setattr(pipeline_jobs, "shared_work_dir", lambda spark, name: str(tmp_path / name))
    # The fits have tests of their own.
    monkeypatch.setattr(model_jobs, "ensemble_pof", lambda p: p.survival_base.select(
        "asset_id", *[F.lit(0.1).alias(f"pof_{m}m") for m in (12, 36, 60)]))
    stages = {r["stage"]: r["rows"] for r in pipeline_jobs.monthly_risk_refresh(spark, sf0001).collect()}
    assert len(stages) == 12 and stages["ensemble_pof"] == stages["survival_base"] > 0
    assert len(calls) == 1


def test_leakage_audit_cleans_the_faults_once(spark, sf0001, monkeypatch):
    clean, calls = cleaning.clean_fault_log, []
    monkeypatch.setattr(cleaning, "clean_fault_log", lambda raw: calls.append(1) or clean(raw))
    assert model_jobs.leakage_audit(spark, sf0001).count() >= 3
    assert len(calls) == 1
