"""Cleaning, asset and chronic jobs against their reference SQL."""

import pytest

from compare import frames_equal
from faultline.plans import core_jobs, core_sql

JOBS = ["clean_fault_log", "fault_rejects", "duration_outlier_rejects", "clean_asset_register",
        "observation_window", "build_asset_master", "survival_base", "extreme_lifetimes",
        "build_feature_table", "chronic_equipment_report", "chronic_list", "extract_ratings",
        "days_since_maintenance", "cause_history", "mtbf", "point_in_time_snapshot",
        "yearly_fault_trend", "voltage_to_number"]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, sf001, job):
    ok, msg = frames_equal(getattr(core_jobs, job)(spark, sf001), sf001,
                           getattr(core_sql, job.upper() + "_SQL"))
    assert ok, msg


@pytest.mark.parametrize("job", ["clean_fault_log", "build_asset_master", "chronic_equipment_report",
                                 "build_feature_table", "mtbf", "cause_history"])
def test_job_matches_sql_on_odd_rows(spark, odd, job):
    ok, msg = frames_equal(getattr(core_jobs, job)(spark, odd), odd,
                           getattr(core_sql, job.upper() + "_SQL"))
    assert ok, msg
