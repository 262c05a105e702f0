"""Network reports against their reference SQL, hand-worked rows and their laws."""

import pytest
from faultline.operators import evaluation as EV
from faultline.operators import selection as SEL
from faultline.sources.tables import normalize_column_names


def test_band_by_hand(spark):
    lives = spark.createDataFrame([(i, "Pano", 5 + 5 * (i > 0), int(i == 0)) for i in range(5)], "asset_id long, asset_type string, duration_days long, event int")
    first = EV.survival_bands(EV.kaplan_meier(lives)).where("duration_days = 5").first()
    assert (first["survival"], first["lower"], first["upper"]) == pytest.approx((0.8, 0.2038, 0.9692), abs=1e-4)


def test_fills_and_headers(spark):
    df = spark.createDataFrame([(1.0, None, 2.0), (None, float("nan"), 4.0), (3.0, None, None)], "a double, b double, c double")
    got = SEL.impute(df, {"a": "median", "b": "mean", "c": ("value", 9.0)}).collect()
    assert [tuple(r) for r in got] == [(1, 0, 2), (2, 0, 4), (3, 0, 9)]
    with pytest.raises(ValueError):
        SEL.impute(df, {"a": "most_frequent"})
    named = normalize_column_names(df.toDF(" CBS  ID\t", "ok_name", " A.b\n c "))
    assert named.columns == ["CBS_ID", "ok_name", "A.b_c"] and normalize_column_names(named).columns == named.columns
