"""Column functions on literal rows, including odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faultline.functions.dates import days_between, parse_mixed_dates
from faultline.functions.numbers import first_number, parse_number, strict_voltage_kv
from faultline.functions.stats import exact_percentile_values, exact_percentiles, row_positions
from faultline.functions.text import clean_asset_type, normalize_id, normalize_register_id


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_parse_mixed_dates(spark):
    got = one_col(spark, ["1.2.2021 16:59", "07-01-2024 21:17:45", "2021-02-01 14:30:00",
                          "31.02.2021", None, "00.00.0000", "N/A", "", "  ", "45123,5",
                          "2021-13-01 08:00:00", " 5/6/2020 ", "1.2-2021", "3/8/2011 0:00:00",
                          "1.2.2021 24:00", "1.2.2021 10:00:60"], parse_mixed_dates)
    assert got == [dt.datetime(2021, 2, 1, 16, 59), dt.datetime(2024, 1, 7, 21, 17, 45),
                   dt.datetime(2021, 2, 1, 14, 30), None, None, None, None, None, None, None,
                   None, dt.datetime(2020, 6, 5), None, dt.datetime(2011, 8, 3), None, None]


def test_days_between_floors_elapsed_periods(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 1, 1, 23), dt.datetime(2021, 1, 2, 1)),
         (dt.datetime(2021, 1, 2, 1), dt.datetime(2021, 1, 2, 0)),
         (dt.datetime(2021, 1, 1, 0), dt.datetime(2021, 1, 3, 0))], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(days_between("a", "b")).collect()] == [0, -1, 2]


def test_ids_and_types(spark):
    assert one_col(spark, [" CBS12\t", "cbs7", "", None, "\t"], normalize_id) == \
        ["cbs12", "cbs7", None, None, None]
    assert one_col(spark, ["NaN", " nan ", "cbs1"], normalize_register_id) == [None, None, "cbs1"]
    assert one_col(spark, [" Trafo Arızaları", "Hat Ariza", " Pano ", "Direk", None], clean_asset_type) == \
        ["Trafo", "Hat", "Pano", "Direk", None]


def test_numbers(spark):
    assert one_col(spark, ["720000.0", " 12 ", "N/A", "45123,5", "1d", "NaN", None], parse_number) == \
        [720000.0, 12.0, None, None, None, None, None]
    assert one_col(spark, ["34,5 kV", "0.4kV", "bilinmiyor", "154kV", None], first_number) == \
        [34.0, 0.4, None, 154.0, None]
    assert one_col(spark, ["0.4kV", "34.5 KV", "34,5", "15.8", " 1 kV", None], strict_voltage_kv) == \
        [0.4, None, None, 15.8, 1.0, None]


@pytest.mark.parametrize("values", [[5.0], [1.0, 2.0], [60.0, 60.0, 60.0, 61.0],
                                    [3.0, 1.0, 2.0, 2.0, 9.0, 7.5, 7.5], [-1e308, 1e308, 0.1, 0.1 + 1e-12, 0.3]])
def test_exact_percentiles_match_numpy(spark, values):
    import numpy as np
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    probs = [0.0, 0.4, 0.5, 0.7, 0.9, 1.0]
    want = [float(np.quantile(values, q)) for q in probs]
    assert exact_percentile_values(df, "x", probs) == pytest.approx(want)
    row = exact_percentiles(df, "x", probs).first()
    assert list(row) == pytest.approx(want)


def test_grouped_percentiles_and_positions_ignore_partitioning(spark):
    rows = [("a" if i % 3 else None, float(i % 17)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(7)
    got = {r["g"]: r["p0.5"] for r in exact_percentiles(df, "x", [0.5], by=["g"]).collect()}
    import numpy as np
    for g in ("a", None):
        assert got[g] == pytest.approx(float(np.median([x for k, x in rows if k == g])))
    pos = row_positions(df.withColumn("id", F.monotonically_increasing_id()), ["x", "id"], ["g"])
    counts = pos.groupBy("g").agg(F.min("position"), F.max("position"), F.count("*")).collect()
    for r in counts:
        assert r[1] == 0 and r[2] == r[3] - 1
