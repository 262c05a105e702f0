"""How often the fault log is read, and what assets take from their earliest faults."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faultline.functions.numbers import parse_number
from faultline.operators import features as FE


def test_zero_coordinates_stay_and_ties_go_to_the_earlier_extract(spark):
    day = dt.datetime(2024, 5, 1)
    rows = [("a", day, 1, day + dt.timedelta(2), 5.0, 6.0), ("a", day, 1, day + dt.timedelta(1), 0.0, None),
            ("a", day - dt.timedelta(9), 0, day, None, 7.0), ("b", day, 2, day, None, 8.0)]
    faults = spark.createDataFrame(rows, "asset_id string, started_at timestamp_ntz, record_no long, extracted_at timestamp_ntz, "
                                         "coord_x double, coord_y double")
    found = faults.groupBy("asset_id").agg(*FE.location_measures())
    assert sorted(map(tuple, found.collect())) == [("a", 0.0, None), ("b", None, None)]


def test_numbers_with_white_space_around(spark):
    texts = [" 12.5\t", "\n7\n", "1 2", " ", "3e2\r\n", "NaN", "5d", "\v4.\f"]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", parse_number("t").alias("n"))
    assert [r["n"] for r in got.orderBy(F.col("i")).collect()] == [12.5, 7.0, None, None, 300.0, None, None, 4.0]
