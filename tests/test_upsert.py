"""The incremental fault table against a direct latest-row selection."""

import datetime as dt
import os
import tempfile

from faultline.streaming.upsert import apply_extracts


def _rows():
    t = [dt.datetime(2024, m, 3) for m in (1, 2, 3)]
    # ticket 1 corrected in a later extract; ticket 2 loaded twice in one extract
    return [(1, "old", t[0]), (1, "new", t[2]), (2, "x", t[1]), (2, "x", t[1]), (3, None, t[0])]


def test_batches_and_reapplication_agree(spark):
    df = spark.createDataFrame(_rows(), "record_no bigint, ended_at string, extracted_at timestamp_ntz")
    base = tempfile.mkdtemp(prefix="upsert-")
    one = apply_extracts(spark, df, os.path.join(base, "a"))
    per_extract = apply_extracts(spark, df, os.path.join(base, "b"), extracts_per_batch=1)
    again = apply_extracts(spark, df, os.path.join(base, "b"), extracts_per_batch=1)
    as_set = lambda d: sorted(tuple(r) for r in d.collect())
    assert as_set(one) == as_set(per_extract) == as_set(again)
    assert {r["record_no"]: r["ended_at"] for r in one.collect()} == {1: "new", 2: "x", 3: None}
