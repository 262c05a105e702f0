"""The streamed state against one batch run over the same rows, across a stop and a restart."""

import os
import tempfile

from pyspark.sql import functions as F

from faultline.operators import cleaning as C
from faultline.sources.tables import read_table
from faultline.streaming.fault_stream import REJECT_COLUMNS, run_fault_stream

CLEAN = ["record_no", "asset_id", "started_at", "outage_minutes", "extracted_at"]


def rows(df):
    return sorted(map(str, df.collect()))


def test_stream_equals_batch_after_a_restart(spark, sf0001):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, state = os.path.join(base, "landing"), os.path.join(base, "state")
    faults = read_table(spark, sf0001, "fault_log")
    # The first rows seem to be in minutes: made-up durations that a whole export in milliseconds would not have.
    early = faults.limit(40).withColumn("duration_raw", F.lit("61"))
    late = faults.where(F.year("extracted_at") >= 2022).repartition(3)
    early.coalesce(1).write.parquet(os.path.join(landing, "a"))
    first = run_fault_stream(spark, landing, state)
    assert first.cleaning().limits.divisor == 1
    late.write.parquet(os.path.join(landing, "b"))
    got = run_fault_stream(spark, landing, state, max_files_per_trigger=2)
    assert len(run_fault_stream(spark, landing, state).batches) == 3
    batch = C.clean_fault_log(spark.read.schema(faults.schema).parquet(os.path.join(landing, "a"), os.path.join(landing, "b")))
    assert got.cleaning().limits == batch.limits and batch.limits.divisor == 60000
    assert rows(got.rejects()) == rows(batch.rejects.select(*REJECT_COLUMNS))
    assert rows(got.cleaning().clean.select(*CLEAN)) == rows(batch.clean.select(*CLEAN))


def test_before_the_first_extract(spark):
    from faultline.streaming.fault_stream import FaultState
    empty = FaultState(spark, tempfile.mkdtemp(prefix="stream-"))
    assert empty.cleaning() is None and empty.rejects().columns == REJECT_COLUMNS and empty.rejects().count() == 0
