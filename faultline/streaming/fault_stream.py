"""Keep clean faults, their quarantine and derived views current while extracts stream in.

Fault extracts land as Parquet files in a folder. Each micro-batch parses its own
rows and stores three things in a new folder: the typed rows, their counts by
duration, and the rows that fail a temporal check. A small record then adds the
folder to the state, so a batch that is replayed after a stop is taken once.

What is clean depends on the whole table: on the duration unit, the outlier limit
and the latest start. All of these follow from the merged counts, whatever the
order of arrival, so a batch costs what it brings and late rows count like others.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.dates import month_start
from faultline.functions.literals import midnight_of, ts_lit
from faultline.operators import cleaning as C
from faultline.operators.features import CHRONIC_WINDOW_DAYS, chronic_level_5
from faultline.session import materialize, unique_name
from faultline.sources.releases import put_record, records
from faultline.sources.tables import FAULT_LOG_SCHEMA

TYPED_COLUMNS = ["record_no", "asset_id", "asset_type", "installed_at", "started_at", "ended_at", "duration_value",
                 "cause", "extracted_at"]
REJECT_COLUMNS = ["record_no", "asset_id", "installed_at", "started_at", "ended_at", "outage_minutes", "reasons", "extracted_at"]


def chronic_levels(clean: DataFrame, end: dt.datetime | None) -> DataFrame:
    """Chronic level per asset with clean faults, relative to the latest clean start ``end``."""
    since = ts_lit(midnight_of(end) - dt.timedelta(days=CHRONIC_WINDOW_DAYS) if end else None)
    g = clean.groupBy("asset_id").agg(F.count_if(F.col("started_at") >= since).alias("faults_last_365d"),
                                      F.max("started_at").alias("last_fault_at"))
    return g.select("asset_id", "faults_last_365d", chronic_level_5(F.col("faults_last_365d")).alias("chronic_level"),
                    "last_fault_at")


def monthly_fault_counts(clean: DataFrame) -> DataFrame:
    """Faults, outage minutes and assets per month of the fault's start and asset type."""
    return clean.groupBy(month_start("started_at").alias("month"), "asset_type").agg(
        F.count(F.lit(1)).alias("faults"), F.sum("outage_minutes").alias("outage_minutes"),
        F.countDistinct("asset_id").alias("assets"))


@dataclass
class FaultState:
    """Everything received so far, read from the folders that are recorded."""
    spark: SparkSession
    folder: str

    def _tables(self, name: str, batches: list[dict]) -> DataFrame:
        return self.spark.read.parquet(*[os.path.join(self.folder, b["folder"], name) for b in batches])

    @property
    def batches(self) -> list[dict]:
        return records(self.spark, os.path.join(self.folder, "batches"))

    def cleaning(self) -> C.FaultCleaning | None:
        """Typed rows judged by all that arrived; None before the first batch."""
        batches = self.batches
        if not batches:
            return None
        counts = materialize(C.merge_duration_counts(self._tables("counts", batches)))
        return C.clean_with_limits(self._tables("typed", batches), C.cleaning_limits(counts))

    def rejects(self) -> DataFrame:
        """The quarantine table: rows that fail a temporal check, each with its extract.

        Batches that were judged in another duration unit, before most rows were
        there, are judged again.
        """
        cleaning = self.cleaning()
        if cleaning is None:
            return C.temporal_rejects(C.complete_faults(C.with_minutes(C.parse_fault_log(
                self.spark.createDataFrame([], FAULT_LOG_SCHEMA)), 1.0))).select(*REJECT_COLUMNS)
        divisor = cleaning.limits.divisor
        right = [b for b in self.batches if b["divisor"] == divisor]
        wrong = [b for b in self.batches if b["divisor"] != divisor]
        out = self._tables("rejects", right).select(*REJECT_COLUMNS) if right else None
        if wrong:
            again = C.clean_with_limits(self._tables("typed", wrong), cleaning.limits).rejects.select(*REJECT_COLUMNS)
            out = again if out is None else out.unionByName(again)
        return out


def _take(state: FaultState, batch: DataFrame, number: int) -> None:
    """Store one micro-batch, unless it was recorded before a restart."""
    before = state.batches
    if any(b["number"] == number for b in before):
        return
    folder = unique_name(f"batch-{number}")
    new = {"folder": folder}
    C.parse_fault_log(batch).select(*TYPED_COLUMNS).write.parquet(os.path.join(state.folder, folder, "typed"))
    typed = state._tables("typed", [new])
    C.duration_counts(typed).write.parquet(os.path.join(state.folder, folder, "counts"))
    unit = C.duration_unit(materialize(C.merge_duration_counts(state._tables("counts", [*before, new]))))
    rejects = C.temporal_rejects(C.complete_faults(C.with_minutes(typed, C.UNITS[unit])))
    rejects.select(*REJECT_COLUMNS).write.parquet(os.path.join(state.folder, folder, "rejects"))
    put_record(state.spark, os.path.join(state.folder, "batches"), number, new | {"divisor": C.UNITS[unit]})


def run_fault_stream(spark: SparkSession, landing_dir: str, state_dir: str, max_files_per_trigger: int = 24) -> FaultState:
    """Take every extract file now in ``landing_dir`` that isn't in the state yet.

    Safe to stop and rerun: the stream's checkpoint lists consumed files, and the
    state's records tell which micro-batches are in.
    """
    state = FaultState(spark, state_dir)
    stream = (spark.readStream.schema(FAULT_LOG_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .option("recursiveFileLookup", "true").parquet(landing_dir))
    query = (stream.writeStream.foreachBatch(lambda batch, number: _take(state, batch, number))
             .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return state
