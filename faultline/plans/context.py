"""The composed pipeline over one folder of raw tables.

``Pipeline`` builds every stage lazily: a stage is a DataFrame plan, and
nothing runs until an action. The few global numbers the stages depend on
(the duration unit, the outlier threshold, the window end) are computed
once per instance from a table of counted durations and enter later plans as
literals. Fault rows are parsed anew by each scan, from only the columns it
needs. What assets, features and risk take from the faults is summed up by asset
in a single scan; such tables of one row an asset, which many stages read, are
written once to the shared work folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.literals import midnight_of
from faultline.operators import assets as A
from faultline.operators import cleaning as C
from faultline.operators import features as FE
from faultline.operators import risk as R
from faultline.session import materialize
from faultline.sources.tables import read_table


class Pipeline:
    def __init__(self, spark: SparkSession, source_dir: str, *,
                 rare_type_min: int = A.RARE_TYPE_MIN_ASSETS, require_window: bool = False,
                 fault_measures: Sequence[Column] = ()):
        """``fault_measures``: what a job takes from each asset's clean faults besides the usual, as columns of ``asset_faults``."""
        self.spark = spark
        self.source_dir = source_dir
        self.rare_type_min = rare_type_min
        self.require_window = require_window
        self.fault_measures = fault_measures

    # raw inputs -------------------------------------------------------
    @cached_property
    def raw_faults(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "fault_log")

    @cached_property
    def raw_register(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "asset_register")

    @cached_property
    def raw_scores(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "score_feed")

    @cached_property
    def raw_rankings(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "feature_rankings")

    # cleaning ----------------------------------------------------------
    @cached_property
    def cleaning(self) -> C.FaultCleaning:
        return C.clean_fault_log(self.raw_faults)

    @property
    def clean_full(self) -> DataFrame:
        """Clean fault rows with every carried attribute."""
        return self.cleaning.clean

    @property
    def clean_faults(self) -> DataFrame:
        return self.cleaning.clean.select(*C.CLEAN_FAULT_COLUMNS)

    @cached_property
    def register(self) -> DataFrame:
        return C.clean_asset_register(self.raw_register)

    @cached_property
    def window(self) -> C.ObservationWindow:
        w = self.cleaning.limits.window
        if self.require_window and not w.passes:
            raise C.WindowTooShort(
                f"clean faults span {w.span_years} years; at least 2 are required")
        return w

    @property
    def end(self) -> dt.datetime:
        """Latest clean fault start (END)."""
        return self.window.last_start

    @property
    def end0(self) -> dt.datetime:
        """END at midnight (END0)."""
        return midnight_of(self.window.last_start)

    # assets and features ------------------------------------------------
    @cached_property
    def asset_faults(self) -> DataFrame:
        """One row per failed asset with everything that later stages take from its faults."""
        return materialize(A.fault_side_rollup(self.clean_full, *FE.activity_measures(self.end), *self.fault_measures))

    @cached_property
    def master(self) -> DataFrame:
        return A.asset_master(self.asset_faults, self.register, self.end, self.rare_type_min)

    @cached_property
    def survival_base(self) -> DataFrame:
        return A.survival_base(self.master, self.end)

    @cached_property
    def activity(self) -> DataFrame:
        return self.asset_faults.select("asset_id", *FE.ACTIVITY_COLUMNS)

    @cached_property
    def features(self) -> DataFrame:
        return FE.feature_table(self.master, self.activity, self.end)

    @cached_property
    def chronic(self) -> DataFrame:
        return FE.chronic_report(self.master, self.activity, self.end)

    @cached_property
    def ratings(self) -> DataFrame:
        return A.extract_ratings(self.master, self.asset_faults, self.register)

    @cached_property
    def trend(self) -> DataFrame:
        return self.activity.select("asset_id", "chronic_trend")

    # consequence and risk ------------------------------------------------
    @cached_property
    def conformed_scores(self) -> DataFrame:
        return R.conform_supplied_scores(self.raw_scores)

    @cached_property
    def health(self) -> DataFrame:
        """Supplied ensemble PoF and health per asset."""
        return materialize(R.supplied_hazard_ensemble(self.conformed_scores))

    @cached_property
    def operational(self) -> DataFrame:
        return R.operational_consequence(self.master, self.activity, R.repair_time(self.cleaning.outage_counts))

    @cached_property
    def cof(self) -> DataFrame:
        return R.cof_score(R.financial_consequence(self.master, self.ratings), self.operational)

    @cached_property
    def risk(self) -> DataFrame:
        """Risk and its exact class per asset."""
        return R.consequence_risk(self.master, self.cof, self.conformed_scores)[0]

    # model inputs ----------------------------------------------------------
    @cached_property
    def candidates(self) -> DataFrame:
        """Numeric model candidates per survival-base asset, NULL as 0."""
        from faultline.operators.selection import CANDIDATE_FEATURES
        j = (self.survival_base.select("asset_id", "asset_type", "event", "duration_days", "age_days")
             .join(self.features.select("asset_id", "fault_count", "faults_last_365d", "decay_index",
                                        "days_since_fault", "log_customers", "stress"),
                   "asset_id", "left")
             .join(self.ratings.select("asset_id", "voltage_kv", "kva"), "asset_id", "left"))
        return materialize(j.select("asset_id", "asset_type", "event", "duration_days",
                                    *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                      for c in CANDIDATE_FEATURES]))

    @cached_property
    def model_table(self) -> DataFrame:
        """Survival rows with every numeric feature (NULL as 0), stored once for all fits."""
        j = (self.survival_base.join(self.features.drop("chronic_level"), "asset_id", "left")
             .join(self.ratings.select("asset_id", "voltage_kv", "kva"), "asset_id", "left"))
        numeric = [c for c, t in j.dtypes if t in ("bigint", "int", "double") and c not in ("event", "duration_days")]
        return materialize(j.select("asset_id", "asset_type", "event", "duration_days",
                                    *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric]))
