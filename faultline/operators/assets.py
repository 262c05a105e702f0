"""Asset-level rollups: the asset master, censored lifetimes and ratings.

Every rollup is a single ``groupBy(asset_id)`` with partial (map-side)
aggregation, so an asset holding a large share of all faults is combined
inside each map task before the shuffle rather than in one reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.dates import days_between
from faultline.functions.literals import ts_lit
from faultline.functions.numbers import first_number
from faultline.session import materialize

# Types held by fewer master rows than this are folded into OTHER_TYPE.
RARE_TYPE_MIN_ASSETS = 30
OTHER_TYPE = "Diger"
# Lifetimes are clipped at 60 years; longer ones point to placeholder dates.
MAX_LIFETIME_DAYS = 21900

MASTER_COLUMNS = ["asset_id", "asset_type", "installed_at", "fault_count", "first_fault_at",
                  "last_fault_at", "age_days", "has_fault", "customers"]


def fault_side_rollup(clean: DataFrame, *measures: Column) -> DataFrame:
    """One row per asset with all that the master and the ratings take from its faults, and ``measures``."""
    return clean.groupBy("asset_id").agg(
        F.mode("asset_type", True).alias("asset_type"),
        F.min("installed_at").alias("installed_at"),
        F.count(F.lit(1)).alias("fault_count"),
        F.min("started_at").alias("first_fault_at"),
        F.max("started_at").alias("last_fault_at"),
        F.max("customer_count").alias("customers"),
        F.mode("component_voltage", True).alias("voltage"),
        F.max("kva_rating").alias("kva"),
        *measures,
    )


def register_side_rollup(register: DataFrame) -> DataFrame:
    return register.groupBy("asset_id").agg(
        F.mode("asset_type", True).alias("asset_type"),
        F.min("installed_at").alias("installed_at"),
    )


def fold_rare(df: DataFrame, column: str, min_count: int, other: str) -> DataFrame:
    """Values held by fewer than ``min_count`` rows become ``other``; NULL stays NULL."""
    counts = (df.where(F.col(column).isNotNull()).groupBy(column)
                .agg(F.count(F.lit(1)).alias("_members")))
    joined = df.join(counts, column, "left")
    folded = F.when(F.col("_members") < min_count, F.lit(other)).otherwise(F.col(column))
    return joined.withColumn(column, folded).drop("_members")


def asset_master(faults: DataFrame, register: DataFrame, end: dt.datetime,
                 rare_min: int = RARE_TYPE_MIN_ASSETS, other: str = OTHER_TYPE) -> DataFrame:
    """One row per asset from the :func:`fault_side_rollup` of clean faults and the clean register.

    An id present on both sides keeps its fault-side row. Age runs from
    install to the last fault, or to the window end ``end`` for assets that
    never failed, and is at least 0.
    """
    f, r = faults.alias("f"), register_side_rollup(register).alias("r")
    failed = F.col("f.fault_count").isNotNull()
    # A full join reads each side once.
    master = f.join(r, F.col("f.asset_id") == F.col("r.asset_id"), "full").select(
        *[F.when(failed, F.col(f"f.{c}")).otherwise(F.col(f"r.{c}")).alias(c) for c in ("asset_id", "asset_type", "installed_at")],
        F.coalesce("f.fault_count", F.lit(0)).alias("fault_count"), "f.first_fault_at", "f.last_fault_at", "f.customers")
    age = F.when(F.col("fault_count") > 0, days_between("installed_at", "last_fault_at")) \
        .otherwise(days_between("installed_at", ts_lit(end)))
    master = master.select(
        "asset_id", "asset_type", "installed_at", "fault_count", "first_fault_at", "last_fault_at",
        F.greatest(F.lit(0).cast("bigint"), age).alias("age_days"),
        (F.col("fault_count") > 0).cast("int").alias("has_fault"),
        F.coalesce(F.col("customers"), F.lit(-1.0)).alias("customers"),
    )
    # Read twice here, for the types' sizes and the rows, and by most later stages.
    return fold_rare(materialize(master), "asset_type", rare_min, other).select(*MASTER_COLUMNS)


def lifetimes(master: DataFrame, end: dt.datetime) -> DataFrame:
    """Unclipped censored lifetime per asset: to the first fault, else to ``end``."""
    event = (F.col("fault_count") > 0).cast("int")
    raw = F.when(event == 1, days_between("installed_at", "first_fault_at")) \
        .otherwise(days_between("installed_at", ts_lit(end)))
    return master.select("asset_id", "asset_type", "installed_at", "age_days",
                         event.alias("event"), raw.alias("raw_duration"))


def survival_base(master: DataFrame, end: dt.datetime,
                  max_days: int = MAX_LIFETIME_DAYS) -> DataFrame:
    """Rows with a positive lifetime, clipped at ``max_days``."""
    return (lifetimes(master, end).where(F.col("raw_duration") > 0)
            .select("asset_id", "asset_type", "age_days", "event",
                    F.least(F.col("raw_duration"), F.lit(max_days).cast("bigint"))
                    .alias("duration_days")))


def extreme_lifetimes(master: DataFrame, end: dt.datetime,
                      max_days: int = MAX_LIFETIME_DAYS) -> DataFrame:
    return (lifetimes(master, end).where(F.col("raw_duration") > max_days)
            .select("asset_id", "installed_at", "event",
                    F.col("raw_duration").alias("duration_days"),
                    (F.col("raw_duration") / F.lit(365.25)).alias("years")))


def extract_ratings(master: DataFrame, faults: DataFrame, register: DataFrame) -> DataFrame:
    """Voltage text, its leading number and the kVA rating per asset.

    Faulted assets take their fault rows, summed up by :func:`fault_side_rollup`;
    register-only assets their register rows. The most frequent text wins, ties to the smallest.
    """
    fault_side = faults.select("asset_id", F.col("voltage").alias("f_voltage"), F.col("kva").alias("f_kva"))
    reg_side = register.groupBy("asset_id").agg(
        F.mode("voltage", True).alias("r_voltage"), F.max("kva").alias("r_kva"))
    joined = (master.select("asset_id", "fault_count")
              .join(fault_side, "asset_id", "left").join(reg_side, "asset_id", "left"))
    faulted = F.col("fault_count") > 0
    text = F.when(faulted, F.col("f_voltage")).otherwise(F.col("r_voltage"))
    kva = F.when(faulted, F.col("f_kva")).otherwise(F.col("r_kva"))
    return joined.select("asset_id", text.alias("voltage_text"),
                         first_number(text).alias("voltage_kv"), kva.alias("kva"))


def days_since_maintenance(register: DataFrame, end_date: dt.datetime) -> DataFrame:
    return register.select(
        "asset_id", "maintenance_last_at",
        days_between("maintenance_last_at", ts_lit(end_date)).alias("days_since"),
        F.col("days_since_maintenance").alias("supplied_days"))
