"""Per-asset reliability features and the chronic-fault analysis.

All fault-window features are aggregates of one ``groupBy(asset_id)`` over
the clean faults (conditional counts and sums with the window bounds as
literals), joined once to the asset master.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.dates import days_between
from faultline.functions.literals import midnight_of, ts_lit
from faultline.functions.stats import exact_percentiles
from faultline.session import materialize

CHRONIC_WINDOW_DAYS = 365
DECAY_RATE = 0.01
# Load stress: urban and suburban customers weigh 1.5, rural 1.
URBAN_WEIGHT = 1.5
URBAN_COLUMNS = ["urban_mv", "urban_lv", "suburban_mv", "suburban_lv"]
RURAL_COLUMNS = ["rural_mv", "rural_lv"]
# Cause text that carries no information about the fault.
UNKNOWN_CAUSE = "UNKNOWN"
NO_FAULTS = "No Faults"

# Chronic levels by faults in the trailing year, most severe first.
CHRONIC_LEVELS = ["KRITIK", "YUKSEK", "ORTA", "IZLEME", "NORMAL"]


def chronic_level_4(n: Column) -> Column:
    """Four-level ladder used by the feature table."""
    return (F.when(n >= 4, "KRITIK").when(n == 3, "YUKSEK").when(n == 2, "ORTA")
            .otherwise("NORMAL"))


def chronic_level_5(n: Column) -> Column:
    """Five-level ladder of the chronic report (adds IZLEME for one fault)."""
    return (F.when(n >= 4, "KRITIK").when(n == 3, "YUKSEK").when(n == 2, "ORTA")
            .when(n == 1, "IZLEME").otherwise("NORMAL"))


def poisson_at_least_4(lam: Column) -> Column:
    return 1 - F.exp(-lam) * (1 + lam + lam * lam / 2 + lam * lam * lam / 6)


ACTIVITY_COLUMNS = ["total_faults", "recent_faults", "decay_index", "chronic_trend", "dominant_cause", *URBAN_COLUMNS, *RURAL_COLUMNS]


def activity_measures(end: dt.datetime) -> list[Column]:
    """Aggregates over an asset's clean faults relative to the window end ``end``, named by ``ACTIVITY_COLUMNS``."""
    end0 = midnight_of(end)
    recent_from = end0 - dt.timedelta(days=CHRONIC_WINDOW_DAYS)
    d = days_between("started_at", ts_lit(end0))
    end_l = ts_lit(end)
    y1 = ts_lit(end - dt.timedelta(days=365))
    y2 = ts_lit(end - dt.timedelta(days=730))
    started = F.col("started_at")
    known_cause = F.when(F.col("cause") != F.lit(UNKNOWN_CAUSE), F.col("cause"))
    return [
        F.count(F.lit(1)).alias("total_faults"),
        F.count_if(started >= ts_lit(recent_from)).alias("recent_faults"),
        F.coalesce(F.sum(F.when(d >= 0, F.exp(-F.lit(DECAY_RATE) * d))), F.lit(0.0)).alias("decay_index"),
        (F.count_if((started > y1) & (started <= end_l))
         - F.count_if((started > y2) & (started <= y1))).alias("chronic_trend"),
        F.mode(known_cause, True).alias("dominant_cause"),
        *[F.max(c).alias(c) for c in URBAN_COLUMNS + RURAL_COLUMNS],
    ]


def stress_expr() -> Column:
    urban = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in URBAN_COLUMNS), F.lit(0.0))
    rural = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in RURAL_COLUMNS), F.lit(0.0))
    return F.lit(URBAN_WEIGHT) * urban + rural


def feature_table(master: DataFrame, activity: DataFrame, end: dt.datetime) -> DataFrame:
    end0 = midnight_of(end)
    angle = 2 * math.pi * end0.month / 12
    j = master.join(activity, "asset_id", "left")
    n = F.coalesce(F.col("recent_faults"), F.lit(0))
    recency = days_between("last_fault_at", ts_lit(end0))
    recency = F.when((recency >= -5) & (recency <= 0), F.lit(0).cast("bigint")).otherwise(recency)
    customers = F.col("customers")
    c = F.when(customers.isNull() | (customers < 0), F.lit(0.0)).otherwise(customers)
    return j.select(
        "asset_id", "fault_count",
        F.when(n > 0, n).cast("bigint").alias("faults_last_365d"),
        chronic_level_4(n).alias("chronic_level"),
        F.coalesce(F.col("decay_index"), F.lit(0.0)).alias("decay_index"),
        recency.alias("days_since_fault"),
        F.lit(math.sin(angle)).alias("season_sin"),
        F.lit(math.cos(angle)).alias("season_cos"),
        F.log1p(c).alias("log_customers"),
        stress_expr().alias("stress"),
    )


def chronic_report(master: DataFrame, activity: DataFrame, end: dt.datetime) -> DataFrame:
    end0 = midnight_of(end)
    j = master.join(activity, "asset_id", "left")
    n = F.coalesce(F.col("recent_faults"), F.lit(0)).cast("bigint")
    lam = F.when(n > 0, n.cast("double"))
    observed = F.greatest(F.lit(1).cast("bigint"), days_between("installed_at", ts_lit(end0)))
    total = F.coalesce(F.col("total_faults"), F.lit(0)).cast("bigint")
    return j.select(
        "asset_id", "asset_type",
        chronic_level_5(n).alias("chronic_level"),
        n.alias("faults_last_365d"),
        *[(n >= k).cast("int").alias(f"chronic_{k}") for k in (4, 3, 2, 1)],
        lam.alias("lambda"),
        (1 - F.exp(-lam)).alias("p_1"),
        F.when(n > 0, poisson_at_least_4(n.cast("double"))).otherwise(F.lit(0.0)).alias("p_4"),
        F.coalesce(F.col("dominant_cause"), F.lit(NO_FAULTS)).alias("dominant_cause"),
        total.alias("total_faults"),
        observed.alias("observed_days"),
        (total / (observed / F.lit(365.25))).alias("yearly_rate"),
    )


CHRONIC_LIST_LEVELS = ["KRITIK", "YUKSEK", "ORTA"]


def chronic_list(report: DataFrame) -> DataFrame:
    return (report.where(F.col("chronic_level").isin(*CHRONIC_LIST_LEVELS))
            .select("asset_id", "chronic_level", "faults_last_365d", "p_4", "dominant_cause"))


def gaps_until(clean: DataFrame, cutoffs: Sequence[Column], key: str = "asset_id", ts: str = "started_at") -> DataFrame:
    """Per key and cut-off ``i``: ``faults_i`` and ``gap_days_i``, the whole-day gaps between them, up to
    the cut-off; the latest time ``last_i`` until then and the first one after it, ``next_i``.

    Consecutive rows are found in a global sort by (key, time), range-split
    across tasks so one busy asset does not land in a single task; the gap
    that crosses a task boundary is repaired from each task's first and
    last time. All cut-offs share one scan.
    """
    n = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (clean.select(F.col(key).alias("_k"), F.col(ts).alias("_t"))
              .repartitionByRange(n, "_k", "_t").withColumn("_pid", F.spark_partition_id()))
    before = F.lag("_t").over(Window.partitionBy("_pid", "_k").orderBy("_t"))
    t, gap = F.col("_t"), F.col("_gap")
    aggs = [F.min(t).alias("_first"), F.max(t).alias("_last")]
    for i, cut in enumerate(cutoffs):
        aggs += [F.count_if(t <= cut).alias(f"faults_{i}"), F.coalesce(F.sum(F.when(t <= cut, gap)), F.lit(0)).alias(f"gap_days_{i}"),
                 F.max(F.when(t <= cut, t)).alias(f"last_{i}"), F.min(F.when(t > cut, t)).alias(f"next_{i}")]
    inner = ranged.withColumn("_gap", days_between(before, t)).groupBy("_pid", "_k").agg(*aggs)
    bridge = F.coalesce(days_between(F.lag("_last").over(Window.partitionBy("_k").orderBy("_pid")), F.col("_first")), F.lit(0))
    whole = []
    for i, cut in enumerate(cutoffs):
        whole += [F.sum(f"faults_{i}").alias(f"faults_{i}"),
                  F.sum(F.col(f"gap_days_{i}") + F.when(F.col("_first") <= cut, F.col("_bridge")).otherwise(0)).alias(f"gap_days_{i}"),
                  F.max(f"last_{i}").alias(f"last_{i}"), F.min(f"next_{i}").alias(f"next_{i}")]
    return inner.withColumn("_bridge", bridge).groupBy(F.col("_k").alias(key)).agg(*whole)


def mean_gap(i: int = 0) -> Column:
    """Mean whole-day gap between the faults that :func:`gaps_until` counted; NULL under two."""
    faults = F.col(f"faults_{i}")
    return F.when(faults >= 2, F.col(f"gap_days_{i}") / (faults - 1))


def mtbf(clean: DataFrame) -> DataFrame:
    return gaps_until(clean, [F.lit("9999-12-31").cast("timestamp_ntz")]).select(
        "asset_id", F.col("faults_0").alias("faults"), mean_gap().alias("mtbf_days"))


def cause_history(clean: DataFrame, sep: str = ", ") -> DataFrame:
    """Distinct causes per asset, joined in order of first occurrence.

    Each (asset, cause) pair is reduced to its first occurrence with a
    map-side combine; only the distinct causes of an asset are gathered.
    """
    first = (clean.where(F.col("cause").isNotNull())
             .groupBy("asset_id", "cause")
             .agg(F.min(F.struct("started_at", "record_no")).alias("_first")))
    ordered = first.groupBy("asset_id").agg(
        F.sort_array(F.collect_list(F.struct("_first", "cause"))).alias("_c"))
    listed = ordered.select("asset_id", F.transform("_c", lambda x: x["cause"]).alias("_causes"))
    assets = clean.select("asset_id").distinct()
    j = assets.join(listed, "asset_id", "left")
    return j.select("asset_id",
                    F.coalesce(F.array_join("_causes", sep), F.lit("")).alias("causes"),
                    F.coalesce(F.size("_causes"), F.lit(0)).cast("bigint").alias("n_causes"))


def earliest_known(value: Column, known: Column) -> Column:
    """Aggregate: ``value`` of the earliest fault row for which ``known`` is not NULL."""
    return F.min_by(value, F.when(known.isNotNull(), F.struct("started_at", "record_no", "extracted_at")))


def location_measures() -> list[Column]:
    """``latitude`` and ``longitude`` of an asset's earliest fault row that has coord_x."""
    return [earliest_known(F.col(c), F.col("coord_x")).alias(name) for c, name in (("coord_x", "latitude"), ("coord_y", "longitude"))]


SNAPSHOT_LEAD_DAYS = 180
SNAPSHOT_WINDOW_DAYS = 365


def snapshots(master: DataFrame, clean: DataFrame, cutoffs: Sequence[dt.datetime],
              window_days: int = SNAPSHOT_WINDOW_DAYS) -> DataFrame:
    """For every ``cutoff`` T, features as of T and a label for faults in (T, T + window].

    One row per asset installed by T. Features only read faults at or before T,
    so later faults cannot leak in; a missing mean gap is filled with the median
    of the same snapshot. All snapshots come from one scan of the faults.
    """
    cuts = [ts_lit(c) for c in cutoffs]
    history = master.select("asset_id", "installed_at").join(gaps_until(clean, cuts), "asset_id", "left")
    each = F.explode(F.array(*[
        F.struct(c.alias("cutoff"), F.coalesce(F.col(f"faults_{i}"), F.lit(0)).cast("bigint").alias("past_faults"),
                 mean_gap(i).alias("gap"), F.col(f"last_{i}").alias("last"), F.col(f"next_{i}").alias("next"))
        for i, c in enumerate(cuts)]))
    rows = history.select("asset_id", "installed_at", each.alias("s")).select("asset_id", "installed_at", "s.*")
    rows = materialize(rows.where("installed_at <= cutoff"))
    fill = exact_percentiles(rows, "gap", [0.5], by=["cutoff"], names=["fill"])
    age = days_between("installed_at", "cutoff")
    hit = F.col("next") <= F.col("cutoff") + F.make_dt_interval(F.lit(window_days))
    return rows.join(F.broadcast(fill), "cutoff", "left").select(
        "cutoff", "asset_id", age.alias("age_days"), "past_faults", F.coalesce("gap", "fill").alias("mtbf_days"),
        F.coalesce(days_between("last", "cutoff"), age).alias("recency_days"),
        F.coalesce(hit, F.lit(False)).cast("int").alias("label"))


def point_in_time_snapshot(master: DataFrame, clean: DataFrame, end: dt.datetime,
                           lead_days: int = SNAPSHOT_LEAD_DAYS,
                           window_days: int = SNAPSHOT_WINDOW_DAYS) -> DataFrame:
    """The snapshot as of END0 − ``lead_days``."""
    return snapshots(master, clean, [midnight_of(end) - dt.timedelta(days=lead_days)], window_days).drop("cutoff")
