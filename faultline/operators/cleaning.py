"""Cleaning and validation of the raw fault log and asset register.

Order matters and follows the monthly job: ids and parsing, the duration
unit (decided on the whole table), completeness, temporal checks, the
positive-duration rule, then the robust outlier rule on what is left.
Every global number the rules need (the unit median, the outlier median and
MAD, the observed window) follows from one small table, :func:`duration_counts`:
rows counted by logged duration. Counts of two extracts add up, so the table can
be kept and merged while extracts arrive. The numbers enter later plans as
literals, and each later scan reads only the columns it needs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.dates import days_between, evaluate_once, midnight, minutes_between, parse_mixed_dates
from faultline.functions.numbers import parse_number
from faultline.functions.stats import counted_percentiles
from faultline.functions.text import blank_to_null, clean_asset_type, fold_id, normalize_register_id
from faultline.session import materialize

# Median duration above which the export is taken to be in milliseconds.
MS_UNIT_MEDIAN = 10000.0
MS_PER_MINUTE = 60000.0
# Allowed gap between the logged duration and end − start, in minutes.
DURATION_TOLERANCE_MIN = 5.0
# Robust outlier rule on ln(1 + minutes): median + 6 × 1.4826 × MAD.
OUTLIER_MADS = 6.0
MAD_SCALE = 1.4826
MAD_FLOOR = 1e-6

REASON_END_BEFORE_START = "ended<started"
REASON_START_BEFORE_INSTALL = "started<install"
REASON_DURATION_MISMATCH = "duration_mismatch"

CLEAN_FAULT_COLUMNS = ["record_no", "asset_id", "asset_type", "installed_at", "started_at",
                       "ended_at", "outage_minutes", "cause", "extracted_at"]

# Attribute columns carried next to each clean fault for asset-level rollups.
FAULT_ATTRIBUTES = ["coord_x", "coord_y", "province", "district", "neighbourhood",
                    "customer_count", "urban_mv", "urban_lv", "suburban_mv", "suburban_lv",
                    "rural_mv", "rural_lv", "maintenance_count", "maintenance_first_at",
                    "maintenance_last_at", "maintenance_last_type", "brand",
                    "component_voltage", "voltage_level", "kva_rating"]


def parse_fault_log(raw: DataFrame) -> DataFrame:
    """Typed view of every raw fault row (no row is dropped here)."""
    cols = set(raw.columns)

    def opt(name: str, dtype: str = "string") -> Column:
        return F.col(name) if name in cols else F.lit(None).cast(dtype)

    parsed = evaluate_once(
        raw, [
            F.col("record_no"),
            F.col("cause_code").alias("cause"),
            opt("extracted_at", "timestamp_ntz").alias("extracted_at"),
            *[opt(c, "double").alias(c) for c in ["coord_x", "coord_y"]],
            *[opt(c).alias(c) for c in ["province", "district", "neighbourhood"]],
            *[opt(c, "double").alias(c) for c in
              ["customer_count", "urban_mv", "urban_lv", "suburban_mv", "suburban_lv",
               "rural_mv", "rural_lv", "maintenance_count"]],
            parse_mixed_dates(opt("maintenance_first_on")).alias("maintenance_first_at"),
            parse_mixed_dates(opt("maintenance_last_on")).alias("maintenance_last_at"),
            *[opt(c).alias(c) for c in ["maintenance_last_type", "brand", "component_voltage",
                                        "voltage_level"]],
            opt("kva_rating", "double").alias("kva_rating"),
        ],
        # What the checks read several times a row.
        asset_id=fold_id("cbs_id"),
        asset_type=clean_asset_type("asset_type"),
        installed_at=parse_mixed_dates(opt("installed_on")),
        started_at=parse_mixed_dates(opt("started_at")),
        ended_at=parse_mixed_dates(opt("ended_at")),
        duration_value=parse_number("duration_raw"),
    )
    return parsed.withColumn("asset_id", blank_to_null("asset_id"))


def with_minutes(parsed: DataFrame, divisor: float) -> DataFrame:
    return parsed.withColumn("outage_minutes", F.col("duration_value") / F.lit(divisor))


def complete_faults(with_min: DataFrame) -> DataFrame:
    """Rows with an id and every field the checks need."""
    return with_min.where(
        F.col("asset_id").isNotNull() & F.col("installed_at").isNotNull()
        & F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
        & F.col("outage_minutes").isNotNull())


def _temporal_flags(minutes: Column | None = None) -> tuple[Column, Column, Column]:
    minutes = F.col("outage_minutes") if minutes is None else minutes
    end_before = F.col("ended_at") < F.col("started_at")
    start_before_install = F.col("started_at") < F.col("installed_at")
    mismatch = F.abs(minutes_between("started_at", "ended_at") - minutes) > F.lit(DURATION_TOLERANCE_MIN)
    return end_before, start_before_install, mismatch


def temporal_rejects(complete: DataFrame) -> DataFrame:
    """Rows failing a temporal check, with the failed checks pipe-joined in order."""
    a, b, c = _temporal_flags()
    reasons = F.concat_ws("|", F.when(a, F.lit(REASON_END_BEFORE_START)),
                          F.when(b, F.lit(REASON_START_BEFORE_INSTALL)),
                          F.when(c, F.lit(REASON_DURATION_MISMATCH)))
    return complete.where(a | b | c).withColumn("reasons", reasons)


def temporal_valid(complete: DataFrame) -> DataFrame:
    a, b, c = _temporal_flags()
    return complete.where(~(a | b | c))


@dataclass
class OutlierRule:
    median: float
    mad: float
    threshold: float

    @property
    def limit_minutes(self) -> float:
        return math.exp(self.threshold) - 1.0


#: The units a whole export can be in, as the name of its counts and the divisor to minutes.
UNITS = {"min": 1.0, "ms": MS_PER_MINUTE}


def duration_counts(parsed: DataFrame, *by: str) -> DataFrame:
    """Rows by logged duration, with those that are valid in either unit and their first and last start.

    The unit is known only once all rows are counted, so both are followed. With
    columns in ``by``, there is a row for each duration and each of their values.
    """
    aggs, checked = [F.count(F.lit(1)).alias("rows")], []
    for unit, divisor in UNITS.items():
        minutes = F.col("duration_value") / F.lit(divisor)
        a, b, c = _temporal_flags(minutes)
        valid = F.col("asset_id").isNotNull() & ~(a | b | c) & (minutes > 0)
        # A row is checked once a unit; the aggregates only read its valid start.
        start = F.when(valid, F.col("started_at")).alias(f"_start_{unit}")
        checked.append(start)
        aggs += [F.count(f"_start_{unit}").alias(f"valid_{unit}"), F.min(f"_start_{unit}").alias(f"first_{unit}"),
                 F.max(f"_start_{unit}").alias(f"last_{unit}")]
    rows = parsed.where(F.col("duration_value").isNotNull()).select(*by, "duration_value", *checked)
    return rows.groupBy(*by, "duration_value").agg(*aggs)


def merge_duration_counts(counts: DataFrame) -> DataFrame:
    """One row a duration from the counts of several extracts."""
    aggs = [F.sum("rows").alias("rows")]
    for unit in UNITS:
        aggs += [F.sum(f"valid_{unit}").alias(f"valid_{unit}"), F.min(f"first_{unit}").alias(f"first_{unit}"),
                 F.max(f"last_{unit}").alias(f"last_{unit}")]
    return counts.groupBy("duration_value").agg(*aggs)


@dataclass
class CleaningLimits:
    """The numbers that decide what is clean, and the window that clean faults span."""
    divisor: float
    rule: OutlierRule
    window: ObservationWindow


def duration_unit(counts: DataFrame) -> str:
    """The unit of the logged durations: milliseconds when their median is too large for minutes."""
    (median,) = counted_percentiles(counts, F.col("duration_value"), F.col("rows"), [0.5])
    return "ms" if median is not None and median > MS_UNIT_MEDIAN else "min"


def cleaning_limits(counts: DataFrame) -> CleaningLimits:
    """Read the limits off stored :func:`duration_counts`.

    The outlier rule is the exact median and MAD of ln(1 + minutes) over the
    valid rows.
    """
    unit = duration_unit(counts)
    logged = F.log1p(F.col("duration_value") / F.lit(UNITS[unit]))
    valid = F.col(f"valid_{unit}")
    (med,) = counted_percentiles(counts, logged, valid, [0.5])
    if med is None:
        return CleaningLimits(UNITS[unit], OutlierRule(float("nan"), MAD_FLOOR, float("inf")), ObservationWindow(None, None))
    (mad,) = counted_percentiles(counts, F.abs(logged - F.lit(med)), valid, [0.5])
    mad = mad or MAD_FLOOR
    rule = OutlierRule(med, mad, med + OUTLIER_MADS * MAD_SCALE * mad)
    span = counts.where((valid > 0) & (logged <= F.lit(rule.threshold))).agg(F.min(f"first_{unit}"), F.max(f"last_{unit}")).first()
    return CleaningLimits(UNITS[unit], rule, ObservationWindow(*span))


@dataclass
class FaultCleaning:
    """All stages of fault cleaning, as lazy DataFrames plus the scalars used."""
    parsed: DataFrame
    limits: CleaningLimits
    complete: DataFrame
    rejects: DataFrame
    positive: DataFrame
    outliers: DataFrame
    clean: DataFrame
    #: Clean faults counted by asset type and outage minutes; known after a whole log was cleaned.
    outage_counts: DataFrame | None = None

    @property
    def rule(self) -> OutlierRule:
        return self.limits.rule


def clean_with_limits(parsed: DataFrame, limits: CleaningLimits) -> FaultCleaning:
    """Apply known limits to parsed rows."""
    complete = complete_faults(with_minutes(parsed, limits.divisor))
    positive = temporal_valid(complete).where(F.col("outage_minutes") > 0)
    log_minutes = F.log1p("outage_minutes")
    return FaultCleaning(parsed, limits, complete, temporal_rejects(complete), positive,
                         positive.where(log_minutes > F.lit(limits.rule.threshold)),
                         positive.where(log_minutes <= F.lit(limits.rule.threshold)))


def clean_fault_log(raw: DataFrame) -> FaultCleaning:
    """Run the cleaning chain: one scan for the limits, then lazy frames that apply them."""
    parsed = parse_fault_log(raw)
    counts = materialize(duration_counts(parsed, "asset_type"))
    limits = cleaning_limits(counts)
    return replace(clean_with_limits(parsed, limits), outage_counts=clean_outage_counts(counts, limits))


def clean_outage_counts(counts: DataFrame, limits: CleaningLimits) -> DataFrame:
    """Clean faults by asset type and outage minutes, from :func:`duration_counts` by type."""
    faults = F.col("valid_ms" if limits.divisor == UNITS["ms"] else "valid_min")
    minutes = F.col("duration_value") / F.lit(limits.divisor)
    return counts.where((faults > 0) & (F.log1p(minutes) <= F.lit(limits.rule.threshold))).select(
        "asset_type", minutes.alias("outage_minutes"), faults.alias("n"))


def clean_asset_register(raw: DataFrame) -> DataFrame:
    """Never-failed assets with normalised ids, types and dates.

    Rows with no id (NULL, empty or the text 'nan') or no readable install
    date are dropped; repeats are kept.
    """
    out = evaluate_once(
        raw, [
            clean_asset_type("asset_type").alias("asset_type"),
            "maintenance_count",
            parse_mixed_dates("maintenance_first_on").alias("maintenance_first_at"),
            parse_mixed_dates("maintenance_last_on").alias("maintenance_last_at"),
            "maintenance_last_type", "maintenance_types", "days_since_maintenance", "brand",
            F.col("component_voltage").alias("voltage"), F.col("voltage_level").alias("voltage_class"),
            F.col("kva_rating").alias("kva"),
        ],
        asset_id=normalize_register_id("cbs_id"), installed_at=parse_mixed_dates("installed_on"))
    return out.where(F.col("asset_id").isNotNull() & F.col("installed_at").isNotNull()).select(
        "asset_id", "asset_type", "installed_at", "maintenance_count", "maintenance_first_at", "maintenance_last_at",
        "maintenance_last_type", "maintenance_types", "days_since_maintenance", "brand", "voltage", "voltage_class", "kva")


@dataclass
class ObservationWindow:
    first_start: object
    last_start: object

    @property
    def end_date(self):
        return self.last_start.replace(hour=0, minute=0, second=0, microsecond=0) \
            if self.last_start is not None else None

    @property
    def span_days(self) -> int | None:
        if self.first_start is None:
            return None
        # timedelta.days is already the floor of whole 24-hour periods.
        return (self.last_start - self.first_start).days

    @property
    def span_years(self) -> float | None:
        return None if self.span_days is None else self.span_days / 365.25

    @property
    def passes(self) -> bool:
        return self.span_years is not None and self.span_years >= 2.0


def observation_window_frame(clean: DataFrame) -> DataFrame:
    """The window as a one-row DataFrame computed on the cluster."""
    agg = clean.agg(F.min("started_at").alias("first_start"), F.max("started_at").alias("last_start"))
    span = days_between("first_start", "last_start")
    return agg.select(
        "first_start", "last_start", midnight("last_start").alias("end_date"),
        span.alias("span_days"), (span / F.lit(365.25)).alias("span_years"),
        ((span / F.lit(365.25)) >= F.lit(2.0)).alias("passes"))


class WindowTooShort(RuntimeError):
    """Raised when the clean faults span less than the two-year minimum."""
