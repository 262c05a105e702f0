"""Data-quality reports over the raw and derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.functions.dates import month_start, parse_mixed_dates
from faultline.operators import quality as Q
from faultline.plans.context import Pipeline
from faultline.sources.tables import REQUIRED_FAULT_COLUMNS, read_table

# Plausible inclusive bounds of numeric fault-log columns.
NUMERIC_RULES = [("customer_count", 0.0, 100000.0), ("kva_rating", 0.0, 100000.0),
                 ("coord_x", 35.0, 43.0), ("coord_y", 25.0, 45.0), ("maintenance_count", 0.0, 1000.0)]
RAW_DATE_COLUMNS = ["installed_on", "started_at", "ended_at", "maintenance_first_on",
                    "maintenance_last_on"]
# Allowed voltage-level codes: low, medium and high voltage.
VOLTAGE_LEVELS = ["AG", "OG", "YG"]
RAW_TABLES = ["fault_log", "asset_register", "score_feed", "feature_rankings"]


def missingness_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per raw fault-log column, before any parsing."""
    return Q.missingness_report(read_table(spark, source_dir, "fault_log"))


def missingness_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and missing install/start/duration per raw asset type."""
    return Q.missingness_by_type(read_table(spark, source_dir, "fault_log"))


def maintenance_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completeness of maintenance attributes in the clean register, by type and overall."""
    return Q.maintenance_completeness(Pipeline(spark, source_dir).register)


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required fault-log columns that are absent."""
    return Q.check_required_columns(spark, read_table(spark, source_dir, "fault_log", declared=False),
                                    REQUIRED_FAULT_COLUMNS)


def check_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of the required fault-log columns."""
    return Q.check_nulls(read_table(spark, source_dir, "fault_log"), REQUIRED_FAULT_COLUMNS)


def check_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unparseable, too early (< 1950) and too late (> 2030) raw dates."""
    return Q.check_date_range(read_table(spark, source_dir, "fault_log"), RAW_DATE_COLUMNS)


def check_numeric_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric fault-log values outside plausible bounds."""
    return Q.check_numeric_range(read_table(spark, source_dir, "fault_log"), NUMERIC_RULES)


def check_unique_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated ticket numbers and whether their copies are identical."""
    return Q.check_unique_key(read_table(spark, source_dir, "fault_log"), "record_no")


def check_allowed_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Voltage-level codes outside the allowed list, with up to ten samples."""
    return Q.check_allowed_values(read_table(spark, source_dir, "fault_log"), "voltage_level",
                                  VOLTAGE_LEVELS)


def check_constant_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric fault-log columns that are constant or entirely NULL."""
    return Q.check_constant_columns(read_table(spark, source_dir, "fault_log"))


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, columns, NULL cells and duplicate rows of each raw table."""
    out = None
    for name in RAW_TABLES:
        prof = Q.table_profile(name, read_table(spark, source_dir, name))
        out = prof if out is None else out.unionByName(prof)
    return out


def feature_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, max and missing count of age, fault count, decay index and stress."""
    p = Pipeline(spark, source_dir)
    j = p.master.select("asset_id", "age_days").join(
        p.features.select("asset_id", "fault_count", "decay_index", "stress"), "asset_id")
    return Q.feature_distribution(j, ["age_days", "fault_count", "decay_index", "stress"])


def feature_sanity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative ages and missing ids in the asset master (warnings only)."""
    return Q.feature_sanity(Pipeline(spark, source_dir).master)


def extract_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each month's fault extracts delivered: new, repeated and corrected tickets, and late or undated faults.

    Months without an extract stay in with counts of 0. A fault is late when it
    started before the month that precedes its delivery.
    """
    raw = read_table(spark, source_dir, "fault_log").select("record_no", "extracted_at", "started_at")
    # Deliveries of a ticket and its first one are both found where its rows are.
    deliveries = (raw.repartition("record_no").groupBy("record_no", "extracted_at")
                  .agg(F.count(F.lit(1)).alias("copies"), F.first("started_at").alias("started_on"))
                  .withColumn("first", F.min("extracted_at").over(Window.partitionBy("record_no")))
                  .select("copies", "extracted_at", "first", month_start("extracted_at").alias("month"),
                          parse_mixed_dates("started_on").alias("start")))
    counts = deliveries.groupBy("month").agg(
        F.sum("copies").alias("rows"), F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.count_if(F.col("extracted_at") == F.col("first")).alias("new_tickets"),
        F.count_if(F.col("extracted_at") > F.col("first")).alias("redelivered_tickets"),
        F.count_if(F.col("start") < F.col("month") - F.expr("interval 1 month")).alias("late_faults"),
        F.count_if(F.col("start").isNull()).alias("unreadable_starts"))
    span = raw.agg(F.min("extracted_at").alias("a"), F.max("extracted_at").alias("b")).where("a is not null")
    months = span.select(F.explode(F.sequence(month_start("a"), month_start("b"), F.expr("interval 1 month"))).alias("month"))
    return months.join(counts, "month", "left").na.fill(0)
