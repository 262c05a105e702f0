"""Declared schemas and readers for the raw inputs and stage tables.

Raw tables are read with a declared schema, so no inference pass runs and a
column that changed type fails loudly at the scan. Parquet scans prune columns
and push filters down on their own once the plan selects and filters.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, TS = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampNTZType()

FAULT_LOG_SCHEMA = T.StructType([
    T.StructField("record_no", L), T.StructField("cbs_id", S),
    T.StructField("asset_type", S), T.StructField("installed_on", S),
    T.StructField("started_at", S), T.StructField("ended_at", S),
    T.StructField("duration_raw", S), T.StructField("cause_code", S),
    T.StructField("coord_x", D), T.StructField("coord_y", D),
    T.StructField("province", S), T.StructField("district", S),
    T.StructField("neighbourhood", S), T.StructField("customer_count", D),
    T.StructField("urban_mv", D), T.StructField("urban_lv", D),
    T.StructField("suburban_mv", D), T.StructField("suburban_lv", D),
    T.StructField("rural_mv", D), T.StructField("rural_lv", D),
    T.StructField("maintenance_count", D), T.StructField("maintenance_first_on", S),
    T.StructField("maintenance_last_on", S), T.StructField("maintenance_last_type", S),
    T.StructField("brand", S), T.StructField("component_voltage", S),
    T.StructField("voltage_level", S), T.StructField("kva_rating", D),
    T.StructField("extracted_at", TS),
])

ASSET_REGISTER_SCHEMA = T.StructType([
    T.StructField("cbs_id", S), T.StructField("asset_type", S),
    T.StructField("installed_on", S), T.StructField("maintenance_count", D),
    T.StructField("maintenance_first_on", S), T.StructField("maintenance_last_on", S),
    T.StructField("maintenance_last_type", S), T.StructField("maintenance_types", S),
    T.StructField("days_since_maintenance", D), T.StructField("brand", S),
    T.StructField("component_voltage", S), T.StructField("voltage_level", S),
    T.StructField("kva_rating", D),
])

SCORE_FEED_SCHEMA = T.StructType([
    T.StructField("asset_ref", S), T.StructField("score_kind", S),
    T.StructField("source", S), T.StructField("score", D),
    T.StructField("delivered_at", TS),
])

FEATURE_RANKINGS_SCHEMA = T.StructType([
    T.StructField("ranking", S), T.StructField("feature", S),
    T.StructField("importance", D),
])

SCHEMAS = {
    "fault_log": FAULT_LOG_SCHEMA,
    "asset_register": ASSET_REGISTER_SCHEMA,
    "score_feed": SCORE_FEED_SCHEMA,
    "feature_rankings": FEATURE_RANKINGS_SCHEMA,
}

# Columns the fault cleaning cannot run without.
REQUIRED_FAULT_COLUMNS = ["cbs_id", "asset_type", "installed_on", "started_at",
                          "ended_at", "duration_raw", "cause_code"]


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` under ``source_dir``.

    A folder of Parquet files named ``name`` or a single ``name.parquet``
    are both accepted.
    """
    plain = os.path.join(source_dir, name)
    if source_dir.startswith(("s3:", "s3a:", "gs:", "abfs:", "hdfs:")):
        return plain + ".parquet"
    return plain if os.path.isdir(plain) else plain + ".parquet"


def read_table(spark: SparkSession, source_dir: str, name: str,
               declared: bool = True) -> DataFrame:
    """Read raw table ``name`` with its declared schema when it has one."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(source_dir, name))


#: Unicode's white space, no-break spaces and tabs included.
WHITE_SPACE = "[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+"


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Usable names for an export's untidy headers: no outer white space, '_' for each inner run of it."""
    outer = f"^{WHITE_SPACE}|{WHITE_SPACE}$"
    return df.toDF(*[re.sub(WHITE_SPACE, "_", re.sub(outer, "", c)) for c in df.columns])


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV export (the BOM of UTF-8 exports is dropped on read)."""
    reader = spark.read.option("header", True).option("encoding", "UTF-8")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
