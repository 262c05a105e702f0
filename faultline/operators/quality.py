"""Data-quality reports on raw and clean tables.

Each report is one aggregation pass whose single wide row is unpivoted into
one row per column or rule, so no report scans a table more than once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.functions.dates import parse_mixed_dates
from faultline.functions.literals import ts_lit

TYPE_NAMES = {"timestamp_ntz": "timestamp"}


def _unpivot(row_df: DataFrame, structs: list[Column], alias: str = "_r") -> DataFrame:
    return row_df.select(F.explode(F.array(*structs)).alias(alias)).select(f"{alias}.*")


def type_name(dtype: T.DataType) -> str:
    name = dtype.simpleString()
    return TYPE_NAMES.get(name, name)


def missingness_report(df: DataFrame) -> DataFrame:
    """Per column: NULL count, percent of rows (2 dp, half-even) and type."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("missing"),
                        F.bround(F.lit(100.0) * F.col(f"_m{i}") / F.col("_rows"), 2).alias("percent"),
                        F.lit(type_name(df.schema[c].dataType)).alias("type"))
               for i, c in enumerate(cols)]
    return _unpivot(agg, structs)


def missingness_by_type(raw: DataFrame, type_col: str = "asset_type",
                        checks: Sequence[tuple[str, str]] = (("installed_on", "missing_installed"),
                                                             ("started_at", "missing_started"),
                                                             ("duration_raw", "missing_duration"))
                        ) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("rows")]
    for col, name in checks:
        aggs.append(F.count_if(F.col(col).isNull()).alias(name) if col in raw.columns
                    else F.lit(0).cast("bigint").alias(name))
    return raw.groupBy(type_col).agg(*aggs)


COMPLETENESS_ATTRIBUTES = ["maintenance_count", "maintenance_last_at", "maintenance_first_at",
                           "maintenance_last_type", "brand", "kva", "voltage_class"]


def maintenance_completeness(register: DataFrame,
                             attributes: Sequence[str] = COMPLETENESS_ATTRIBUTES) -> DataFrame:
    """Filled count and percent of each attribute, by asset type and overall."""
    aggs = [F.count(F.lit(1)).alias("_rows"),
            F.count_if(F.col("maintenance_count") > 0).alias("_with")]
    aggs += [F.count(a).alias(f"_f{i}") for i, a in enumerate(attributes)]
    by_type = register.groupBy("asset_type").agg(*aggs).withColumn("overall", F.lit(False))
    overall = register.agg(*aggs).select(F.lit(None).cast("string").alias("asset_type"), "*") \
        .withColumn("overall", F.lit(True))
    both = by_type.unionByName(overall)
    structs = [F.struct(F.col("overall"), F.col("asset_type"), F.lit(a).alias("attribute"),
                        F.col("_rows").alias("rows"), F.col(f"_f{i}").alias("filled"),
                        F.bround(F.lit(100.0) * F.col(f"_f{i}") / F.col("_rows"), 1).alias("percent"),
                        F.col("_with").alias("with_maintenance"))
               for i, a in enumerate(attributes)]
    return both.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def check_required_columns(spark: SparkSession, df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Required columns absent from ``df`` (schema only; reads no rows)."""
    absent = [(c,) for c in required if c not in df.columns]
    return spark.createDataFrame(absent, "column string")


def check_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    present = [c for c in columns if c in df.columns]
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(present)])
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("nulls"),
                        F.bround(F.lit(100.0) * F.col(f"_n{i}") / F.col("_rows"), 2).alias("percent"),
                        (F.col(f"_n{i}") == 0).alias("passes"))
               for i, c in enumerate(present)]
    return _unpivot(agg, structs)


def check_date_range(raw: DataFrame, columns: Sequence[str],
                     min_date: dt.datetime = dt.datetime(1950, 1, 1),
                     max_date: dt.datetime = dt.datetime(2030, 12, 31)) -> DataFrame:
    present = [c for c in columns if c in raw.columns]
    parsed = raw.select(*present, *[parse_mixed_dates(c).alias(f"_p{i}") for i, c in enumerate(present)])
    aggs = []
    for i, c in enumerate(present):
        p = F.col(f"_p{i}")
        aggs += [F.count_if(F.col(c).isNotNull() & p.isNull()).alias(f"_u{i}"),
                 F.count_if(p < ts_lit(min_date)).alias(f"_e{i}"),
                 F.count_if(p > ts_lit(max_date)).alias(f"_l{i}")]
    agg = parsed.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"_u{i}").alias("unparseable"),
                        F.col(f"_e{i}").alias("too_early"), F.col(f"_l{i}").alias("too_late"),
                        ((F.col(f"_e{i}") + F.col(f"_l{i}")) == 0).alias("passes"))
               for i, c in enumerate(present)]
    return _unpivot(agg, structs)


def check_numeric_range(df: DataFrame, rules: Sequence[tuple[str, float, float]]) -> DataFrame:
    present = [r for r in rules if r[0] in df.columns]
    agg = df.agg(*[F.count_if((F.col(c) < lo) | (F.col(c) > hi)).alias(f"_o{i}")
                   for i, (c, lo, hi) in enumerate(present)])
    structs = [F.struct(F.lit(c).alias("column"), F.lit(float(lo)).alias("min_value"),
                        F.lit(float(hi)).alias("max_value"), F.col(f"_o{i}").alias("outside"),
                        (F.col(f"_o{i}") == 0).alias("passes"))
               for i, (c, lo, hi) in enumerate(present)]
    return _unpivot(agg, structs)


def check_unique_key(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring more than once, their copies, and whether the copies are identical.

    Rows are first reduced to distinct full rows with counts (map-side), so a
    key's copies are never gathered as a list.
    """
    variants = df.groupBy(*df.columns).count()
    per_key = variants.groupBy(key).agg(F.sum("count").alias("copies"),
                                       F.count(F.lit(1)).alias("_variants"))
    return per_key.where(F.col("copies") > 1).select(
        key, "copies", (F.col("copies") - 1).alias("extra"), (F.col("_variants") == 1).alias("identical"))


def check_allowed_values(df: DataFrame, column: str, allowed: Sequence[str],
                         max_samples: int = 10) -> DataFrame:
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
    counts = bad.agg(F.count(F.lit(1)).alias("invalid")).withColumn("_k", F.lit(1))
    samples = (bad.select(column).distinct().orderBy(column).limit(max_samples)
               .agg(F.sort_array(F.collect_list(column)).alias("samples")).withColumn("_k", F.lit(1)))
    return counts.join(samples, "_k").select(
        F.lit(column).alias("column"), "invalid",
        F.coalesce(F.col("samples"), F.array().cast("array<string>")).alias("samples"),
        (F.col("invalid") == 0).alias("passes"))


def check_constant_columns(df: DataFrame) -> DataFrame:
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, (T.LongType, T.IntegerType, T.DoubleType, T.FloatType,
                                          T.ShortType, T.DecimalType))]
    aggs = []
    for i, c in enumerate(numeric):
        aggs += [F.count(c).alias(f"_c{i}"), F.min(c).cast("double").alias(f"_lo{i}"),
                 F.max(c).cast("double").alias(f"_hi{i}")]
    agg = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"_c{i}").alias("non_null"),
                        (F.col(f"_c{i}") == 0).alias("all_null"),
                        ((F.col(f"_c{i}") > 0) & (F.col(f"_lo{i}") == F.col(f"_hi{i}"))).alias("constant"))
               for i, c in enumerate(numeric)]
    return _unpivot(agg, structs)


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """Rows, columns, NULL cells and duplicate rows (NULL equals NULL, NaN equals NaN)."""
    cols = df.columns
    nulls = sum((F.col(c).isNull().cast("bigint") for c in cols), F.lit(0).cast("bigint"))
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"),
                                          F.first(nulls).alias("_nulls"))
    agg = distinct_rows.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("_distinct"),
                            F.sum(F.col("_nulls") * F.col("_n")).alias("null_cells"))
    return agg.select(
        F.lit(name).alias("table"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.lit(len(cols)).alias("columns"),
        F.coalesce("null_cells", F.lit(0)).cast("bigint").alias("null_cells"),
        F.bround(F.lit(100.0) * F.col("null_cells") / (F.col("rows") * F.lit(len(cols))), 2)
        .alias("null_percent"),
        (F.coalesce("rows", F.lit(0)) - F.col("_distinct")).cast("bigint").alias("duplicate_rows"))


def feature_distribution(df: DataFrame, features: Sequence[str]) -> DataFrame:
    aggs = []
    for i, c in enumerate(features):
        aggs += [F.avg(c).alias(f"_a{i}"), F.max(c).cast("double").alias(f"_x{i}"),
                 F.count_if(F.col(c).isNull()).alias(f"_m{i}")]
    agg = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("feature"), F.bround(F.col(f"_a{i}"), 2).alias("mean"),
                        F.bround(F.col(f"_x{i}"), 2).alias("max"), F.col(f"_m{i}").alias("missing"))
               for i, c in enumerate(features)]
    return _unpivot(agg, structs)


def feature_sanity(master: DataFrame) -> DataFrame:
    return master.agg(F.count(F.lit(1)).alias("assets"),
                      F.count_if(F.col("age_days") < 0).alias("negative_age"),
                      F.count_if(F.col("asset_id").isNull()).alias("missing_id"))
