"""Incremental merge of monthly fault-log extracts into a table keyed by ticket.

The table lives in a folder as numbered versions plus a manifest of applied
extracts. A batch reads the current version and the pending extracts,
keeps per ticket the row of the latest extract (one ``groupBy`` with a
map-side ``max_by``), writes the next version, and only then records the
extracts in the manifest. A stop at any point leaves the last committed
version intact; a restart recomputes the unfinished version from scratch,
so no extract is applied twice and the result does not depend on how
extracts were grouped into batches.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.sources.releases import exists

MANIFEST_SCHEMA = T.StructType([T.StructField("extracted_at", T.TimestampNTZType()),
                                T.StructField("version", T.LongType())])


def _manifest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = os.path.join(table_dir, "manifest")
    if not exists(spark, path):
        return None
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def current_version(spark: SparkSession, table_dir: str) -> int | None:
    m = _manifest(spark, table_dir)
    if m is None:
        return None
    return m.agg(F.max("version")).first()[0]


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    v = current_version(spark, table_dir)
    if v is None:
        return None
    return spark.read.parquet(os.path.join(table_dir, f"v={v}"))


def merge_latest(rows: DataFrame, key: str = "record_no", order: str = "extracted_at") -> DataFrame:
    """Per key, the row with the greatest ``order`` (copies at one ``order`` are identical)."""
    cols = rows.columns
    picked = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r"))
    return picked.select("_r.*")


def apply_extracts(spark: SparkSession, source: DataFrame, table_dir: str,
                   extracts_per_batch: int | None = None, key: str = "record_no",
                   order: str = "extracted_at") -> DataFrame:
    """Apply every pending extract of ``source`` (ascending) and return the merged table."""
    applied = _manifest(spark, table_dir)
    pending = source.select(order).distinct()
    if applied is not None:
        pending = pending.join(applied.select(order), order, "left_anti")
    # One value per monthly extract: a short list.
    todo = sorted(r[0] for r in pending.collect())
    size = extracts_per_batch or max(len(todo), 1)
    version = current_version(spark, table_dir)
    for start in range(0, len(todo), size):
        batch = todo[start:start + size]
        incoming = source.where(F.col(order).isin(*batch))
        current = read_current(spark, table_dir)
        rows = incoming if current is None else current.unionByName(incoming)
        nxt = 0 if version is None else version + 1
        merge_latest(rows, key, order).write.mode("overwrite").parquet(os.path.join(table_dir, f"v={nxt}"))
        spark.createDataFrame([(ts, nxt) for ts in batch], MANIFEST_SCHEMA) \
            .write.mode("append").parquet(os.path.join(table_dir, "manifest"))
        version = nxt
    out = read_current(spark, table_dir)
    return out if out is not None else merge_latest(source.limit(0), key, order)


def extract_batches(source: DataFrame, order: str = "extracted_at") -> Sequence:
    return sorted(r[0] for r in source.select(order).distinct().collect())
