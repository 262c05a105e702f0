"""Publish tables together: readers see all tables of a run, or those of the run before.

A run writes its tables into a new folder that nobody knows yet. One small
record, put in place by a rename, then names that folder. Nothing is overwritten
or deleted, so a run that stops part-way leaves the published tables as they were.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from faultline.session import unique_name


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _file_system(spark, path)
    return fs.exists(p)


def put_record(spark: SparkSession, folder: str, number: int, record: dict) -> None:
    """Add record ``number`` to a folder of records; readers never see half of it."""
    target, fs = _file_system(spark, os.path.join(folder, f"{number:012d}.json"))
    draft, _ = _file_system(spark, os.path.join(folder, f".{unique_name('draft')}"))
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(record | {"number": number}).encode()))
    out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise FileExistsError(f"{target} is there already: another run was faster")


def records(spark: SparkSession, folder: str) -> list[dict]:
    """All records of a folder, by number."""
    p, fs = _file_system(spark, folder)
    if not fs.exists(p) or not any(s.getPath().getName().endswith(".json") for s in fs.listStatus(p)):
        return []
    return sorted((json.loads(r[0]) for r in spark.read.text(folder).collect()), key=lambda r: r["number"])


def write_counted(df: DataFrame, path: str) -> int:
    """Write a new Parquet table and return its rows, counted while they are written."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return seen.get["rows"]


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> dict[str, int]:
    """Write ``tables`` below ``root`` and make them the current ones together; rows by table."""
    run = unique_name("run")
    rows = {name: write_counted(df, os.path.join(root, run, name)) for name, df in tables.items()}
    before = records(spark, os.path.join(root, "published"))
    put_record(spark, os.path.join(root, "published"), before[-1]["number"] + 1 if before else 0, {"run": run, "rows": rows})
    return rows


def published_rows(spark: SparkSession, root: str) -> dict[str, int]:
    """Rows by table of the current run; empty before the first one."""
    runs = records(spark, os.path.join(root, "published"))
    return runs[-1]["rows"] if runs else {}


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the current run."""
    runs = records(spark, os.path.join(root, "published"))
    if not runs or name not in runs[-1]["rows"]:
        raise FileNotFoundError(f"{name} is not published in {root}")
    return spark.read.parquet(os.path.join(root, runs[-1]["run"], name))
