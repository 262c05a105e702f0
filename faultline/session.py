"""Session helpers: sensible defaults and the shared work folder."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "faultline",
                conf: dict | None = None) -> SparkSession:
    """Return a session with the defaults the library relies on.

    Zone-less timestamps and a UTC session keep parsed wall-clock times as
    written; AQE re-plans joins and coalesces small shuffle partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A folder under the cluster's shared checkpoint location.

    The location comes from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory), else the SQL warehouse folder. Jobs that must survive lost executors or a restart
    write their intermediate tables there, never to machine-local storage.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        # The warehouse location is shared storage on a cluster as well.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = os.path.join(warehouse.rstrip("/"), "_faultline_work")
    return os.path.join(str(base).rstrip("/"), name)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` when unset.

    Only callers that own a throwaway environment (tests, local runs) should
    pass a fallback; on a cluster the setting is already present.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = fallback
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(base))
    return str(base)


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df, eager: bool = True):
    """Cut the lineage of a frame that an iterative fit will scan many times.

    With a checkpoint folder configured the frame is written there
    (``checkpoint``), which survives lost executors; otherwise it is
    persisted in memory with spill to disk.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None):
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
        return df.checkpoint(eager=eager)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    if eager:
        out.count()
    return out


def bound_arrow_batches(spark: SparkSession, size: str = "4m") -> None:
    """From now on, hand at most ``size`` of rows to Python at once.

    The default bounds the number of rows, which says little where a row is a
    document; large batches stay in the memory of every Python worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def concurrently(jobs: dict[str, Callable]) -> dict:
    """Results of independent functions whose Spark jobs run at the same time.

    A fit is a chain of short jobs that leaves most of a cluster idle; several
    of them fill it. The first error is raised once all have ended.
    """
    if not jobs:
        return {}
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = {name: pool.submit(job) for name, job in jobs.items()}
    return {name: r.result() for name, r in running.items()}
