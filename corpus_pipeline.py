"""Prepare a training corpus: five stages from raw ``documents`` to shards.

Each stage is a function of ``(spark, docs, sf_dir)`` that works on all that the
stage before it kept. :func:`run` writes every stage's result as Parquet to the
shared work folder and reads it again, so a lost executor never repeats more
than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.llm import decontaminate, language, mixing, near_duplicates, sharding
from faultline.session import bound_arrow_batches, shared_work_dir, unique_name

#: Similarity of five-word shingles from which two documents are copies.
SHINGLE_WORDS, MIN_PERCENT = 5, 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the labelled languages, or have no letters."""
    bound_arrow_batches(spark)
    return language.keep_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    bound_arrow_batches(spark)
    return near_duplicates.drop_near_duplicates(docs, size=SHINGLE_WORDS, percent=MIN_PERCENT)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out; drop documents that are mostly benchmark."""
    bound_arrow_batches(spark)
    return decontaminate.remove_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources until the sources meet their weights."""
    return mixing.mix_sources(docs).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard that each document goes to."""
    return sharding.assign_shards(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the sharded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = shared_work_dir(spark, unique_name("corpus"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
