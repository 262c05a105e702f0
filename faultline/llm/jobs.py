"""Jobs over a folder of tables: ``documents`` and what belongs to them.

Each job is a function of ``(spark, source_dir)`` that applies one operator of
this package, with its production settings, to the whole ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.llm import (decontaminate, filter_audit, infill, jaccard_join, language, licenses, mixing, near_duplicates,
                           personal_data, quality, repeated_passages, scoring, sharding)
from faultline.session import bound_arrow_batches


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark."""
    return decontaminate.contamination_report(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data and secrets in every document."""
    return personal_data.personal_data_report(_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, with a held-out quarter to judge it by."""
    return language.language_report(_table(spark, source_dir, "documents"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in forty shards of near-equal bytes."""
    return sharding.shard_report(_table(spark, source_dir, "documents"))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order in which training reads the documents, small sources repeated."""
    return mixing.mixture_report(_table(spark, source_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    bound_arrow_batches(spark)
    return near_duplicates.near_duplicate_report(_table(spark, source_dir, "documents"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License statements in every document."""
    return licenses.license_report(_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text measures and the cleaning verdict of every document."""
    return quality.quality_report(_table(spark, source_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that stand elsewhere too."""
    return repeated_passages.repeated_passage_report(_table(spark, source_dir, "documents"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How probable every document is under a language model of the corpus."""
    return scoring.score_report(_table(spark, source_dir, "documents"))


def documents_for_infilling(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every document is cut and rearranged for fill-in-the-middle training."""
    return infill.infill_report(_table(spark, source_dir, "documents"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word shingles."""
    return jaccard_join.similar_text_groups(_table(spark, source_dir, "documents"))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each text filter removes from every language, in every order of the filters."""
    return filter_audit.filter_audit(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))
