"""The corpus pipeline: from raw documents to a shuffled training mixture.

``STAGES`` names the steps in order. Each takes (spark, documents, folder)
and returns the documents it keeps, with their columns; the last adds the
number of each copy. ``run`` applies all of them to the documents table of a
folder and cuts the lineage after each with a written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm import decontaminate, jaccard_join, language, line_dedup, mixing
from encore.llm.staging import Stage, read


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts far from every labelled language."""
    return language.keep_known_languages(docs)


def unique_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document has, exactly or nearly."""
    return line_dedup.drop_repeated_lines(docs)


def unique_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.drop_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return decontaminate.remove_passages(docs, read(spark, folder, "benchmark"))


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that the sources reach their target weights, and shuffle them."""
    return mixing.mixed_sources(docs)


STAGES = [
    ("language ID", known_languages),
    ("line dedup", unique_lines),
    ("near-copy removal", unique_documents),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixture),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    stage = Stage(spark, "corpus_pipeline")
    docs = read(spark, folder, "documents")
    for i, (_, step) in enumerate(STAGES):
        docs = stage.save(step(spark, docs, folder), f"stage_{i}")
    return docs
