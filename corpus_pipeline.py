"""From raw documents to padded batches of clean, deduplicated and weighted training text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewright.llm import language, mixing, packing, text_dedup, toxicity
from edgewright.llm.tables import read, saved


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled documents teach."""
    return language.in_known_language(docs)


def harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, as learnt from the labels of the corpus."""
    return toxicity.harmless(docs, read(spark, sf_dir, "labels"))


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return text_dedup.without_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source has its target share."""
    return mixing.mix(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put documents of similar length into batches."""
    return packing.batches(docs)


STAGES = [
    ("language", known_language),
    ("toxicity", harmless),
    ("near-duplicates", distinct),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder, each to what the last one saved."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
