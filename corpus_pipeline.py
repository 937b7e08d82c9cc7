"""From raw documents to a training mix: every stage filters what the one before it kept.

``run(spark, folder)`` reads ``documents`` from a folder of tables and applies
the stages in order. Each stage is written before the next one reads it, so a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talkshelf.llm.decontamination import without_benchmark
from talkshelf.llm.exact_duplicates import without_exact_duplicates
from talkshelf.llm.mixing import mixed_corpus
from talkshelf.llm.near_duplicates import without_near_duplicates
from talkshelf.llm.quality import without_poor_quality
from talkshelf.llm.storage import saved


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return without_poor_quality(docs)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class that shares 80% of its 5-word shingles."""
    return without_near_duplicates(docs, ngram=5, similarity=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten words in a row of a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"), window=10)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources weigh 1, 2, 3 in turn."""
    return mixed_corpus(docs, weights=(1, 2, 3), most_copies=3)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
