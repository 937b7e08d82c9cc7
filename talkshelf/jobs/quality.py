"""Data-quality jobs over a folder of inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talkshelf.plans import quality as plan
from talkshelf.plans.videos import flatten_stats_responses
from talkshelf.sources import Tables, write_documents


def key_audit(spark: SparkSession, base: str) -> DataFrame:
    """Talk rows and rows with a key."""
    return plan.key_audit(Tables(spark, base).talk_list)


def completeness_report(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per talk-document field."""
    t = Tables(spark, base)
    return plan.completeness_report(t.talk_list, t.talk_details, t.talk_tags, t.related_videos)


def orphan_rows(spark: SparkSession, base: str) -> DataFrame:
    """References to talk ids the talk list lacks."""
    t = Tables(spark, base)
    return plan.orphan_rows(t.talk_list, t.talk_details, t.talk_tags, t.related_videos)


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Key values occurring more than once."""
    t = Tables(spark, base)
    return plan.duplicate_keys(t.talk_list, t.video_matches, flatten_stats_responses(t.stats_responses))


def talk_list_validation(spark: SparkSession, base: str) -> DataFrame:
    """The rejected talk_list rows, each with the first check it failed."""
    _, rejected = plan.split_valid_rows(Tables(spark, base).talk_list)
    return rejected


def write_talk_list_validation(spark: SparkSession, base: str, clean_out: str, rejected_out: str) -> tuple[int, int]:
    """Store the clean talk table and the quarantined rows; return their row counts.

    Both outputs come from one tagged copy, written once to the clean path's
    sibling and read back, so the rows are split exactly once.
    """
    t = Tables(spark, base)
    tagged = plan.validate_talk_list(t.talk_list)
    staged = clean_out.rstrip("/") + ".tagged"
    write_documents(tagged, staged)
    tagged = spark.read.parquet(staged)
    clean = tagged.filter("reason IS NULL").drop("reason")
    rejected = tagged.filter("reason IS NOT NULL")
    write_documents(clean, clean_out)
    write_documents(rejected, rejected_out)
    return spark.read.parquet(clean_out).count(), spark.read.parquet(rejected_out).count()
