"""Related-talk graph jobs over a folder of inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talkshelf.plans import related as plan
from talkshelf.plans.talks import talk_view_counts
from talkshelf.sources import Tables


def related_in_degree(spark: SparkSession, base: str) -> DataFrame:
    """How many talks list each talk as related."""
    return plan.related_in_degree(Tables(spark, base).related_videos)


def most_related_talks(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The talks most often listed as related."""
    return plan.most_related_talks(related_in_degree(spark, base), k)


def reciprocal_related(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of talks listing each other."""
    return plan.reciprocal_related(Tables(spark, base).related_videos)


def related_watch_next(spark: SparkSession, base: str) -> DataFrame:
    """The related talk with the most site views, per talk."""
    t = Tables(spark, base)
    return plan.related_watch_next(t.related_videos, talk_view_counts(t.related_videos))


def related_pagerank(spark: SparkSession, base: str) -> DataFrame:
    """PageRank of the related-talk graph."""
    t = Tables(spark, base)
    return plan.related_pagerank(t.talk_list, t.related_videos)


def related_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected clusters of the related-talk graph."""
    t = Tables(spark, base)
    return plan.related_components(t.talk_list, t.related_videos)


def related_hops(spark: SparkSession, base: str, source: str = "1") -> DataFrame:
    """Hop distance from one talk to every talk reachable from it."""
    t = Tables(spark, base)
    return plan.related_hops(t.talk_list, t.related_videos, source)
