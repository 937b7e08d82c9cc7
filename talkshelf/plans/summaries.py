"""Approximate catalogue summaries computed in one pass over each input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkshelf.operators.sketches import approx_distinct, approx_quantiles, frequent_items


def approx_distinct_counts(
    talk_list: DataFrame, speaker_credits: DataFrame, talk_tags: DataFrame, items: DataFrame
) -> DataFrame:
    """Estimated distinct slugs, speaker credits, tags and returned videos (about 0.4% standard error)."""
    return (
        approx_distinct(talk_list, "slug", "slugs")
        .unionByName(approx_distinct(speaker_credits, "speakers", "speakers"))
        .unionByName(approx_distinct(talk_tags, "tag", "tags"))
        .unionByName(approx_distinct(items, "id", "videos"))
    )


def video_view_quantiles(current: DataFrame, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Median, 90th and 99th percentile of current video view counts."""
    return approx_quantiles(current, "view_count", list(qs))


def approx_top_tags(talk_tags: DataFrame, support: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Tags on at least ``support`` of all tag rows, with their estimated row counts."""
    tags = talk_tags.filter(F.col("tag").isNotNull()).select("tag")
    return frequent_items(tags, "tag", support, error).select(F.col("value").alias("tag"), "estimate")
