"""Stored tables kept current by upserts: video statistics and talk documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkshelf import schemas
from talkshelf.operators.upsert import max_combine, read_stored, replace_combine, upsert
from talkshelf.plans.talks import build_talks
from talkshelf.plans.videos import flatten_stats_responses, video_stats_current

VIDEO_STATS_SCHEMA = T.StructType(
    [T.StructField("video_id", T.StringType())]
    + [T.StructField("title", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in schemas.VIDEO_STATS_CURRENT[2:]]
)


def merge_video_stats(spark: SparkSession, stored_path: str, new_responses: DataFrame, buckets: int = 64) -> DataFrame:
    """Upsert newly saved responses into the per-video statistics table at ``stored_path``.

    Every counter and the title become the larger of stored and new values
    (nulls lose), and new videos are inserted, so the table equals the
    current statistics over all responses merged so far, in any order and
    however often the same responses are merged. Returns the table.
    """
    new = video_stats_current(flatten_stats_responses(new_responses))
    upsert(spark, stored_path, new, "video_id", max_combine("video_id", schemas.VIDEO_STATS_CURRENT[1:]), buckets)
    return read_stored(spark, stored_path, VIDEO_STATS_SCHEMA).select(*schemas.VIDEO_STATS_CURRENT)


def upsert_talk_documents(
    spark: SparkSession,
    stored_path: str,
    new_talk_list: DataFrame,
    talk_details: DataFrame,
    talk_tags: DataFrame,
    related_videos: DataFrame,
    buckets: int = 64,
) -> DataFrame:
    """Merge newly arrived talk_list rows into stored talk documents keyed by slug.

    The documents of an arriving slug are rebuilt from its new rows and
    replace every stored document of that slug; other slugs keep theirs.
    Rows without a slug cannot be keyed and are not stored. Returns the table.
    """
    docs = build_talks(new_talk_list.filter(F.col("slug").isNotNull()), talk_details, talk_tags, related_videos)
    upsert(spark, stored_path, docs, "slug", replace_combine("slug"), buckets)
    stored = spark.read.parquet(stored_path).drop("bucket")
    return stored.select(*docs.columns)
