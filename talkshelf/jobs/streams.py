"""Streaming jobs run once over a folder of inputs.

Each function streams the named input files through the incremental job
until all available files are processed, then returns the result table.
State and output live in a fresh folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from talkshelf.session import scratch_path
from talkshelf.sources import Tables
from talkshelf.streaming import jobs as streaming


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    work = scratch_path(spark, name)
    return os.path.join(work, "out"), os.path.join(work, "state")


def stream_tag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running tag row counts after streaming the whole tag input."""
    out, state = _folders(spark, "stream_tag_counts")
    streaming.stream_tag_counts(spark, Tables(spark, base).path("talk_tags"), out, state)
    return spark.read.parquet(out)


def stream_match_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Match coverage after streaming the whole match input."""
    out, state = _folders(spark, "stream_match_coverage")
    streaming.stream_match_coverage(spark, Tables(spark, base).path("video_matches"), out, state)
    return spark.read.parquet(out)


def stream_video_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-video statistics after streaming all saved responses."""
    out, state = _folders(spark, "stream_video_stats")
    streaming.stream_video_stats(spark, Tables(spark, base).path("stats_responses"), out, state)
    return streaming.read_video_stats(spark, out)


def stream_build_talks(spark: SparkSession, base: str) -> DataFrame:
    """Talk documents after streaming the four talk inputs."""
    out, state = _folders(spark, "stream_build_talks")
    t = Tables(spark, base)
    sources = {n: t.path(n) for n in ("talk_list", "talk_details", "talk_tags", "related_videos")}
    streaming.stream_build_talks(spark, sources, out, state)
    return streaming.read_talk_documents(spark, out)
