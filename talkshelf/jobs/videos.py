"""Video-platform jobs over a folder of inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talkshelf import schemas
from talkshelf.plans import talks as talk_plan
from talkshelf.plans import videos as plan
from talkshelf.plans import settle
from talkshelf.session import scratch_path
from talkshelf.sources import Tables, read_saved_responses, read_version, store, write_json_lines, write_version


def flatten_stats_responses(spark: SparkSession, base: str) -> DataFrame:
    """One row per video item of the saved statistics responses."""
    return plan.flatten_stats_responses(Tables(spark, base).stats_responses)


def write_stats_items(spark: SparkSession, base: str, out: str) -> None:
    """Store the flattened video items as JSON Lines."""
    write_json_lines(flatten_stats_responses(spark, base), out)


def video_stats_current(spark: SparkSession, base: str) -> DataFrame:
    """One current statistics row per video."""
    return plan.video_stats_current(flatten_stats_responses(spark, base))


def engagement_rates(spark: SparkSession, base: str) -> DataFrame:
    """Likes and comments per view for each video with views."""
    return plan.engagement_rates(video_stats_current(spark, base))


def flatten_playlist_pages(spark: SparkSession, base: str) -> DataFrame:
    """One row per upload listed in the saved channel pages."""
    return plan.flatten_playlist_pages(Tables(spark, base).playlist_pages)


def uploads_playlist_id(spark: SparkSession, base: str) -> DataFrame:
    """The uploads playlist id of each saved channel lookup."""
    return plan.uploads_playlist_id(Tables(spark, base).channel_info)


def slug_video_views(spark: SparkSession, base: str) -> DataFrame:
    """(slug, video_views) over all matched videos of a slug."""
    t = Tables(spark, base)
    return plan.slug_video_views(t.video_matches, video_stats_current(spark, base))


def platform_view_gap(spark: SparkSession, base: str) -> DataFrame:
    """Video views against site views per listed talk."""
    t = Tables(spark, base)
    return plan.platform_view_gap(
        t.talk_list, talk_plan.talk_view_counts(t.related_videos), slug_video_views(spark, base)
    )


def talks_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Talks and video views per year of publication."""
    t = Tables(spark, base)
    return plan.talks_by_year(talk_plan.talk_rows(t.talk_list, t.talk_details), slug_video_views(spark, base))


def top_videos(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The talks with the most video views."""
    return plan.top_videos(Tables(spark, base).talk_list, slug_video_views(spark, base), k)


def match_coverage(spark: SparkSession, base: str) -> DataFrame:
    """How many match rows lack a video, as a count and a fraction."""
    return plan.match_coverage(Tables(spark, base).video_matches)


def unmatched_talks(spark: SparkSession, base: str) -> DataFrame:
    """Listed talks without a matched video."""
    t = Tables(spark, base)
    return plan.unmatched_talks(t.talk_list, t.video_matches)


def missing_video_stats(spark: SparkSession, base: str) -> DataFrame:
    """Matched videos the statistics service returned nothing for."""
    t = Tables(spark, base)
    return plan.missing_video_stats(t.video_matches, flatten_stats_responses(spark, base))


def channel_videos_unmatched(spark: SparkSession, base: str) -> DataFrame:
    """Channel uploads no talk is matched to."""
    t = Tables(spark, base)
    return plan.channel_videos_unmatched(flatten_playlist_pages(spark, base), t.video_matches)


def match_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Videos matched to two or more talks."""
    return plan.match_conflicts(Tables(spark, base).video_matches)


def one_to_one_matches(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The match table with one video per talk and one talk per video, written to ``out`` and read back."""
    settled = settle.one_to_one_matches(Tables(spark, base).video_matches)
    return store(settled, out or scratch_path(spark, "one-to-one-matches"))


def import_saved_responses(spark: SparkSession, saved: str, responses: str, broken: str, multiline: bool = True) -> DataFrame:
    """Load the statistics responses saved as JSON under ``saved``; return them.

    The collection ``responses`` gets the readable ones, with fields unknown to the library in
    ``record``, and ``broken`` gets the text of the others and their file. Both switch to their new version at once,
    so loading again after a stop or a repair replaces what was there.
    """
    read, unreadable = read_saved_responses(spark, saved, schemas.STATS_RESPONSES, multiline=multiline)
    write_version(unreadable, broken)
    write_version(read, responses)
    return read_version(spark, responses)
