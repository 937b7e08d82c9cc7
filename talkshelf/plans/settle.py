"""Settling the match table: at most one video per talk and one talk per video."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkshelf.operators.joins import left_join_keyed
from talkshelf.session import checkpoint_dir


def one_to_one_matches(video_matches: DataFrame) -> DataFrame:
    """(slug, yt_id, yt_title, score): every slug with the video it keeps, if any.

    Candidates are taken from the highest score down (ties by slug, then
    video id; a missing score ranks last), and one is kept when neither its
    talk nor its video is taken yet. All candidates that rank first for both
    their talk and their video are kept at once, round by round, which gives
    the same result as going through them one by one. A round is needed only
    where candidates still compete, so there are as many as the longest chain
    of talks and videos that outrank each other.
    """
    checkpoint_dir(video_matches.sparkSession)
    score = F.when(~F.isnan("score"), F.col("score"))
    candidates = (
        video_matches.filter(F.col("slug").isNotNull() & F.col("yt_id").isNotNull())
        .groupBy("slug", "yt_id")
        .agg(F.max(score).alias("score"), F.max("yt_title").alias("yt_title"))
        .withColumn("__rank", F.struct(F.col("score").isNull(), -F.col("score"), "slug", "yt_id"))
        .checkpoint()
    )
    open_pairs, kept = candidates, candidates.limit(0)
    while not open_pairs.isEmpty():
        for side in ("slug", "yt_id"):
            best = open_pairs.groupBy(side).agg(F.min("__rank").alias(f"__best_{side}"))
            open_pairs = open_pairs.join(best, side)
        first = (F.col("__rank") == F.col("__best_slug")) & (F.col("__rank") == F.col("__best_yt_id"))
        won = open_pairs.filter(first).select(*candidates.columns).checkpoint()
        kept = kept.unionByName(won)
        open_pairs = open_pairs.select(*candidates.columns)
        for side in ("slug", "yt_id"):
            open_pairs = open_pairs.join(won.select(side), side, "left_anti")
        open_pairs = open_pairs.checkpoint()
    slugs = video_matches.select("slug").filter(F.col("slug").isNotNull()).distinct()
    return left_join_keyed(slugs, kept.select("slug", "yt_id", "yt_title", "score"), "slug")
