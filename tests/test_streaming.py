"""Streaming jobs: arrival order, batching and restarts do not change the result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from talkshelf import schemas
from talkshelf.plans import talks as talks_plan
from talkshelf.plans import videos as videos_plan
from talkshelf.streaming import jobs
from tests.oracle import assert_same


def _split(spark, base, name, folder, parts=4, seed=1):
    """Copy a table as ``parts`` files in shuffled order, for a stream to pick up."""
    df = spark.read.schema(schemas.RAW[name]).parquet(os.path.join(base, f"{name}.parquet"))
    df = df.withColumn("__p", F.pmod(F.xxhash64(F.to_json(F.struct("*")), F.lit(seed)), F.lit(parts)))
    paths = []
    for p in range(parts):
        path = os.path.join(folder, name, f"part={p}")
        df.filter(F.col("__p") == p).drop("__p").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stream_in_two_runs(spark, base, name, run, scratch):
    """Feed half the files, stop, feed the rest, and restart from the saved progress."""
    paths = _split(spark, base, name, os.path.join(scratch, "parts"))
    live = os.path.join(scratch, "live", name)
    os.makedirs(live)
    out, state = os.path.join(scratch, "out"), os.path.join(scratch, "state")
    for i, p in enumerate(paths):
        os.symlink(p, os.path.join(live, f"p{i}"))
        if i == 1:
            run(live + "/*", out, state)
    run(live + "/*", out, state)
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stream_tag_counts_resumes(spark, data_dir, scratch_dir, tables):
    base = os.path.join(data_dir, tables)
    out = _stream_in_two_runs(
        spark, base, "talk_tags",
        lambda src, out, st: jobs.stream_tag_counts(spark, src, out, st, max_files=1), scratch_dir,
    )
    assert_same(spark.read.parquet(out), base,
                "SELECT tag, count(*) AS rows FROM talk_tags WHERE tag IS NOT NULL GROUP BY tag")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stream_match_coverage_resumes(spark, data_dir, scratch_dir, tables):
    base = os.path.join(data_dir, tables)
    out = _stream_in_two_runs(
        spark, base, "video_matches",
        lambda src, out, st: jobs.stream_match_coverage(spark, src, out, st, max_files=1), scratch_dir,
    )
    assert_same(spark.read.parquet(out), base, videos_plan.MATCH_COVERAGE_SQL)


def test_stream_video_stats_ignores_repeats(spark, data_dir, scratch_dir):
    base = os.path.join(data_dir, "sf0.01")
    out = _stream_in_two_runs(
        spark, base, "stats_responses",
        lambda src, out, st: jobs.stream_video_stats(spark, src, out, st, max_files=1), scratch_dir,
    )
    # Merging every response again changes nothing.
    from talkshelf.plans.stored import merge_video_stats
    merge_video_stats(spark, out, spark.read.schema(schemas.STATS_RESPONSES).parquet(os.path.join(base, "stats_responses.parquet")))
    assert_same(jobs.read_video_stats(spark, out), base, videos_plan.VIDEO_STATS_CURRENT_SQL)


def test_stream_build_talks_any_interleaving(spark, data_dir, scratch_dir):
    base = os.path.join(data_dir, "odd")
    live = {}
    out, state = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "state")
    names = ["talk_tags", "talk_details", "related_videos", "talk_list"]
    splits = {n: _split(spark, base, n, os.path.join(scratch_dir, "parts"), parts=2) for n in names}
    for n in names:
        live[n] = os.path.join(scratch_dir, "live", n)
        os.makedirs(live[n])
    sources = {n: live[n] + "/*" for n in names}
    # Tags, details and related rows of the first half arrive before any talk row.
    for step in range(2):
        for n in names:
            os.symlink(splits[n][step], os.path.join(live[n], f"p{step}"))
        jobs.stream_build_talks(spark, sources, out, state, max_files=1)
    assert_same(jobs.read_talk_documents(spark, out), base, talks_plan.BUILD_TALKS_SQL)
