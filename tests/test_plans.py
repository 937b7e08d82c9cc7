"""Physical plans: no nested-loop joins for name matching, filters reach the scans."""

from __future__ import annotations

import os


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_talk_rows_are_shuffled_once_for_all_joins_on_id(spark):
    from talkshelf.plans.talks import build_talks
    from tests.golden import frames

    g = frames(spark)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = _plan(build_talks(g["talk_list"], g["talk_details"], g["talk_tags"], g["related_videos"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 4
