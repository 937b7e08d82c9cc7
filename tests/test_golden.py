"""The talk and speaker documents on a small catalogue whose answers are known."""

from __future__ import annotations

import pytest

from talkshelf.plans import quality, talks, videos
from tests.golden import frames


@pytest.fixture(scope="module")
def g(spark):
    return frames(spark)


def _by_slug(df, col):
    return {r["slug"]: r[col] for r in df.collect()}


def test_build_talks_nests_sorted_lists(g):
    docs = talks.build_talks(g["talk_list"], g["talk_details"], g["talk_tags"], g["related_videos"])
    tags = _by_slug(docs, "tags")
    assert tags["d"] == ["culture", "culture", "culture", "science"]
    assert tags["f"] is None and tags["g"] is None
    assert _by_slug(docs, "related")["a"] == ["2", "3"]
    assert _by_slug(docs, "description")["a"] == "First line\nsecond line"
    assert docs.count() == 7


def test_talks_full_statistics(g):
    items = videos.flatten_stats_responses(g["stats_responses"])
    docs = talks.build_talks(g["talk_list"], g["talk_details"], g["talk_tags"], g["related_videos"])
    av = talks.attach_video_stats(docs, g["video_matches"], items)
    full = talks.talks_full(
        av, talks.watch_next_picks(talks.tag_occurrences(docs)), talks.talk_view_counts(g["related_videos"])
    )
    st = {r["slug"]: tuple(r["statistics"]) for r in full.collect()}
    assert st["a"] == (100, 3000000000, 2, 10, 0)
    assert st["b"] == (200, 50, None, 5, 0)
    assert st["c"] == (300, None, None, None, None)
    assert st["e"] == (None, 3000000000, 2, 10, 0)
    assert st["f"] == (None,) * 5
