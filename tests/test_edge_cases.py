"""Small inputs, made up for the tests, that the sample tables hardly hold."""

from __future__ import annotations

import os
import random
from talkshelf.operators.upsert import max_combine, read_stored, upsert
from talkshelf.plans.refresh import resume_video_fetch
from talkshelf.plans.settle import one_to_one_matches


def test_upsert_after_a_first_input_without_rows(spark, scratch_dir):
    path, schema = os.path.join(scratch_dir, "stored"), "id string, n long"
    for buckets, rows in ((4, []), (64, [("a", 1), ("b", 5)]), (7, [("a", 3)]), (2, [])):
        upsert(spark, path, spark.createDataFrame(rows, schema), "id", max_combine("id", ["n"]), buckets)
    assert sorted(map(tuple, read_stored(spark, path, schema).collect())) == [("a", 3), ("b", 5)]


def test_settled_matches_equal_taking_candidates_one_by_one(spark):
    rng = random.Random(7)
    scores = [None, float("nan"), 0.1, 0.5, 0.5, 0.9]
    rows = [(f"s{rng.randrange(25)}", rng.choice([None, *(f"v{n}" for n in range(20))]), rng.choice([None, "A", "B"]), rng.choice(scores)) for _ in range(150)]
    known = lambda x: -1.0 if x is None or x != x else x
    pairs = {}
    for slug, video, title, score in rows:
        if video:
            old = pairs.get((slug, video), (-1.0, ""))
            pairs[slug, video] = (max(old[0], known(score)), max(old[1], title or ""))
    want, videos = {slug: (None, None, None) for slug, *_ in rows}, set()
    for (slug, video), (score, title) in sorted(pairs.items(), key=lambda p: (-p[1][0], p[0])):
        if want[slug][0] is None and video not in videos:
            want[slug] = (video, title or None, None if score < 0 else score)
            videos.add(video)
    got = one_to_one_matches(spark.createDataFrame(rows, "slug string, yt_id string, yt_title string, score double")).collect()
    assert {r.slug: (r.yt_id, r.yt_title, r.score) for r in got} == want and len(got) == len(want)


def test_resumed_fetch_keeps_answers_when_a_request_fails(spark, scratch_dir):
    matches = spark.createDataFrame([(f"v{n}",) for n in range(6)] + [("v1",), (None,)], "yt_id string")
    path, log = os.path.join(scratch_dir, "responses"), os.path.join(scratch_dir, "asked")

    def service(fails):  # a made-up service that does not know v5
        def fetch(ids):
            with open(log, "a") as f:
                f.write(" ".join(ids) + "\n")
            if fails in ids:
                raise OSError("no answer")
            return {"kind": "k", "etag": "e", "items": [{"id": i} for i in ids if i != "v5"]}
        return fetch

    run = lambda fails: {r.yt_id for r in resume_video_fetch(matches, service(fails), path, 1, 2, backoff_s=0).collect() if r.answered}
    assert run("v3") == {"v0", "v1", "v2", "v4"}
    os.rename(log, log + ".first")
    assert run(None) == {"v0", "v1", "v2", "v3", "v4"}
    assert sorted(open(log).read().split()) == ["v3", "v5"]
