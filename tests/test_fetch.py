"""A fetch that is stopped halfway and goes on later."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from talkshelf.plans import refresh


def recording_service(folder: str):
    """A made-up service that notes every id it is asked for and never knows those that end in 7."""

    def answer(ids: list[str]) -> dict:
        import uuid

        with open(f"{folder}/{uuid.uuid4()}", "w") as note:
            note.write("\n".join(ids))
        return {"kind": "videoListResponse", "etag": ids[0], "items": [{"id": i} for i in ids if not i.endswith("7")]}

    return answer


def asked(folder: str) -> list[list[str]]:
    return [open(f"{folder}/{name}").read().split("\n") for name in os.listdir(folder)]


def test_a_stopped_fetch_loses_one_slice_at_most(spark, scratch_dir, monkeypatch):
    ids = [f"v{i:03d}" for i in range(400)]
    matches = spark.createDataFrame([(i,) for i in [*ids, *ids[:9], None]], "yt_id string")
    saved, notes = os.path.join(scratch_dir, "saved"), os.path.join(scratch_dir, "notes")
    os.mkdir(notes)
    arguments = {"batch_size": 10, "partitions": 2, "slice_requests": 12}

    parse, slices = refresh.parse_responses, []

    def stopped_at_the_third(*args):
        slices.append(1)
        if len(slices) == 3:
            raise KeyboardInterrupt  # as if the process was killed
        return parse(*args)

    monkeypatch.setattr(refresh, "parse_responses", stopped_at_the_third)
    with pytest.raises(KeyboardInterrupt):
        refresh.resume_video_fetch(matches, recording_service(notes), saved, **arguments)
    monkeypatch.setattr(refresh, "parse_responses", parse)
    first = {i for request in asked(notes) for i in request}
    assert 100 < len(first) < 300

    result = refresh.resume_video_fetch(matches, recording_service(notes), saved, **arguments).collect()
    assert {r.yt_id: r.answered for r in result} == {i: not i.endswith("7") for i in ids}
    times = Counter(i for request in asked(notes) for i in request)
    assert all(len(request) <= 10 for request in asked(notes))
    assert all(n == 1 or i.endswith("7") for i, n in times.items()) and set(times) == set(ids)


def test_requests_of_a_run_are_limited(spark, scratch_dir):
    matches = spark.createDataFrame([(f"v{i:03d}",) for i in range(300)], "yt_id string")
    saved, notes = os.path.join(scratch_dir, "saved"), os.path.join(scratch_dir, "notes")
    os.mkdir(notes)
    runs, answered = 0, 0
    while answered < 270:
        before = len(asked(notes))
        rows = refresh.resume_video_fetch(matches, recording_service(notes), saved, 10, partitions=2, most_requests=15).collect()
        assert len(asked(notes)) - before <= 15
        answered, runs = sum(r.answered for r in rows), runs + 1
        assert runs < 10
    assert runs > 1
