"""Shards of nearly equal size, and how few documents another number of shards moves."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest

from talkshelf.llm.sharding import assign_shards


def made_up_rows(n=4000):
    rng = random.Random(8)
    rows = [(i, "é" * int(rng.paretovariate(0.9) * 20) if i % 50 else None) for i in range(n)]
    # a third of all rows have the same text
    return [(i, "the same text" if i % 3 == 0 else t and t[:1_000]) for i, t in rows] + [(n, "")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(*r, 9, 9) for r in made_up_rows()], "doc_id long, text string, shard int, size int").repartition(3)


@pytest.mark.parametrize("shards,slack", [(8, 0.001), (3, 0.05), (1, 0.0)])
def test_shards_are_nearly_equal(documents, shards, slack):
    texts, slots, sizes = dict(made_up_rows()), defaultdict(list), defaultdict(int)
    rows = assign_shards(documents, shards=shards, slack=slack).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert sorted(slots) == list(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    average = sum(sizes.values()) / shards
    assert max(sizes.values()) < average * (1.01 + slack) and min(sizes.values()) > average * (0.99 - shards * slack)


def test_one_more_shard_moves_few_documents(documents):
    before, after = ({r.doc_id: r.shard for r in assign_shards(documents, shards=n, slack=0.05).collect()} for n in (8, 9))
    moved = sum(before[i] != after[i] for i in before) / len(before)
    # Numbering documents anew would move eight in nine; a ninth has to move.
    assert 1 / 12 < moved < 1 / 4
    assert before == {r.doc_id: r.shard for r in assign_shards(documents.repartition(5), shards=8, slack=0.05).collect()}


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert assign_shards(spark.createDataFrame([], schema)).count() == 0
    rows = assign_shards(spark.createDataFrame([(None, None), (None, "a"), (None, "b"), (1, "a"), (1, "a")], schema)).collect()
    assert len(rows) == 5 and len({r.shard for r in rows if r.doc_id == 1}) == 1
