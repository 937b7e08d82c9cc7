"""Operators without SQL, each against a brute-force version on rows built here."""

from __future__ import annotations

import itertools
import os
import random

import pyarrow as pa
import pytest
from talkshelf.operators.lookup import batched_lookup
from talkshelf.operators.minhash import similar_pairs
from talkshelf.operators.sketches import approx_quantiles, frequent_items


def best_partners(lists, k, jaccard=False):
    """All pairs scored in plain Python: (key, rank) to (other, score)."""
    want = {}
    for a, own in lists.items():
        scores = []
        for b, theirs in lists.items():
            common = own.keys() & theirs.keys()
            if a != b and common:
                scores.append((-len(common) / len(own.keys() | theirs.keys()) if jaccard else -sum(own[e] * theirs[e] for e in common), b))
        want |= {(a, rank): (b, -score) for rank, (score, b) in enumerate(sorted(scores)[:k], 1)}
    return want


def test_similar_pairs_find_all_close_sets(spark):
    rnd = random.Random(5)
    base = [[f"w{rnd.randint(0, 5000)}" for _ in range(60)] for _ in range(30)]
    sets = {}
    for i, b in enumerate(base):
        sets[f"{i}"] = sorted(set(b))
        sets[f"{i}x"] = sorted(set(b[:-2] + ["extra"]))
    df = spark.createDataFrame(list(sets.items()), "id string, s array<string>")
    got = {(r["id_a"], r["id_b"]): r["jaccard"] for r in similar_pairs(df, "id", "s", 0.8).collect()}
    for a, b in itertools.combinations(sorted(sets), 2):
        sa, sb = set(sets[a]), set(sets[b])
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.9:
            assert got[(a, b)] == j
        if j < 0.8:
            assert (a, b) not in got


def test_frequent_items_guarantees(spark):
    rnd = random.Random(7)
    values = ["a"] * 3000 + ["b"] * 1500 + ["c"] * 95 + [f"r{rnd.randint(0, 4000)}" for _ in range(5405)]
    rnd.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(4)
    n = len(values)
    got = {r["value"]: r["estimate"] for r in frequent_items(df, "v", 0.01, 0.0005).collect()}
    true = {v: values.count(v) for v in set(values)}
    for v, c in true.items():
        if c >= 0.01 * n:
            assert v in got
    for v, est in got.items():
        assert true[v] >= 0.009 * n and abs(est - true[v]) <= 0.001 * n


def test_quantiles_are_input_values(spark):
    vals = list(range(1, 1001))
    df = spark.createDataFrame([(v,) for v in vals], "x long")
    got = {r["q"]: r["value"] for r in approx_quantiles(df, "x", [0.5, 0.9, 0.99]).collect()}
    for q, v in got.items():
        assert abs(v - q * 1000) <= 10


def test_batched_lookup_batches_and_retries(spark, scratch_dir):
    marker = os.path.join(scratch_dir, "failed-once")

    def fetch(ids):
        if not os.path.exists(marker):
            open(marker, "w").close()
            raise IOError("made-up transient failure for the test")
        return {"items": [{"id": i} for i in ids]}

    keys = spark.createDataFrame([(f"v{i}",) for i in range(51)] + [("v1",), (None,)], "k string").coalesce(1)
    out = batched_lookup(keys, "k", fetch, batch_size=50, partitions=1, backoff_s=0.01).collect()
    assert sorted(len(r["batch_keys"]) for r in out) == [1, 50]
    assert sorted(k for r in out for k in r["batch_keys"]) == sorted(f"v{i}" for i in range(51))
