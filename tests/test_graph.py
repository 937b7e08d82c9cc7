"""PageRank against a numpy power iteration run to full convergence, components against union-find."""

from __future__ import annotations

import os
import random

import numpy as np

from talkshelf.jobs import related
from talkshelf.operators import graph
from tests.oracle import duck


def test_pagerank_matches_dense_solution(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    con = duck(base)
    nodes = [r[0] for r in con.execute(
        "SELECT id FROM talk_list WHERE id IS NOT NULL UNION SELECT id FROM related_videos WHERE id IS NOT NULL"
        " UNION SELECT related_id FROM related_videos WHERE related_id IS NOT NULL").fetchall()]
    edges = con.execute(
        "SELECT DISTINCT id, related_id FROM related_videos"
        " WHERE id IS NOT NULL AND related_id IS NOT NULL AND id <> related_id").fetchall()
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    src = np.array([idx[a] for a, _ in edges])
    dst = np.array([idx[b] for _, b in edges])
    np.add.at(out, src, 1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        contrib = np.zeros(n)
        np.add.at(contrib, dst, r[src] / out[src])
        new = 0.15 / n + 0.85 * (contrib + r[out == 0].sum() / n)
        if np.abs(new - r).max() < 1e-15:
            break
        r = new
    got = {row["id"]: row["rank"] for row in related.related_pagerank(spark, base).collect()}
    assert len(got) == n
    assert abs(sum(got.values()) - 1.0) < 1e-6
    assert max(abs(got[v] - r[i]) / r[i] for v, i in idx.items()) < 1e-4


def test_components_of_chains_and_random_graphs(spark, monkeypatch):
    saves, save = [], graph._saved
    monkeypatch.setattr(graph, "_saved", lambda df: saves.append(1) or save(df))
    rnd = random.Random(9)
    # a chain of rising ids, a star, a ring, random links, and vertices without any
    links = [(i, i + 1) for i in range(10_000)] + [(20_000, 20_000 + i) for i in range(300)]
    links += [(30_000 + i, 30_000 + (i + 1) % 50) for i in range(50)]
    links += [(40_000 + rnd.randrange(500), 40_000 + rnd.randrange(500)) for _ in range(300)]
    parent = {i: i for i in range(40_600)}

    def find(x):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    edges = spark.createDataFrame([(b, a) if rnd.random() < 0.5 else (a, b) for a, b in links], "src long, dst long")
    got = graph.connected_components(spark.range(40_600), edges).collect()
    assert {r.id: r.component for r in got} == {i: find(i) for i in parent} and len(got) == len(parent)
    assert len(saves) < 3 * 30  # three tables a round


def test_components_of_few_links_take_few_files(spark, monkeypatch):
    files, save = [], graph._saved

    def counted(df):
        table = save(df)
        files.append(len(table.inputFiles()))
        return table

    monkeypatch.setattr(graph, "_saved", counted)
    settings = {"spark.sql.shuffle.partitions": "48", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        edges = spark.range(999).selectExpr("id as src", "id + 1 as dst")
        got = graph.connected_components(spark.range(1000), edges).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(got) == 1000 and {r.component for r in got} == {0}
    assert max(files[1:]) <= 2 * spark.sparkContext.defaultParallelism


def test_components_without_edges(spark):
    got = graph.connected_components(spark.range(3), spark.createDataFrame([(1, 1)], "src long, dst long")).collect()
    assert sorted(map(tuple, got)) == [(0, 0), (1, 1), (2, 2)]
