"""The related-talk graph: talk pages list other talks as related.

Edges point from a talk id to the ids of the talks its page lists. The
reports count in-links, find mutual listings, and run PageRank, connected
components and hop distances over the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkshelf.operators import graph
from talkshelf.operators.pairs import best_per_group, top_k


def related_in_degree(related_videos: DataFrame) -> DataFrame:
    """Per related slug: distinct listing talk ids and listing rows."""
    return (
        related_videos.filter(F.col("slug").isNotNull())
        .groupBy("slug")
        .agg(F.count_distinct("id").alias("sources"), F.count("*").alias("rows"))
    )


def most_related_talks(in_degree: DataFrame, k: int = 10) -> DataFrame:
    """The k slugs listed as related by the most distinct talks, ties by slug."""
    ranked = top_k(in_degree, k, [F.col("sources").desc(), F.col("slug").asc()])
    return ranked.select(F.col("rank").cast("int"), "slug", "sources")


def related_edges(related_videos: DataFrame) -> DataFrame:
    """Distinct (src, dst) edges from a talk id to a listed related id."""
    return graph.distinct_edges(related_videos, "id", "related_id")


def related_vertices(talk_list: DataFrame, related_videos: DataFrame) -> DataFrame:
    """Every non-null id of the talk list and of both ends of the related rows."""
    return graph.graph_vertices(
        talk_list.select("id"), related_videos.select("id"), related_videos.select("related_id")
    )


def reciprocal_related(related_videos: DataFrame) -> DataFrame:
    """Unordered pairs of ids that list each other, id_a < id_b."""
    e = related_edges(related_videos)
    back = e.select(F.col("src").alias("dst"), F.col("dst").alias("src"))
    return (
        e.filter(F.col("src") < F.col("dst"))
        .join(back, ["src", "dst"])
        .select(F.col("src").alias("id_a"), F.col("dst").alias("id_b"))
    )


def related_watch_next(related_videos: DataFrame, view_counts: DataFrame) -> DataFrame:
    """Per listing id: the related slug with the most site views, ties by slug."""
    cands = (
        related_videos.filter(F.col("id").isNotNull())
        .select("id", "slug")
        .distinct()
        .join(view_counts.filter(F.col("viewCount_ted").isNotNull()), "slug")
    )
    best = best_per_group(cands, "id", "viewCount_ted", "slug")
    return best.select("id", F.col("slug").alias("watch_next_slug"), F.col("viewCount_ted").alias("views"))


def related_pagerank(talk_list: DataFrame, related_videos: DataFrame, **kw) -> DataFrame:
    """PageRank of every id in the related-talk graph."""
    return graph.pagerank(related_vertices(talk_list, related_videos), related_edges(related_videos), **kw)


def related_components(talk_list: DataFrame, related_videos: DataFrame) -> DataFrame:
    """Each id with the smallest id of its connected cluster (direction ignored)."""
    return graph.connected_components(related_vertices(talk_list, related_videos), related_edges(related_videos))


def related_hops(talk_list: DataFrame, related_videos: DataFrame, source: str = "1") -> DataFrame:
    """Directed hop distance from ``source`` to every id reachable from it."""
    return graph.hop_distances(
        related_vertices(talk_list, related_videos), related_edges(related_videos), source
    ).select("id", F.col("hops").cast("int"))


# DuckDB SQL stating the same results over tables registered under their names.
RELATED_IN_DEGREE_SQL = """
SELECT slug, count(DISTINCT id) AS sources, count(*) AS rows FROM related_videos WHERE slug IS NOT NULL GROUP BY slug
"""

MOST_RELATED_TALKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sources DESC, slug) AS INTEGER) AS rank, slug, sources FROM (
  SELECT slug, count(DISTINCT id) AS sources FROM related_videos WHERE slug IS NOT NULL GROUP BY slug)
ORDER BY sources DESC, slug LIMIT 10
"""

RECIPROCAL_RELATED_SQL = """
WITH e AS (SELECT DISTINCT id AS a, related_id AS b FROM related_videos
           WHERE id IS NOT NULL AND related_id IS NOT NULL AND id <> related_id)
SELECT x.a AS id_a, x.b AS id_b FROM e x JOIN e y ON x.a = y.b AND x.b = y.a WHERE x.a < x.b
"""

RELATED_WATCH_NEXT_SQL = """
WITH v AS (SELECT slug, max(CASE WHEN regexp_full_match(viewedCount, '[0-9]+') THEN TRY_CAST(viewedCount AS BIGINT) END) AS views
           FROM related_videos WHERE slug IS NOT NULL GROUP BY slug),
c AS (SELECT DISTINCT r.id, r.slug, v.views FROM related_videos r JOIN v ON r.slug = v.slug
      WHERE r.id IS NOT NULL AND v.views IS NOT NULL)
SELECT id, slug AS watch_next_slug, views FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY views DESC, slug) AS n FROM c) WHERE n = 1
"""

RELATED_COMPONENTS_SQL = """
WITH RECURSIVE nodes AS (
  SELECT id FROM talk_list WHERE id IS NOT NULL
  UNION SELECT id FROM related_videos WHERE id IS NOT NULL
  UNION SELECT related_id FROM related_videos WHERE related_id IS NOT NULL),
e AS (SELECT DISTINCT id AS a, related_id AS b FROM related_videos
      WHERE id IS NOT NULL AND related_id IS NOT NULL AND id <> related_id),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(id, r) USING KEY (id, r) AS (
  SELECT id, id FROM nodes
  UNION SELECT reach.id, u.b FROM reach JOIN u ON reach.r = u.a)
SELECT id, min(r) AS component FROM reach GROUP BY id
"""

RELATED_HOPS_SQL = """
WITH RECURSIVE nodes AS (
  SELECT id FROM talk_list WHERE id IS NOT NULL
  UNION SELECT id FROM related_videos WHERE id IS NOT NULL
  UNION SELECT related_id FROM related_videos WHERE related_id IS NOT NULL),
e AS (SELECT DISTINCT id AS a, related_id AS b FROM related_videos
      WHERE id IS NOT NULL AND related_id IS NOT NULL AND id <> related_id),
bfs(id, hops) USING KEY (id) AS (
  SELECT id, 0 FROM nodes WHERE id = '1'
  UNION SELECT e.b, min(bfs.hops) + 1 FROM bfs JOIN e ON bfs.id = e.a
        WHERE e.b NOT IN (SELECT id FROM recurring.bfs) GROUP BY e.b)
SELECT id, CAST(hops AS INTEGER) AS hops FROM bfs
"""
