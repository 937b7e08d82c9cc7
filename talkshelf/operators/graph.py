"""Iterative graph algorithms on DataFrames: PageRank, components, hop distance.

Vertices and edges are DataFrames; each round is a join of the current
vertex values with the edges and an aggregate by destination. Edges are
hash-partitioned by source once and kept that way, and each round's vertex
table comes out partitioned by vertex with the same number of partitions,
so a round shuffles only the messages. Every round's result is checkpointed
to the session's shared checkpoint folder, which cuts the lineage and lets a
lost executor's work be re-read instead of recomputed from the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkshelf.session import checkpoint_dir, in_few_tasks, saved_table


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def graph_vertices(*id_columns) -> DataFrame:
    """Distinct non-null values over several single-column DataFrames, as ``id``."""
    cols = [c.select(F.col(c.columns[0]).alias("id")) for c in id_columns]
    out = cols[0]
    for c in cols[1:]:
        out = out.unionByName(c)
    return out.filter(F.col("id").isNotNull()).distinct()


def distinct_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct (src, dst) pairs with both ends non-null and different."""
    return (
        edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .distinct()
    )


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_rounds: int = 200,
) -> DataFrame:
    """PageRank with dangling mass spread evenly; ranks sum to 1.

    rank(v) = (1-d)/N + d * (sum over u->v of rank(u)/out(u) + D/N), where D
    is the total rank of vertices without out-edges. Rounds stop once no
    rank changes by more than ``tolerance`` relative to itself; the error of
    the result is then about tolerance / (1 - d). The dangling mass and the
    largest change come out of one aggregate per round, as plain numbers.
    """
    spark = vertices.sparkSession
    p = _partitions(vertices)
    verts = _checkpoint(vertices.select("id").repartition(p, "id"))
    n = verts.count()
    if n == 0:
        return verts.withColumn("rank", F.lit(None).cast("double"))
    out_deg = edges.groupBy("src").agg(F.count("*").alias("__out"))
    weighted = _checkpoint(
        edges.join(out_deg, "src").select("src", "dst", (1.0 / F.col("__out")).alias("w")).repartition(p, "src")
    )
    has_out = out_deg.select(F.col("src").alias("id"), F.lit(True).alias("__has"))
    ranks = _checkpoint(
        verts.join(has_out, "id", "left")
        .select("id", F.lit(1.0 / n).alias("rank"), F.col("__has").isNull().alias("__dangling"))
        .repartition(p, "id")
    )
    dangling_mass = ranks.agg(F.sum(F.when(F.col("__dangling"), F.col("rank")))).first()[0] or 0.0
    base = (1.0 - damping) / n
    for _ in range(max_rounds):
        contrib = (
            weighted.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("__c"))
        )
        new = (
            ranks.withColumnRenamed("rank", "__old")
            .join(contrib, "id", "left")
            .select(
                "id",
                (F.lit(base) + F.lit(damping) * (F.coalesce(F.col("__c"), F.lit(0.0)) + F.lit(dangling_mass / n))).alias("rank"),
                "__old",
                "__dangling",
            )
            .withColumn("__delta", F.abs(F.col("rank") - F.col("__old")) / F.col("rank"))
        )
        new = _checkpoint(new)
        change, dangling_mass = new.agg(
            F.max("__delta"), F.coalesce(F.sum(F.when(F.col("__dangling"), F.col("rank"))), F.lit(0.0))
        ).first()
        ranks = new.select("id", "rank", "__dangling")
        if change is None or change <= tolerance:
            return ranks.select("id", "rank")
    raise RuntimeError(f"ranks still change by {change:.1e} after {max_rounds} rounds")


def _saved(df: DataFrame) -> DataFrame:
    return saved_table(df, "graph")


def connected_components(vertices: DataFrame, edges: DataFrame, most_edges: int | None = None) -> DataFrame:
    """(id, component): the smallest vertex id of each vertex's undirected component.

    Each round gives the vertices new random priorities. A vertex picks the
    first in priority among its neighbours and itself, takes over that one's own
    pick, and the edges are rewritten to the picks. Edges inside a component
    vanish, and a constant share of the vertices does in every round, whatever the shape
    of the graph: the number of rounds grows with the logarithm of its size.
    Every round's picks are kept in files, each a fraction of the last, and put
    together backwards at the end. As Spark knows their size, it joins the small
    ones without shuffles, and the fewer links are left, the fewer tasks and files a round takes. That holds for
    the first links too if the caller knows that there are at most ``most_edges`` edges.
    """
    links = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    left = None if most_edges is None else 2 * most_edges
    rounds: list[DataFrame] = []  # (src, root, low): low is the smallest id that src stands for
    sizes: list[int] = []  # the most rows of each round: every vertex in it has a link
    smallest = lambda picks: picks.groupBy("root").agg(F.min("low").alias("low"))
    while True:
        links = _saved(in_few_tasks(links.filter("src != dst").distinct(), left))
        left = links.count()
        if not left:
            break
        ranked = lambda c: F.struct(F.xxhash64(F.lit(len(rounds)), c).alias("priority"), F.col(c).alias("id"))
        picks = links.groupBy("src").agg(F.min(ranked("dst")).alias("near")).select("src", F.least("near", ranked("src"))["id"].alias("pick"))
        roots = picks.join(picks.select(F.col("src").alias("pick"), F.col("pick").alias("root")), "pick").select("src", "root")
        if rounds:
            roots = roots.join(smallest(rounds[-1]).withColumnRenamed("root", "src"), "src")
        else:
            roots = roots.withColumn("low", F.col("src"))
        roots = _saved(in_few_tasks(roots, left))
        rounds.append(roots)
        sizes.append(left)
        moved = roots.select("src", "root")
        links = (
            links.join(moved, "src").select(F.col("root").alias("from"), F.col("dst").alias("src"))
            .join(moved, "src").select(F.col("from").alias("src"), F.col("root").alias("dst"))
        )
    labels = None
    for roots, size in zip(reversed(rounds), reversed(sizes)):
        ends = smallest(roots)
        if labels is not None:  # roots that went on to merge have their label from later rounds
            ends = ends.join(labels.withColumnRenamed("id", "root"), "root", "left").select("root", F.coalesce("component", "low").alias("low"))
        labelled = roots.select("src", "root").join(ends, "root").select(F.col("src").alias("id"), F.col("low").alias("component"))
        labels = _saved(in_few_tasks(labelled, size))
    ids = vertices.select("id")
    if labels is None:
        return ids.withColumn("component", F.col("id"))
    return ids.join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def hop_distances(vertices: DataFrame, edges: DataFrame, source: str, max_rounds: int | None = None) -> DataFrame:
    """(id, hops): least number of directed edges from ``source`` to each reachable vertex."""
    p = _partitions(vertices)
    out_edges = _checkpoint(edges.select("src", "dst").repartition(p, "src"))
    start = vertices.filter(F.col("id") == F.lit(source)).select("id", F.lit(0).alias("hops"))
    visited = _checkpoint(start.repartition(p, "id"))
    frontier = visited
    depth = 0
    while frontier.limit(1).count() > 0:
        if max_rounds is not None and depth >= max_rounds:
            break
        depth += 1
        nxt = (
            out_edges.join(frontier.select(F.col("id").alias("src")), "src")
            .select(F.col("dst").alias("id"))
            .distinct()
            .join(visited, "id", "left_anti")
            .withColumn("hops", F.lit(depth))
        )
        frontier = _checkpoint(nxt.repartition(p, "id"))
        visited = _checkpoint(visited.unionByName(frontier).repartition(p, "id"))
    return visited
