"""Sharding on a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes, spread over a ring by their hash. A
document's hash is a place on the ring, and its shard is that of the first
virtual node clockwise from there. A shard that has reached its bound takes no
more: later documents go on clockwise to the next shard that is still open. So
no shard gets much more than its share, and another number of shards moves few
documents.

"Later" is an order in which documents take their places: larger ones first, by
turns. Sizes are summed per turn and cell of the ring, a table whose size has a
fixed bound. From it follows, shard by shard, the turn at which each fills up,
and with these few numbers every document finds its shard by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkshelf.llm.storage import saved

#: Places on the ring.
CELLS = 4096
#: Turns of the documents whose sizes have the same number of binary digits.
TURNS = 64
#: A turn that never comes.
NEVER = 1 << 30


def clockwise_shards(spark: SparkSession, shards: int, virtual_nodes: int, seed: int) -> DataFrame:
    """(cell, route): for every cell of the ring, all shards in the order in which their virtual nodes follow."""
    # A node's place depends on its shard and number alone, so other shards leave it where it is.
    node = F.xxhash64(F.lit(seed), F.col("id") % shards, F.floor(F.col("id") / shards))
    nodes = spark.range(shards * virtual_nodes).select((F.col("id") % shards).cast("int").alias("shard"), node.alias("node")).groupBy(
        "shard", F.pmod("node", F.lit(CELLS)).alias("at")
    ).agg(F.min("node").alias("node"))
    # Two rounds of the ring for each shard, so that the last cells find the first nodes.
    cells = spark.range(2 * CELLS * shards).select(
        (F.col("id") % shards).cast("int").alias("shard"), F.floor(F.col("id") / shards).alias("place")
    ).withColumn("at", F.col("place") % CELLS)
    # Backwards, so that a window only grows and each place costs one step.
    ahead = Window.partitionBy("shard").orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = F.when(F.col("node").isNotNull(), F.struct("place", "node"))
    return (
        cells.join(nodes, ["shard", "at"], "left")
        .select("shard", "place", F.last(here, ignorenulls=True).over(ahead).alias("next"))
        .filter(F.col("place") < CELLS)
        .groupBy(F.col("place").alias("cell"))
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("next", "shard"))), lambda s: s["shard"]).alias("route"))
    )


def _open_shard(last_turns: list[int]) -> Column:
    """The first shard on the route that is still open at the document's turn."""
    last = F.array(*[F.lit(t) for t in last_turns])
    return F.filter("route", lambda s: F.get(last, s) >= F.col("turn"))[0]


def last_turns(sizes: DataFrame, shards: int, slack: float) -> list[int]:
    """For each shard the last turn in which it takes documents, from rows (turn, route, size).

    Shards fill up one after the other. When one does, all that comes later
    goes elsewhere, which decides which is the next; so there are fewer steps
    than shards.
    """
    last = [NEVER] * shards
    total = sizes.agg(F.sum("size")).first()[0] or 0
    bound = max(-(-total // shards), int(total / shards * (1 + slack)))
    so_far = Window.partitionBy("shard").orderBy("turn")
    while last.count(NEVER) > 1:
        still_open = [s for s in range(shards) if last[s] == NEVER]
        full = (
            sizes.groupBy(_open_shard(last).alias("shard"), "turn").agg(F.sum("size").alias("size"))
            .withColumn("load", F.sum("size").over(so_far))
            .filter((F.col("load") >= bound) & F.col("shard").isin(still_open))
            .groupBy("turn").agg(F.collect_set("shard").alias("shards"))
            .orderBy("turn").limit(1).collect()
        )
        if not full:
            break
        for shard in full[0].shards:
            last[shard] = full[0].turn
    return last


def assign_shards(documents: DataFrame, shards: int = 8, virtual_nodes: int = 128, slack: float = 0.001, seed: int = 29) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``documents`` (doc_id, text, any others).

    ``size`` is the text's length in UTF-8 plus one, ``slot`` numbers the
    documents of a shard from 0 without gaps. A shard is full once its sizes
    add up to the average and the share ``slack`` more; it exceeds that by the
    documents of one turn at most. With less slack sizes are more equal and
    more documents move when the number of shards changes. Null texts count as
    empty. Repeated rows go to the same shard. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    measured = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    place = F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text_crc32")))
    turn = (64 - F.length(F.bin("size"))) * TURNS + F.pmod(F.shiftright(place, 32), F.lit(TURNS))
    placed = saved(
        measured.select("*", F.pmod(place, F.lit(CELLS)).alias("cell"), turn.cast("int").alias("turn")), "placed"
    )
    # One row per cell, whatever the documents, so it may be sent to every task.
    routes = F.broadcast(saved(clockwise_shards(documents.sparkSession, shards, virtual_nodes, seed).coalesce(1), "routes"))
    sizes = saved(placed.groupBy("turn", "cell").agg(F.sum("size").alias("size")).join(routes, "cell"), "sizes")
    sharded = placed.join(routes, "cell").withColumn("shard", _open_shard(last_turns(sizes, shards, slack)))

    # Slots are numbered within the cells of a shard, which follow each other.
    counts = sharded.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    up_to = Window.partitionBy("shard").orderBy("cell")
    starts = counts.select("shard", "cell", (F.sum("n").over(up_to) - F.col("n")).alias("start"))
    inside = Window.partitionBy("shard", "cell").orderBy("doc_id", "size", "text_crc32")
    return (
        sharded.select("doc_id", "size", "text_crc32", "shard", "cell", (F.row_number().over(inside) - 1).alias("number"))
        .join(F.broadcast(starts), ["shard", "cell"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("number")).alias("slot"))
    )
