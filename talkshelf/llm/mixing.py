"""Mixing sources to target weights by Pareto order sampling.

Every source has a target size in words. A document is taken a whole number of
times: the certain copies that the ratio of target to source size gives to
all, and one more for a random part of the documents. That part is chosen by
order sampling: documents are ranked by their random odds u / (1 - u) divided by
their odds of being included, and the lowest ranks are taken until the source's
target is filled. The odds grow with the logarithm of a document's size, as a
fragment of a few words teaches less than a whole text. A factor that is common
to a source's odds changes no order, so it needn't be known.

Ranks are cut into narrow ranges whose sizes are summed first. Only the one
range per source in which its target is reached is sorted by document, so a
source with most of the rows is no single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talkshelf.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Ranges into which the ranks of a source are cut.
RANGES = 1 << 16


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII blanks; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """(source, source_size, target) from rows (source, size).

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total size of all. No target exceeds ``most_copies`` times its source's
    size; what is above goes to the other sources by weight until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = totals.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    weighted = numbered.withColumn("weight", weight)
    # Sources reach their limits in order of limit / weight. If those before a source are at their limits, the rest
    # shares what is left; the first source whose share stays within its limit ends the list of full ones. Sources that
    # reach their limits together are taken by number, as the share of a later one counts the earlier ones as full.
    limit = F.col("source_size") * most_copies
    order = Window.orderBy(limit / F.col("weight"), "number")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    shared = weighted.withColumn("limit", limit.cast("double")).withColumn("share", share)
    is_open = F.col("share") * F.col("weight") <= F.col("limit")
    open_share = F.min(F.when(is_open, F.struct(F.col("limit") / F.col("weight"), "number", "share"))).over(everything)
    return shared.select(
        "source", "source_size", F.least("limit", F.coalesce(open_share["share"] * F.col("weight"), F.col("limit"))).alias("target")
    )


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_copies: int = 3, seed: int = 17
) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, taken) for every row of ``documents`` (doc_id, text, source, any others).

    ``size`` is the number of words, ``copies`` how often the mix takes the
    document and ``taken`` the words that makes. Targets are those of
    :func:`source_targets`. The random numbers are hashes of doc_id, text size
    and ``seed``, so reruns agree; repeated rows share their fate. Documents
    without words may be taken like others but add nothing. Rows with a null
    source are a source of their own. An empty table gives an empty result.
    """
    sized = saved(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sized, weights, most_copies)
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    per_copy = F.when(F.col("t.source_size") > 0, F.col("target") / F.col("t.source_size")).otherwise(0.0)
    odds = F.log(F.col("size") + 2.0)
    ranked = (
        sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("doc_id", "d.source", "size", "source_size", "target", F.floor(per_copy).alias("whole"), (uniform / (1 - uniform) / odds).alias("rank"))
        # rises with the rank and lies between 0 and 1
        .withColumn("range", F.floor(F.col("rank") / (1 + F.col("rank")) * RANGES))
    )
    up_to = Window.partitionBy("source").orderBy("range")
    ranges = (
        ranked.groupBy("source", "range").agg(F.sum("size").alias("words"), F.first("target").alias("target"), F.first("whole").alias("whole"), F.first("source_size").alias("source_size"))
        .withColumn("end", F.sum("words").over(up_to))
        .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
        .select("source", "range", (F.col("end") - F.col("words")).alias("start"), "end", "missing")
    )
    # the range in which a source's target is reached, and what is missing at its start
    last = ranges.filter("start < missing and missing <= end").select(F.col("source"), F.col("range").alias("last"), (F.col("missing") - F.col("start")).alias("rest"))
    placed = ranked.alias("r").join(last.alias("l"), F.col("r.source").eqNullSafe(F.col("l.source")), "left").select("r.*", "last", "rest")
    inside = Window.partitionBy("source", "range").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    border = placed.filter("range = last").withColumn("sum", F.sum("size").over(inside)).withColumn(
        # the document at the border is taken if that ends nearer to the target
        "more", (F.col("sum") - F.col("size") / 2 <= F.col("rest")).cast("long")
    ).drop("sum")
    others = placed.filter("last is null or range != last").withColumn("more", F.coalesce((F.col("range") < F.col("last")).cast("long"), F.lit(0)))
    copies = F.col("whole") + F.col("more")
    return others.unionByName(border).select(
        "doc_id", "source", "size", "source_size", "target", copies.cast("int").alias("copies"), (copies * F.col("size")).alias("taken")
    )


def mixed_corpus(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_copies: int = 3, seed: int = 17) -> DataFrame:
    """The rows of ``documents`` as often as :func:`mix_sources` takes them, numbered in the column ``copy``; rows without doc_id are left out."""
    mix = mix_sources(documents, weights, most_copies, seed).filter("copies > 0").dropDuplicates(["doc_id"])
    copies = saved(mix.select(F.col("doc_id").alias("__id"), F.col("copies").alias("__copies")), "copies")
    taken = documents.drop("copy").join(copies, F.col("doc_id") == F.col("__id"))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "__copies"))).drop("__id", "__copies")
