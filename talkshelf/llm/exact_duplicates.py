"""Exact duplicates by sorting the documents' contents.

Texts are compared without their ASCII blanks. Sampled splitters
range-partition the texts, each partition is sorted with spilling, and equal
texts then lie side by side, where they are compared in full. Texts whose hash
occurs again are first combined within each input block, so a text that makes up a
large share of all rows reaches the sort once per block, not once per copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talkshelf.llm.storage import saved, without

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``documents`` (doc_id, text, any others).

    doc_id is a number. Null texts count as empty. Of equal texts the row with the most code points
    in its original text stays, then that with the smallest doc_id; a row
    without doc_id stays only if all of its group lack one. Of repeated rows
    with the same doc_id each is returned, and all that match the kept one are
    marked as kept. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(
        F.regexp_replace(text, BLANKS, "").alias("content"),
        F.struct(F.length(text).alias("chars"), (-F.col("doc_id")).alias("minus_id")).alias("row"),
        F.spark_partition_id().alias("block"),
    ).withColumn("digest", F.xxhash64("content"))
    again = saved(texts.groupBy("digest").agg(F.count("*").alias("n")).filter("n > 1").select("digest"), "again")
    blocks = (
        texts.join(again, "digest", "left_semi").groupBy("digest", "content", "block").agg(F.collect_list("row").alias("rows"))
        .unionByName(texts.join(again, "digest", "left_anti").withColumn("rows", F.array("row")).drop("row"))
        .select("digest", "content", "rows", F.array_max("rows").alias("best"))
    )
    # Splitters are sampled to the driver, so they hold the beginning and a hash of a text, not all of it.
    blocks = blocks.withColumn("head", F.substring("content", 1, 32))
    equal = Window.partitionBy("head", "digest", "content")
    groups = (
        blocks.repartitionByRange("head", "digest")
        .select(
            "content", "rows",
            F.max("best").over(equal).alias("best"),
            F.sum(F.size("rows")).over(equal).alias("group_size"),
        )
        .select("rows", "best", "group_size", F.sha2("content", 256).alias("text_sha256"))
    )
    return groups.select(F.explode("rows").alias("row"), "best", "group_size", "text_sha256").select(
        (-F.col("row.minus_id")).alias("doc_id"),
        (-F.col("best.minus_id")).alias("keep_id"),
        "group_size",
        F.col("row").eqNullSafe(F.col("best")).alias("kept"),
        "text_sha256",
    )


def without_exact_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text, any others) with one row of each group of equal texts.

    The row that stays is that of :func:`exact_duplicates`. Rows without doc_id
    can't be told apart and all stay; so do repeated rows of a kept doc_id.
    """
    return without(documents, exact_duplicates(documents).filter("not kept"))
