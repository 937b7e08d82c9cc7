"""Lines that many documents repeat: kept in one document and dropped from the others.

Lines are compared by a 128-bit hash of their normalised form. The hashes are
range-partitioned and sorted by document and position, so that one pass over
the sorted rows meets a line's verdict first and its occurrences after it.
What comes back to the documents is a compressed bitmap of line positions,
never text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talkshelf.llm.storage import saved

BLANKS = " \t\n\v\f\r"
#: Occurrences of one line are spread over this many groups, so a line on a third of all rows is no single task.
SPREAD = 16


def line_key(line: Column) -> Column:
    """A line without outer ASCII blanks and with A-Z as a-z."""
    line = F.btrim(line, F.lit(BLANKS))
    # lower() is much faster than translate(), and the same within ASCII
    ascii_only = F.octet_length(line) == F.length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def dropped_line_bitmaps(documents: DataFrame, least_length: int = 20, least_documents: int = 3) -> DataFrame:
    """(doc_id, version, dropped, n_dropped): the lines to drop of each document that loses any.

    ``version`` is a hash of the text, as rows may share a doc_id. ``dropped``
    maps a word number to 64 bits, one for each line position; words without a
    dropped line are left out.
    """
    lines = (
        documents.filter("doc_id is not null and text is not null")
        .select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(_lines(F.col("text"))).alias("position", "line"))
        .select("doc_id", "version", "position", line_key(F.col("line")).alias("key"))
        .filter(F.length("key") >= least_length)
        .select(F.xxhash64("key").alias("line"), F.xxhash64(F.lit(1), "key").alias("more"), "doc_id", "version", "position")
    )
    lines = saved(lines, "lines")
    common = (
        lines.groupBy("line", "more", "doc_id").agg(F.lit(1).alias("one"))
        .groupBy("line", "more").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .filter(F.col("documents") >= least_documents)
    )
    verdicts = common.select(
        "line", "more", F.explode(F.expr(f"sequence(0L, {SPREAD - 1}L)")).alias("part"), "keeper"
    )
    occurrences = lines.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)))
    in_order = Window.partitionBy("line", "more", "part").orderBy(F.col("doc_id").asc_nulls_first(), "position")
    dropped = (
        occurrences.unionByName(verdicts, allowMissingColumns=True)
        .repartitionByRange("line", "part")
        .withColumn("keeper", F.first("keeper").over(in_order))
        .filter("doc_id != keeper")
    )
    bit = F.expr("shiftleft(1L, position % 64)")
    return (
        dropped.groupBy("doc_id", "version", F.expr("position div 64").alias("word")).agg(F.bit_or(bit).alias("bits"))
        .groupBy("doc_id", "version").agg(
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"),
            F.sum(F.bit_count("bits")).alias("n_dropped"),
        )
    )


def without_repeated_lines(documents: DataFrame, least_length: int = 20, least_documents: int = 3) -> DataFrame:
    """``documents`` with repeated lines removed from ``text``, and the columns ``n_lines`` and ``n_dropped``.

    A line of at least ``least_length`` code points that occurs in at least
    ``least_documents`` documents stays only in the document with the largest
    doc_id, there as often as it occurs. Lines end at line feeds; outer blanks
    and the case of A-Z make no difference. A null or empty text is one empty
    line and comes back as an empty text. Rows without doc_id keep all lines
    and don't count. Rows with the same doc_id are one document.
    """
    bitmaps = dropped_line_bitmaps(documents, least_length, least_documents)
    own = [c for c in documents.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = documents.withColumn("__version", F.xxhash64("text")).alias("d").join(
        bitmaps.alias("b"), (F.col("d.doc_id") == F.col("b.doc_id")) & (F.col("d.__version") == F.col("b.version")), "left"
    )
    text = F.coalesce("d.text", F.lit(""))
    kept = F.filter(
        _lines(text),
        lambda line, i: F.coalesce(F.col("b.dropped")[F.floor(i / 64)], F.lit(0)).bitwiseAND(
            F.call_function("shiftleft", F.lit(1).cast("long"), i % 64)
        ) == 0,
    )
    return joined.select(
        *[F.col(f"d.`{c}`") for c in own],
        F.when(F.col("b.dropped").isNull(), text).otherwise(F.array_join(kept, "\n")).alias("text"),
        (F.regexp_count(text, F.lit("\n")) + 1).cast("long").alias("n_lines"),
        F.coalesce("b.n_dropped", F.lit(0)).alias("n_dropped"),
    )
