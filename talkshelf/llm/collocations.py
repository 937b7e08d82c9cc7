"""Phrases whose words occur together more often than apart.

Every word starts a window: itself and the words after it, up to the length of
the longest phrase, and empty where the piece of text ends. Only these windows
are counted. A shorter phrase is the beginning of all windows that start with
it, so ROLLUP gets the counts of all lengths from the one table of windows.

Most windows of a corpus are rare, and a phrase is never more frequent than the
shorter runs of words in it. So hashes of words and pairs are counted first, then
those of ever longer runs whose shorter ones are frequent, and leave a bitmap of the
frequent ones. Windows end where a run would be rare, so hardly more than the phrases
themselves are left, however much text there is.
The bitmap may let rare runs through, which costs rows but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talkshelf.llm.storage import saved
from talkshelf.llm.words import Words, byte_class, window_hashes, words
from talkshelf.session import release_shuffles

#: Phrases don't cross these.
PIECE_ENDS = b".,;:!?\n\v\f\r"
WORD_BYTES = byte_class(b" \t" + PIECE_ENDS)
#: Words that are counted together before they leave a task's Python process.
STRETCH = 1 << 18
#: Bits of the bitmap of frequent runs of words. Its size doesn't depend on any table.
BITMAP_BITS = 1 << 26
#: Bits of the hashes that are counted; short ones take less room in the shuffle.
HASH_BITS = 40

_ENDS_PIECE = ~byte_class(PIECE_ENDS)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Stretch(NamedTuple):
    """Consecutive words of a batch: their hashes, the row they stand in, and whether the next word belongs to the same piece."""

    hashes: np.ndarray
    row: np.ndarray
    follows: np.ndarray
    #: The words' bytes back to back, with A-Z as a-z, and where each ends.
    letters: np.ndarray
    ends: np.ndarray


def _stretch(parts: list[Words]) -> Stretch:
    rows, follows, letters = [], [], []
    for part in parts:
        row = np.repeat(np.arange(len(part.bounds) - 1), np.diff(part.bounds))
        ended = np.zeros(len(part.data) + 1, np.int64)
        np.cumsum(_ENDS_PIECE[part.data], out=ended[1:])
        together = np.zeros(len(row), bool)
        together[:-1] = (ended[part.starts[1:]] == ended[part.ends[:-1]]) & (row[1:] == row[:-1])
        rows.append(row + part.first_row)
        follows.append(together)
        letters.append(_LOWER[part.data[WORD_BYTES[part.data]]])
    lengths = np.concatenate([p.ends - p.starts for p in parts])
    return Stretch(np.concatenate([p.hashes for p in parts]), np.concatenate(rows), np.concatenate(follows), np.concatenate(letters), np.cumsum(lengths))


def stretches(column: pa.Array) -> Iterator[Stretch]:
    """All words of a text column, about STRETCH at a time."""
    parts, waiting = [], 0
    for part in words(column, WORD_BYTES):
        parts.append(part)
        waiting += len(part.hashes)
        if waiting >= STRETCH:
            yield _stretch(parts)
            parts, waiting = [], 0
    if waiting:
        yield _stretch(parts)


def _run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each word with the next ones, ``size`` in all; at the end of the stretch 0."""
    runs = hashes if size == 1 else np.concatenate([window_hashes(hashes, size), np.zeros(min(size - 1, len(hashes)), np.uint64)])
    return runs & np.uint64((1 << HASH_BITS) - 1)


def _next(values: np.ndarray, step: int = 1) -> np.ndarray:
    """The values of the words ``step`` further on, 0 beyond the last."""
    return np.concatenate([values[step:], np.zeros(min(step, len(values)), values.dtype)])


def _frequent_runs(stretch: Stretch, bitmap: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each length up to ``longest``, whether the word begins a run of its piece that is in the bitmap with all shorter ones."""
    found = []
    for size in range(1, longest + 1):
        place = _run_hashes(stretch.hashes, size) & np.uint64(BITMAP_BITS - 1)
        run = (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).view(bool)
        found.append(run & stretch.follows & found[-1] & _next(found[-1]) if found else run)
    return found


def _count_hashes(bitmap: np.ndarray | None, size: int):
    """Texts to rows (hash, n) for words and pairs or, given the bitmap of shorter runs, for runs of ``size`` words made of frequent ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stretch in stretches(batch.column("text")):
                if bitmap is None:
                    runs = [_run_hashes(stretch.hashes, 1), _run_hashes(stretch.hashes, 2)[stretch.follows]]
                else:
                    shorter = _frequent_runs(stretch, bitmap, size - 1)[-1]
                    runs = [_run_hashes(stretch.hashes, size)[shorter & _next(shorter)]]
                for hashes in runs:
                    values, counts = np.unique(hashes, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["hash", "n"])

    return count


def _bitmap(counted: DataFrame, least: int) -> np.ndarray:
    """Bits of the hashes that occur ``least`` times. At most BITMAP_BITS / 64 rows reach the driver."""
    frequent = counted.groupBy("hash").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    place = F.pmod("hash", F.lit(BITMAP_BITS))
    rows = frequent.select(F.expr("shiftleft(1L, cast(hash & 63 as int))").alias("bit"), F.floor(place / 64).alias("word")).groupBy("word").agg(
        F.bit_or("bit").alias("bits")
    ).toPandas()
    bits = np.zeros(BITMAP_BITS // 64, np.int64)
    bits[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return bits.view(np.uint8)


def frequent_bitmap(documents: DataFrame, longest: int, least: int) -> np.ndarray:
    """Bits of all runs of up to ``longest`` words that occur ``least`` times, and of few others."""
    bitmap = None
    for size in range(2, max(2, longest) + 1):
        found = _bitmap(documents.select("text").mapInArrow(_count_hashes(bitmap, size), "hash long, n long"), least)
        bitmap = found if bitmap is None else bitmap | found
        release_shuffles(documents.sparkSession)
    return bitmap


def distinct_rows(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(where each distinct row of the columns of small numbers first stands, how often it occurs)."""
    key, size = np.zeros(len(columns[0]), np.int64), 1
    for column in columns:
        width = int(column.max()) + 1
        if size * width >= 1 << 62:
            values, key = np.unique(key, return_inverse=True)
            size = len(values)
        key = key * width + column
        size *= width
    return np.unique(key, return_index=True, return_counts=True)[1:]


def _count_windows(longest: int, bitmap: np.ndarray):
    """Batches of (text, lang) to the windows of their words and how often each occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column("lang").dictionary_encode()
            for stretch in stretches(batch.column("text")):
                offsets = np.concatenate([[0], stretch.ends]).astype(np.int32)
                own = pa.StringArray.from_buffers(len(stretch.ends), pa.py_buffer(offsets), pa.py_buffer(stretch.letters)).dictionary_encode()
                number = own.indices.to_numpy().astype(np.int64) + 1  # 0 stands for no word
                columns = [lang.indices.to_numpy()[stretch.row]]
                for i, frequent in enumerate(_frequent_runs(stretch, bitmap, longest)):
                    columns.append(_next(number, i) * frequent)
                first, counts = distinct_rows(columns)
                yield pa.RecordBatch.from_arrays(
                    [
                        lang.dictionary.take(pa.array(columns[0][first])),
                        *(own.dictionary.take(pa.array(c[first] - 1, mask=c[first] == 0)) for c in columns[1:]),
                        pa.array(counts),
                    ],
                    names=["lang", *(f"w{i + 1}" for i in range(longest)), "n"],
                )

    return count


def frequent_windows(documents: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, w1, w2, ..., n): the windows of all words, each up to where a run would occur less than ``least`` times."""
    texts = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = ", ".join(f"w{i + 1} string" for i in range(longest))
    return texts.mapInArrow(_count_windows(longest, frequent_bitmap(documents, longest, least)), f"lang string, {words}, n long")


def phrase_counts(documents: DataFrame, longest: int = 4, least: int = 30) -> DataFrame:
    """(lang, words, n): all words and phrases that occur ``least`` times, and per lang its number of words with ``words`` empty."""
    names = [f"w{i + 1}" for i in range(longest)]
    # ROLLUP makes several rows of each, so equal windows are added up first.
    windows = frequent_windows(documents, longest, least).groupBy("lang", *names).agg(F.sum("n").alias("n"))
    sums = windows.rollup("lang", *names).agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out"))
    # ROLLUP leaves out the last columns: for k words the others' bits are set, and the k-th word must not be empty.
    length = F.lit(longest) - F.bit_count("left_out")
    return sums.filter("lang is not null").select(
        "lang", F.slice(F.array(*names), F.lit(1), F.greatest(length, F.lit(0))).alias("words"), "n"
    ).filter((F.size("words") == 0) | (F.element_at("words", -1).isNotNull() & (F.col("n") >= least)))


def collocations(documents: DataFrame, longest: int = 4, least: int = 30, top: int = 2000, contained: int = 80) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each lang of ``documents`` (text, lang, any others).

    A phrase has 2 to ``longest`` words of one piece and occurs ``a`` times,
    at least ``least``. Its score compares that with the counts ``l`` and ``r``
    of the two parts that it can be cut into: floor(2000000 * a / (l + r)), for
    the cut with the lowest score. Phrases that mostly occur inside one longer phrase
    are left out: if that has at least ``contained`` percent of their count.
    ``n`` is the number of words of the lang. Ties go to the greater count, then to the smaller phrase in
    the order of its UTF-8 bytes. Null texts are empty; a null lang is "und". Repeated rows
    count as often as they occur. An empty table gives an empty result.
    """
    joined = lambda part: F.array_join(part, " ")
    counts = saved(phrase_counts(documents, longest, least), "phrases").withColumn("phrase", joined(F.col("words")))
    phrases = counts.filter("size(words) > 1").withColumnRenamed("n", "a")
    parts = counts.filter(f"size(words) between 1 and {longest - 1}")

    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div cast(l + r as decimal(20,0))")
    scored = (
        phrases.select("lang", "phrase", "words", "a", cut)
        .select("lang", "phrase", "a", "cut", joined(F.slice("words", F.lit(1), F.col("cut"))).alias("left"), joined(F.slice("words", F.col("cut") + 1, F.size("words"))).alias("right"))
        .join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
    )
    # Every shorter run of words inside a phrase, with the greatest count of a phrase around it.
    runs = F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("words") - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: joined(F.slice("words", at, size))),
    ))
    around = phrases.filter("size(words) > 2").select("lang", F.explode(runs).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    whole = scored.join(around, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < contained * F.col("a")))
    best_first = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    ranked = whole.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= top)
    totals = counts.filter("size(words) = 0").select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score"
    )
