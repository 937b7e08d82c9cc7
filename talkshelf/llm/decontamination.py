"""Benchmark passages in documents: an exact containment join with prefix filtering.

A benchmark item is cut into windows of consecutive words; a document is hit
where a whole window occurs in it. A window can only occur where each of its
3-word shingles does, so it is enough to look for one of them: the shingles are
counted over all documents, and the rarest of a window is its necessary prefix.
Documents are joined with the windows on that shingle only. A window must then
fit between the ends of the text around the shingle, and its words are compared.

Both passes over the documents first ask a bitmap of fixed size whether a
shingle belongs to the benchmark at all, so hardly any row leaves the scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkshelf.llm.storage import saved, without
from talkshelf.llm.words import ALPHANUMERIC, Words, window_hashes, words

#: Words of a shingle; a shorter window is one shingle.
SHINGLE = 3
#: Bits of the bitmap of benchmark shingles. Its size doesn't depend on any table.
BITMAP_BITS = 1 << 24


def _windows(window: int):
    """Batches of (item_id, text) to the windows of each item, with the hashes of their words and shingles."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("item_id").to_pylist()
            items, found, shingles = [], [], []
            for part in words(batch.column("text"), ALPHANUMERIC):
                for i, (start, stop) in enumerate(zip(part.bounds[:-1], part.bounds[1:])):
                    size = min(window, int(stop - start))
                    for at in range(start, stop - size + 1) if size else ():
                        own = part.hashes[at : at + size]
                        items.append(ids[part.first_row + i])
                        found.append(own.view(np.int64).tolist())
                        shingles.append(window_hashes(own, min(SHINGLE, size)).view(np.int64).tolist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, batch.column("item_id").type), pa.array(found, pa.list_(pa.int64())), pa.array(shingles, pa.list_(pa.int64()))],
                names=["item_id", "words", "shingles"],
            )

    return cut


def _bitmap(shingles: DataFrame) -> np.ndarray:
    """Bits of the shingles' hashes. At most BITMAP_BITS / 64 rows reach the driver."""
    place = F.pmod("shingle", F.lit(BITMAP_BITS))
    rows = shingles.select(F.expr("shiftleft(1L, cast(shingle & 63 as int))").alias("bit"), F.floor(place / 64).alias("word")).groupBy("word").agg(
        F.bit_or("bit").alias("bits")
    ).toPandas()
    bits = np.zeros(BITMAP_BITS // 64, np.int64)
    bits[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return np.unpackbits(bits.view(np.uint8), bitorder="little").view(bool)


def _occurrences(part: Words, sizes: list[int], bitmap: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(row of the part, word number, shingle) of shingles in the bitmap that lie inside one text."""
    for size in sizes:
        hashes = window_hashes(part.hashes, size)
        at = np.flatnonzero(bitmap[(hashes & np.uint64(BITMAP_BITS - 1)).view(np.int64)])
        row = np.searchsorted(part.bounds, at, side="right") - 1
        inside = at + size <= part.bounds[row + 1]
        yield from zip(row[inside].tolist(), at[inside].tolist(), hashes[at[inside]].view(np.int64).tolist())


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """(doc_id, n_words, n_hit, items) for every row of ``documents`` (doc_id, text, any others).

    Words hold ASCII letters and digits, with A-Z as a-z, and all characters
    outside ASCII. ``benchmark`` (item_id, text, any others) is cut into windows
    of ``window`` words; an item with fewer words is one window, one without
    words none. ``n_hit`` counts the document's words inside occurrences of
    windows, ``items`` lists the distinct item_ids that these belong to. Null
    texts have no words. Repeated rows are judged one by one; an empty
    benchmark hits nothing, an empty table gives an empty result.
    """
    windows = saved(
        benchmark.filter("item_id is not null").select("item_id", "text")
        .mapInArrow(_windows(window), f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, words array<long>, shingles array<long>"),
        "windows",
    )
    sizes = [r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect()]
    all_shingles = _bitmap(windows.select(F.explode("shingles").alias("shingle")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s for part in words(batch.column("text"), ALPHANUMERIC) for _, _, s in _occurrences(part, sizes, all_shingles)]
            values, counts = np.unique(np.array(found, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts.astype(np.int64))], names=["shingle", "n"])

    frequency = documents.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    # a window with a shingle that no document has can't occur, and has no row for it here
    prefixes = saved(
        windows.select("item_id", "words", F.posexplode("shingles").alias("offset", "shingle"))
        .join(frequency, "shingle", "left")
        .groupBy("item_id", "words").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("rarest"))
        .filter("rarest.n > 0").select("item_id", "words", "rarest.offset", "rarest.shingle"),
        "prefixes",
    )
    rare_shingles = _bitmap(prefixes.select("shingle"))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, found = [], []
            for part in words(batch.column("text"), ALPHANUMERIC):
                n_words.append(np.diff(part.bounds))
                rows = [[] for _ in range(len(part.bounds) - 1)]
                for row, at, shingle in _occurrences(part, sizes, rare_shingles):
                    start, stop = int(part.bounds[row]), int(part.bounds[row + 1])
                    left = max(start, at - window + 1)
                    around = part.hashes[left : min(stop, at + window)].view(np.int64).tolist()
                    rows[row].append({"shingle": shingle, "at": at - start, "before": at - left, "around": around})
                found += rows
            hits = pa.list_(pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("before", pa.int64()), ("around", pa.list_(pa.int64()))]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(np.concatenate(n_words) if n_words else [], pa.int64()), pa.array(found, hits)],
                names=["doc_id", "row", "n_words", "found"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    located = saved(
        documents.select("doc_id", F.monotonically_increasing_id().alias("row"), "text").mapInArrow(
            locate, f"doc_id {id_type}, row long, n_words long, found array<struct<shingle:long,at:long,before:long,around:array<long>>>"
        ),
        "located",
    )
    places = located.select("row", F.explode("found").alias("f")).select("row", "f.*")
    first = F.col("before") - F.col("offset")  # of the window, in the words around the shingle
    fits = (first >= 0) & (first + F.size("words") <= F.size("around"))
    same = F.slice("around", F.greatest(first, F.lit(0)).cast("int") + 1, F.size("words")) == F.col("words")
    occurrences = places.join(prefixes, "shingle").filter(fits & same).select(
        "row", "item_id", (F.col("at") - F.col("offset")).alias("start"), (F.col("at") - F.col("offset") + F.size("words")).alias("stop")
    )
    # Of overlapping windows each word counts once: windows of a text in order add what lies behind all earlier ones.
    spans = occurrences.groupBy("row", "start").agg(F.max("stop").alias("stop"), F.collect_set("item_id").alias("items"))
    per_document = spans.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0).cast("long"), s["stop"] - F.greatest(s["start"], acc["end"]))).alias("n"),
            F.greatest(acc["end"], s["stop"]).alias("end"),
        ),
    )["n"]
    hit = per_document.select("row", covered.alias("n_hit"), "items")
    none = F.array().cast(f"array<{benchmark.schema['item_id'].dataType.simpleString()}>")
    return located.select("doc_id", "row", "n_words").join(hit, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items")
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``documents`` in which no window of ``benchmark`` occurs; rows without doc_id stay."""
    return without(documents, benchmark_hits(documents, benchmark, window).filter("n_hit > 0"))
