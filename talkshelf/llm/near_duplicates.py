"""Near-duplicate documents: a similarity join on parity sketches of word n-grams.

Two documents link when the Jaccard similarity of their sets of word n-grams
reaches a threshold, and linked documents form classes. The join finds every
link without comparing all pairs:

1. Similar sets differ in at most d elements, and d follows from their sizes.
   The hash space is cut into d + 1 segments, and a set is sketched by the XOR
   of its hashes in each segment. One element changes one segment, so two
   similar sets agree in at least one segment (pigeonhole). Equal segments are
   found by an equi-join. The number of segments depends on the size, so sets
   are sketched per size band, and once more for the next band if they can
   have partners there.
2. A second sketch of 1,024 parity bits bounds the difference from below: its
   Hamming distance never exceeds the number of differing elements. It drops
   most false candidates before any text is read again.
3. What is left is compared on the full sets.

Groups of copies stay linear. Equal sets are one vertex. The sets that agree
in a segment are paired with a hub, not with each other, and classes try other
hubs as long as that joins any. Only sets that are in different classes then are
all compared, so no link between classes is lost.

A common segment that is empty in both sets says nothing and is not joined on.
Small sets, where that could be the only one, are sketched several times with
other hashes, which keeps the chance to miss a pair below one in a billion. The
smallest sets, which similar ones leave by one element at most, are joined on
what is common to both instead, which misses none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkshelf.llm.storage import discard, saved, without
from talkshelf.llm.words import BLANK_SEPARATED, Words, mix, window_hashes, words
from talkshelf.operators.graph import connected_components

#: Upper size limits of consecutive bands grow by this factor.
BAND_GROWTH = 1.6
#: 64-bit words of the sketch whose Hamming distance is compared.
PARITY_WORDS = 16


def largest_difference(total_size: int, similarity: int) -> int:
    """Most elements in which two sets with this sum of sizes differ at ``similarity`` percent."""
    return total_size * (100 - similarity) // (100 + similarity)


def smallest_sets(similarity: int) -> int:
    """Greatest size of which a similar set lacks one element at most."""
    return -(-200 // max(1, 100 - similarity)) - 1


def size_bands(similarity: int) -> list[tuple[int, int, int, int]]:
    """(least size, greatest size, segments, repeats) per band, for sets up to 2**40 elements.

    A band serves the pairs whose larger set lies between the last band's
    greatest size and its own; the least size is that of the smallest partner.
    Pairs of the smallest sets need no band.
    """
    out, above = [], smallest_sets(similarity)
    while above < 1 << 40:
        greatest = int(above * BAND_GROWTH) + 1
        least = -(-(above + 1) * similarity // 100)
        differences = largest_difference(2 * greatest, similarity)
        repeats = 5 if greatest < 20 else 4 if greatest < 30 else 3 if greatest < 60 else 2 if greatest < 200 else 1
        if differences:  # else only equal sets are similar
            out.append((least, greatest, differences + 1, repeats))
        above = greatest
    return out


def ngram_sets(part: Words, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its word n-grams; a shorter text is one n-gram."""
    grams = window_hashes(part.hashes, size)
    for start, stop in zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist()):
        if stop - start < size:
            yield window_hashes(part.hashes[start:stop], stop - start) if stop > start else part.hashes[:0]
            continue
        own = np.sort(grams[start : stop - size + 1])
        new = np.empty(len(own), bool)
        new[0] = True
        np.not_equal(own[1:], own[:-1], out=new[1:])
        yield own[new]


def segment_parities(grams: np.ndarray, bands: list[tuple[int, int, int, int]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """One set's XOR per non-empty segment, with a number for band, repeat and segment."""
    for band, (least, greatest, segments, repeats) in enumerate(bands):
        if least > len(grams):
            break
        if greatest < len(grams):
            continue
        for repeat in range(repeats):
            values = grams if repeat == 0 else np.sort(mix(grams + np.uint64(repeat)))
            segment = ((values >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
            first = np.flatnonzero(segment[1:] != segment[:-1]) + 1
            first = np.concatenate([_ZERO, first])
            yield np.bitwise_xor.reduceat(values, first), segment[first] * np.uint64(1024) + np.uint64(band * 8 + repeat)


def common_parts(grams: np.ndarray, similarity: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The XORs of all that one of the smallest sets can have in common with a similar one, numbered unlike segments."""
    n = len(grams)
    if n <= smallest_sets(similarity) and 100 * n >= similarity * (n + 1):
        whole = np.bitwise_xor.reduce(grams, keepdims=True)
        parts = np.concatenate([whole, whole ^ grams]) if 100 * (n - 1) >= similarity * n else whole
        yield parts, np.full(len(parts), 7, np.uint64)


_ZERO = np.zeros(1, np.int64)


def parity_bits(grams: np.ndarray) -> np.ndarray:
    """A sketch in which every element flips one bit."""
    flips = np.bincount((grams & np.uint64(64 * PARITY_WORDS - 1)).view(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits((flips & 1).view(np.uint8)[::8]).view(np.int64)


def _lists(values: np.ndarray, lengths, mask: np.ndarray | None = None) -> pa.Array:
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64), mask=mask))


def _joined(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)


def _hubs(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, the first owner of an equal key, and whether the key occurs only once."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[: len(keys)])
    sizes = np.diff(np.append(first, len(keys)))
    hubs, alone = np.empty(len(keys), np.int64), np.empty(len(keys), bool)
    hubs[order] = np.repeat(owners[order[first]], sizes)
    alone[order] = np.repeat(sizes == 1, sizes)
    return hubs, alone


PROFILE_SCHEMA = "doc_id long, set_id long, size long, bits array<long>, keys array<long>, hubs array<long>"


def profiler(ngram: int, similarity: int):
    """Batches of (doc_id, text) to one profile per row: the set's identity, size, sketches and keys.

    Texts with a set that the task has just seen carry no keys. Where several
    sets of a batch share a key, ``hubs`` names one of them for all, so that a
    key common to very many texts is shuffled once for each batch.
    """
    bands = size_bands(similarity)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            sizes, xors, sums, bits, parities, places, lengths = [], [], [], [], [], [], []
            for part in words(batch.column("text"), BLANK_SEPARATED):
                for grams in ngram_sets(part, ngram):
                    sizes.append(len(grams))
                    xors.append(int(np.bitwise_xor.reduce(grams)))
                    sums.append(int(grams.sum()))
                    lengths.append(0)
                    if len(grams) == 0:
                        continue
                    bits.append(parity_bits(grams))
                    if (xors[-1], sums[-1]) in seen:
                        continue
                    seen.add((xors[-1], sums[-1]))
                    for parity, place in (*common_parts(grams, similarity), *segment_parities(grams, bands)):
                        parities.append(parity)
                        places.append(place)
                        lengths[-1] += len(parity)
            if len(seen) > 1_000_000:
                seen.clear()  # repeats only cost rows
            sizes = np.array(sizes, np.int64)
            set_ids = mix(mix(np.array(xors, np.uint64)) ^ (np.array(sums, np.uint64) + sizes.astype(np.uint64))).view(np.int64)
            keys = mix(mix(_joined(parities)) + _joined(places))
            hubs, alone = _hubs(keys, np.repeat(set_ids, lengths))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(set_ids, mask=sizes == 0),
                    pa.array(sizes),
                    _lists(_joined(bits), np.where(sizes > 0, PARITY_WORDS, 0)),
                    _lists(keys, lengths),
                    _lists(hubs, lengths, alone),
                ],
                names=["doc_id", "set_id", "size", "bits", "keys", "hubs"],
            )

    return profile


def shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, set_id) sorted by both to the rows of keys that occur again, with the key's first set as hub."""
    last_key, last_hub, last_repeats = None, 0, False
    for batch in batches:
        if batch.num_rows == 0:
            continue
        key, set_id = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        repeats = np.concatenate([[key[0] == last_key], key[1:] == key[:-1]])
        start = np.maximum.accumulate(np.where(repeats, -1, np.arange(len(key))))
        hub = np.where(start < 0, last_hub, set_id[start])
        second = repeats & ~np.concatenate([[last_repeats], repeats[:-1]])
        last_key, last_hub, last_repeats = key[-1], hub[-1], repeats[-1]
        # the first set of a key follows once the second is there
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([key[repeats], key[second]])),
                pa.array(np.concatenate([set_id[repeats], hub[second]])),
                pa.array(np.concatenate([hub[repeats], hub[second]])),
            ],
            names=["key", "set_id", "hub"],
        )


def _within_bounds(similarity: int):
    """Sizes and sketches of sets a and b allow the similarity."""
    hamming = reduce(lambda x, y: x + y, [F.bit_count(F.col("a_bits")[i].bitwiseXOR(F.col("b_bits")[i])) for i in range(PARITY_WORDS)])
    sizes_fit = 100 * F.least("a_size", "b_size") >= similarity * F.greatest("a_size", "b_size")
    return sizes_fit & (hamming * (100 + similarity) <= (F.col("a_size") + F.col("b_size")) * (100 - similarity)), hamming


def _side(sets: DataFrame, name: str, *more: str) -> DataFrame:
    return sets.select(F.col("set_id").alias(name), F.col("size").alias(f"{name}_size"), F.col("bits").alias(f"{name}_bits"), *more)


def _full_sets(sets: DataFrame, documents: DataFrame, profiles: DataFrame, ngram: int) -> DataFrame:
    """(set_id, size, part, grams) of the given sets, made anew from one text of each; ``part`` holds a quarter of the grams."""
    chosen = sets.select("set_id").join(profiles.select("set_id", "doc_id"), "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch.column("text"), BLANK_SEPARATED):
                grams = list(ngram_sets(part, ngram))
                ids = batch.column("set_id").slice(part.first_row, len(grams))
                parts = [g[g & np.uint64(3) == 0] for g in grams]
                sizes = [len(g) for g in grams]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes, pa.int64()), _lists(_joined(parts), [len(p) for p in parts]), _lists(_joined(grams), sizes)],
                    names=["set_id", "size", "part", "grams"],
                )

    texts = documents.select("doc_id", "text").join(chosen, "doc_id").dropDuplicates(["set_id"])
    return saved(texts.select("set_id", "text").mapInArrow(full, "set_id long, size long, part array<long>, grams array<long>"), "grams")


def _verified(pairs: DataFrame, grams: DataFrame, similarity: int, most: int) -> DataFrame:
    """Links (src, dst) for the pairs (a, b) of set ids, ``most`` of them at most, that are similar on their full sets.

    Sets that only share a passage mostly differ too much in a quarter of
    their grams already, so the rest of these is only fetched for few pairs.
    """

    def side(name: str, *columns: str) -> DataFrame:
        return grams.select(F.col("set_id").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns])

    common = F.size(F.array_intersect("a_grams", "b_grams"))
    differences = F.size("a_part") + F.size("b_part") - 2 * F.size(F.array_intersect("a_part", "b_part"))
    may_link = differences * (100 + similarity) <= (F.col("a_size") + F.col("b_size")) * (100 - similarity)
    # Once written, Spark knows how few the pairs are and brings them to the sets instead of shuffling these.
    pairs = saved(pairs.select("a", "b"), "pairs", most)
    most = pairs.count()
    close = saved(pairs.join(side("a", "size", "part"), "a").join(side("b", "size", "part"), "b").filter(may_link).select("a", "b", "a_size", "b_size"), "close", most)
    links = (
        close.join(side("a", "grams"), "a").join(side("b", "grams"), "b")
        .filter(100 * common >= similarity * (F.col("a_size") + F.col("b_size") - common))
        .select(F.col("a").alias("src"), F.col("b").alias("dst"))
    )
    links = saved(links, "links", most)
    discard(pairs, close)
    return links


def _merged(labels: DataFrame, links: DataFrame, n_sets: int) -> DataFrame:
    """The classes (id, component) of ``n_sets`` sets once ``links`` have joined some of them.

    Only the classes that have new links are a graph then, not all sets.
    """
    most = links.count()
    end = lambda name: labels.select(F.col("id").alias(name), F.col("component").alias(f"{name}_class"))
    between = saved(
        links.join(end("src"), "src").join(end("dst"), "dst").select(F.col("src_class").alias("src"), F.col("dst_class").alias("dst")),
        "between", most,
    )
    ends = between.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    joined = connected_components(ends, between, most).select(F.col("id").alias("component"), F.col("component").alias("joined"))
    merged = saved(labels.join(joined, "component", "left").select("id", F.coalesce("joined", "component").alias("component")), "labels", n_sets)
    discard(between, labels)
    return merged


def near_duplicate_classes(documents: DataFrame, ngram: int = 5, similarity: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text, any others).

    doc_id is a whole number. Words are separated by ASCII blanks and compared with A-Z as a-z. Two
    documents link when their sets of ``ngram``-word shingles have a Jaccard
    similarity of at least ``similarity`` percent; a text with fewer words is
    one shingle. ``component_id`` is the smallest doc_id that links reach.
    Null, empty and blank texts have no shingles and stand alone. Repeated
    rows are returned as often as they occur; a row without doc_id gets the
    component of its text. An empty table gives an empty result.
    """
    profiles = saved(
        documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(profiler(ngram, similarity), PROFILE_SCHEMA), "profiles"
    )
    entries = profiles.select("set_id", F.explode(F.arrays_zip("keys", "hubs")).alias("e")).select(
        F.col("e.keys").alias("key"), "set_id", F.col("e.hubs").alias("hub")
    )
    across = (
        entries.filter(F.col("hub").isNull() | (F.col("hub") == F.col("set_id"))).select("key", "set_id")
        .repartition("key").sortWithinPartitions("key", "set_id")
        .mapInArrow(shared_keys, "key long, set_id long, hub long")
    )
    members = saved(across.unionByName(entries.filter(F.col("hub").isNotNull())), "members")
    n_members = members.count()

    sets = saved(
        members.select("set_id").distinct()
        .join(profiles.select("set_id", "size", "bits"), "set_id").dropDuplicates(["set_id"]), "sets", n_members
    )
    n_sets = sets.count()
    fits, hamming = _within_bounds(similarity)
    grams = _full_sets(sets, documents, profiles, ngram)
    # The keys and sketches are most of what was written. What is left to do needs only each row's set.
    identities = saved(profiles.select("doc_id", "set_id", "size"), "identities")
    discard(profiles)

    def fitting(pairs: DataFrame) -> DataFrame:
        return pairs.join(_side(sets, "a"), "a").join(_side(sets, "b"), "b").filter(fits).withColumn("distance", hamming)

    hubs = members.filter("set_id != hub").select(F.col("set_id").alias("a"), F.col("hub").alias("b")).distinct()
    nearest = fitting(hubs).groupBy("a").agg(F.min(F.struct("distance", "b")).alias("to")).select("a", "to.b")
    links = _verified(nearest, grams, similarity, n_sets)
    n_links = links.count()
    labels = saved(connected_components(sets.select(F.col("set_id").alias("id")), links, n_links), "labels", n_sets)
    discard(links)

    keys = saved(members.select("key", "set_id").distinct(), "keys", n_members)
    discard(members)
    attempt, joined = 0, True
    while joined:
        # Keys whose sets are still in different classes, each with its largest class and a set of that class as hub.
        placed = keys.join(labels.withColumnRenamed("id", "set_id"), "set_id")
        some_set = F.min(F.struct(F.xxhash64("set_id", F.lit(attempt)), "set_id"))
        split = (
            placed.groupBy("key", "component").agg(F.count("*").alias("n"), some_set.alias("hub"))
            .groupBy("key").agg(F.max(F.struct("n", "component", "hub.set_id")).alias("top"), F.count("*").alias("classes"))
            .filter("classes > 1").select("key", F.col("top.component").alias("main"), F.col("top.set_id").alias("hub"))
        )
        unsettled = saved(placed.join(split, "key"), "unsettled", n_members)
        outside = unsettled.filter("component != main")
        # One link joins two classes, so each class tries only the nearest hub that its sets have.
        offered = fitting(outside.select(F.col("set_id").alias("a"), F.col("hub").alias("b"), "component").distinct())
        tried = offered.groupBy("component").agg(F.min(F.struct("distance", "a", "b")).alias("to")).select("to.a", "to.b")
        found = _verified(tried, grams, similarity, n_sets)
        # hubs are no longer worth a round once they add less than 1% of all links
        n_found = found.count()
        joined = 100 * n_found > n_links
        n_links, attempt = n_links + n_found, attempt + 1
        if joined:
            discard(unsettled)
        if n_found:
            labels = _merged(labels, found, n_sets)
        discard(found)

    # What hubs have not joined is compared in full: every set outside a key's largest class with all others of the key.
    compared = unsettled.join(sets, "set_id")
    more = ["key", "main", "component"]
    pairs = saved(
        _side(compared.filter("component != main"), "a", *more).join(
            _side(compared, "b", F.col("key").alias("b_key"), F.col("component").alias("b_component")),
            (F.col("key") == F.col("b_key")) & (F.col("component") != F.col("b_component"))
            & ((F.col("b_component") == F.col("main")) | (F.col("a") < F.col("b"))) & fits,
        ).select("a", "b").distinct(), "pairs"
    )
    discard(keys, unsettled)
    n_pairs = pairs.count()
    if n_pairs:
        labels = _merged(labels, _verified(pairs, grams, similarity, n_pairs), n_sets)
    discard(pairs, grams, sets)

    classed = identities.join(labels.withColumnRenamed("id", "set_id"), "set_id", "left").select(
        "doc_id", "size", F.coalesce("component", "set_id").alias("component")
    )
    smallest = classed.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return classed.join(smallest, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id")
    )


def without_near_duplicates(documents: DataFrame, ngram: int = 5, similarity: int = 80) -> DataFrame:
    """``documents`` with the row of smallest doc_id of each class of near-duplicates; rows without doc_id stay."""
    return without(documents, near_duplicate_classes(documents, ngram, similarity).filter("doc_id != component_id"))
