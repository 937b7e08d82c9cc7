"""Clusters of vectors around their means, computed on dictionaries of subvectors.

Components are whole numbers, so short pieces of different vectors are often
equal. The vectors are stored once in chunks, column block by column block, as
codes into the block's distinct subvectors. Nothing is lost by that. In
each round only the distances from the distinct subvectors to the centroids are
computed, and a vector's distance is the sum of those that its codes name.
Means come from the same dictionaries: a subvector counts as often as its code
occurs in a cluster. All arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkshelf.llm.storage import saved

#: Vectors of a chunk, few enough for 16-bit codes.
CHUNK = 8192
#: Components of a subvector.
BLOCK = 2
#: Greatest size of a component for which sums of squares stay exact.
LARGEST = 1 << 26


def usable(vector: str, dimensions: int):
    """The vector has exactly ``dimensions`` components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (F.size(vector) == dimensions) & F.coalesce(finite, F.lit(False))


def whole_numbers(values: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * value) of every component."""
    scaled = np.floor(values.astype(np.float64) * scale)
    if len(scaled) and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"components times {scale} must not exceed {LARGEST}")
    return scaled.astype(np.int64)


def subvector_codes(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct rows of a column block, the number of each row in them)."""
    number = np.zeros(len(block), np.int64)
    for column in block.T:
        values, own = np.unique(column, return_inverse=True)
        number = np.unique(number * len(values) + own, return_inverse=True)[1]
    first = np.zeros(number.max() + 1, np.int64)
    first[number] = np.arange(len(number))
    return block[first], number


CHUNK_COLUMNS = "entries binary, sizes binary, codes binary"


def _chunks(dimensions: int, scale: int):
    """Batches of (id, vector) to chunks of encoded vectors."""

    def encoded(ids: pa.Array, values: np.ndarray) -> pa.RecordBatch:
        vectors = whole_numbers(values, scale).reshape(-1, dimensions)
        entries, codes = zip(*(subvector_codes(vectors[:, i : i + BLOCK]) for i in range(0, dimensions, BLOCK)))
        return pa.RecordBatch.from_arrays(
            [
                pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                pa.array([np.concatenate([e.ravel() for e in entries]).tobytes()]),
                pa.array([np.array([len(e) for e in entries], np.int32).tobytes()]),
                pa.array([np.stack(codes).astype(np.uint16).tobytes()]),
            ],
            names=["ids", "entries", "sizes", "codes"],
        )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, values, waiting = [], [], 0
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                part = batch.slice(start, CHUNK)
                if waiting + len(part) > CHUNK:
                    yield encoded(pa.concat_arrays(ids), np.concatenate(values))
                    ids, values, waiting = [], [], 0
                ids.append(part.column(0))
                values.append(part.column(1).flatten().to_numpy())
                waiting += len(part)
        if waiting:
            yield encoded(pa.concat_arrays(ids), np.concatenate(values))

    return encode


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.Array, list, np.ndarray, np.ndarray]]:
    """(ids, (first component, entries, codes) per block, cluster, distance) of the vectors of each chunk."""
    dimensions = centroids.shape[1]
    for i in range(len(batch)):
        ids = batch.column("ids")[i].values
        entries, sizes, codes = (
            np.frombuffer(batch.column(name)[i].as_buffer(), kind) for name, kind in (("entries", np.int64), ("sizes", np.int32), ("codes", np.uint16))
        )
        codes, blocks, at = codes.reshape(len(sizes), len(ids)), [], 0
        distances = np.zeros((len(ids), len(centroids)), np.int64)
        for b, size in enumerate(sizes.tolist()):
            first, width = b * BLOCK, min(BLOCK, dimensions - b * BLOCK)
            own = entries[at : at + size * width].reshape(size, width)
            at += size * width
            partial = ((own[:, None, :] - centroids[None, :, first : first + width]) ** 2).sum(2)
            distances += partial[codes[b]]
            blocks.append((first, own, codes[b]))
        cluster = distances.argmin(1)
        yield ids, blocks, cluster, distances[np.arange(len(ids)), cluster]


def _sums(centroids: np.ndarray):
    """Chunks to one row per cluster and component with the sum over the task's vectors, and the number of these."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, dimensions = centroids.shape
        totals, members = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for _, blocks, cluster, _ in _assigned(batch, centroids):
                members += np.bincount(cluster, minlength=k)
                for first, own, codes in blocks:
                    uses = np.bincount(cluster * len(own) + codes, minlength=k * len(own)).reshape(k, len(own))
                    totals[:, first : first + own.shape[1]] += uses @ own
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(k, dtype=np.int32), dimensions)), pa.array(np.tile(np.arange(dimensions, dtype=np.int32), k)), pa.array(totals.ravel()), pa.array(np.repeat(members, dimensions))],
            names=["cluster", "component", "total", "members"],
        )

    return add


def _nearest(centroids: np.ndarray):
    """Chunks to (id, cluster, distance) of every vector."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, cluster, distance in _assigned(batch, centroids):
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    return assign


def cluster_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", dimensions: int = 64, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1
) -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid) of every usable vector.

    Vectors with another number of components, or with null or non-finite
    ones, are left out. Component x counts as floor(``scale`` * x). The
    first centroids are the vectors whose text ``seed``:id has the smallest
    SHA-256; rows without id come last there. Each of the ``rounds`` assigns all vectors to
    the nearest centroid, the one with the smaller number if two are as near,
    and moves every centroid that has vectors to the rounded-down mean of
    them. ``distance`` is squared, ``cluster_inertia`` and ``inertia`` are its sums over the
    cluster and over all. Repeated rows count as often as they occur. With
    fewer vectors than ``clusters`` each starts one; without any the result is empty.
    """
    spark = vectors.sparkSession
    kept = vectors.select(F.col(id_column).alias("id"), F.col(vector).alias("vector")).filter(usable("vector", dimensions))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    id_type = kept.schema["id"].dataType.simpleString()
    result = f"id {id_type}, cluster int, distance long"
    centroids = whole_numbers(np.array([r.vector for r in first]), scale).reshape(-1, dimensions)
    chunks = saved(kept.mapInArrow(_chunks(dimensions, scale), f"ids array<{id_type}>, {CHUNK_COLUMNS}"), "chunks")
    for _ in range(rounds if first else 0):
        # One row per cluster and component comes back, however many vectors there are.
        sums = chunks.mapInArrow(_sums(centroids), "cluster int, component int, total long, members long").groupBy("cluster", "component").agg(
            F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("members").alias("members")
        )
        centroids = centroids.copy()
        for r in sums.filter("members > 0").collect():
            centroids[r.cluster, r.component] = int(r.total) // r.members
    if not first:
        return spark.createDataFrame([], f"{result}, cluster_inertia long, inertia long, centroid array<long>")
    assigned = saved(chunks.mapInArrow(_nearest(centroids), result), "assigned")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    described = spark.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), c.tolist()) for i, c in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return assigned.join(F.broadcast(described), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
