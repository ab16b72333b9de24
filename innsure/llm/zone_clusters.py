"""Clusters vectors around centroids, comparing most of them with few centroids only.

Vectors are put in the order of a Hilbert curve through all their dimensions and stored in
blocks. Each block keeps the smallest and the largest value of every component: its box. How
far a box is from a centroid, at least and at most, tells which centroids can be the nearest
to any vector inside; only these are compared with the block's vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from innsure.workspace import new_run_dir

#: Vectors in a block, and bits of each component that place a vector on the curve.
BLOCK, BITS = 256, 4
#: Largest component, in size: squared distances and their sums must fit into 64 bits.
LARGEST = 1 << 24


def curve_places(vectors: np.ndarray, low: int, high: int, bits: int = BITS) -> list[bytes]:
    """Where vectors of whole numbers between `low` and `high` lie on a Hilbert curve, as keys
    that sort in the curve's order.

    After Skilling, "Programming the Hilbert curve" (2004): from the top bit down, a set bit of
    a component turns the lower bits of the first one over, an unset bit swaps both; the
    result's Gray code, read across the components, is the place.
    """
    n, dims = vectors.shape
    x = ((vectors - low) * ((1 << bits) - 1) // max(1, high - low)).astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):
        below = (1 << bit) - 1
        for d in range(dims):
            one = (x[d] >> bit) & 1 == 1
            swap = np.where(one, 0, (x[0] ^ x[d]) & below)
            x[0] ^= np.where(one, below, swap)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    turned = np.zeros(n, np.int64)
    for bit in range(1, bits):
        turned ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turned
    planes = np.stack([(x >> bit) & 1 for bit in reversed(range(bits))])
    packed = np.packbits(planes.reshape(bits * dims, n).T.astype(np.uint8), axis=1)
    return [row.tobytes() for row in packed]


def possible_centroids(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be the nearest to some point of a box."""
    outside = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    farthest = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((outside**2).sum(1) <= (farthest**2).sum(1).min())


def nearest(block: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first among equals, and its squared distance."""
    candidates = possible_centroids(low, high, centroids)
    distances = np.stack([((block - c) ** 2).sum(1) for c in centroids[candidates]])
    best = distances.argmin(0)
    return candidates[best], distances[best, np.arange(len(block))]


def _whole(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(scale * x.cast("double")))


def _kept(vector: Column, dims: int) -> Column:
    """Whether a vector has so many components and none is NULL or not a finite number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) == dims) & F.forall(vector, finite), F.lit(False))


def _blocks(vectors: DataFrame, low: int, high: int, dims: int) -> DataFrame:
    """Vectors along the curve, in rows of up to BLOCK: `keys`, `vectors`, and the box."""
    kind = vectors.schema["key"].dataType.simpleString()

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("vector").flatten().to_numpy().reshape(-1, dims)
            yield pa.RecordBatch.from_arrays([pa.array(curve_places(rows, low, high), pa.binary()), *batch.columns], ["place", "row", "key", "vector"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                part = batch.slice(first, BLOCK)
                rows = part.column("vector").flatten().to_numpy().reshape(-1, dims)
                keys = pa.ListArray.from_arrays([0, part.num_rows], part.column("key"))
                data = [pa.array([x.astype("<i8").tobytes()]) for x in (rows, rows.min(0), rows.max(0))]
                yield pa.RecordBatch.from_arrays([keys, *data], ["keys", "vectors", "low", "high"])

    # Equal vectors, of which there may be very many, are dealt by the number of their row.
    rows = vectors.withColumn("row", F.monotonically_increasing_id()).select("row", "key", "vector")
    rows = rows.mapInArrow(placed, f"place binary, row long, key {kind}, vector array<long>")
    ordered = rows.repartitionByRange("place", "row").sortWithinPartitions("place", "row")
    return ordered.mapInArrow(cut, f"keys array<{kind}>, vectors binary, low binary, high binary")


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Of each block its vectors, their centroids and squared distances."""
    unpacked = lambda c: (np.frombuffer(v, "<i8") for v in batch.column(c).to_pylist())
    for rows, low, high in zip(*map(unpacked, ("vectors", "low", "high")), strict=True):
        rows = rows.reshape(-1, len(low))
        yield rows, *nearest(rows, low, high, centroids)


def _totals(blocks: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each centroid's vectors their number, distances and components, all summed.

    Each task sends one row per centroid, and as many numbers reach the driver as one has."""
    k, dims = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, 2 + dims), np.int64)
        for batch in batches:
            for rows, cluster, distance in _assigned(batch, centroids):
                for c in np.unique(cluster):
                    own = cluster == c
                    sums[c] += [own.sum(), distance[own].sum(), *rows[own].sum(0)]
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(sums.tolist(), pa.list_(pa.int64()))], ["cluster", "sums"])

    parts = blocks.mapInArrow(add, "cluster int, sums array<long>").select("cluster", F.posexplode("sums").alias("at", "value"))
    totals = np.zeros((k, 2 + dims), object)
    for row in parts.groupBy("cluster", "at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect():
        totals[row.cluster, row["at"]] = int(row.value)
    return totals[:, 0], totals[:, 1], totals[:, 2:]


def cluster_vectors(
    vectors: DataFrame, first: Callable[[Column], Column], k: int = 8, rounds: int = 10,
    dims: int = 64, scale: int = 1024, key: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """Groups vectors around `k` centroids by Lloyd's rounds, in whole numbers throughout.

    A component x counts as floor(scale * x). Vectors without exactly `dims` components, or
    with one that is NULL or not finite, are left out; a component beyond 2**24 is an error,
    as sums of distances might not fit into 64 bits. The first centroids are the `k` vectors with the
    smallest `first(key)`, equal ones in the order of their components. Each round gives every
    vector to the nearest centroid, the first of several, and moves centroids with vectors to
    their mean, rounded down. Fewer vectors than `k` give fewer centroids, none an empty result.

    One row per kept row, repeated ones too: the key, `cluster`, `distance` (squared),
    `cluster_inertia` and `inertia` (distances summed over the cluster and over all) and
    `centroid`, the final one. Other columns are ignored.
    """
    spark, store = vectors.sparkSession, new_run_dir(vectors.sparkSession, "vector-blocks")
    kept = vectors.where(_kept(F.col(vector), dims)).select(F.col(key).alias("key"), _whole(F.col(vector), scale).alias("vector"))
    kind = kept.schema["key"].dataType.simpleString()
    schema = f"`{key}` {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    low, high = kept.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    if low is None:
        return spark.createDataFrame([], schema)
    if max(-low, high) > LARGEST:
        raise ValueError(f"components reach {max(-low, high)}, more than {LARGEST}")

    start = kept.select(first(F.col("key")).alias("order"), "vector").orderBy("order", "vector").limit(k)
    centroids = np.array([r.vector for r in sorted(start.collect(), key=lambda r: (r.order is not None, r.order, r.vector))], np.int64)
    _blocks(kept, low, high, dims).write.parquet(store)
    blocks = spark.read.parquet(store)
    for _ in range(rounds):
        count, _, sums = _totals(blocks, centroids)
        for c in np.flatnonzero(count):
            centroids[c] = [s // count[c] for s in sums[c]]
    inertia = _totals(blocks, centroids)[1].tolist()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [key, "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
        final = pa.array(centroids.tolist(), pa.list_(pa.int64()))
        for batch in batches:
            found = list(_assigned(batch, centroids))
            cluster = np.concatenate([c for _, c, _ in found]) if found else np.empty(0, np.int64)
            distance = np.concatenate([d for *_, d in found]) if found else np.empty(0, np.int64)
            own = pa.array(inertia, pa.int64()).take(pa.array(cluster))
            total = pa.array(np.full(len(cluster), sum(inertia)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("keys").flatten(), pa.array(cluster.astype(np.int32)), pa.array(distance), own, total, final.take(pa.array(cluster))], names)

    return blocks.mapInArrow(assign, schema)
