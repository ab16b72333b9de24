"""Finds documents that share most of their word shingles, and groups them.

1. Every text becomes a set of hashed shingles; equal sets go on as one.
2. Sets that can reach the threshold share one of their first few shingles, in any order
   common to all. Rarer groups of shingles come first, so common passages bring nobody
   together. The sets that share an early shingle, sorted by size, are a run.
3. Sets are points: how many of their shingles fall into each of a fixed number of hash groups.
   The summed coordinate minima of two points bound the overlap of their sets. Every set meets
   a few others of each run, in an order of chance, and is compared exactly with the one that
   has the highest bound. Two such turns join nearly all copies into clusters at the cost of a
   comparison or two for each, however many copies there are.
4. What is left are links between clusters. Runs are cut into blocks of bounded size. An R-tree
   over a block's points gives, for each set of the run, those of other clusters whose bound
   allows enough overlap. These pairs are compared exactly, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from innsure.llm.components import connected_components
from innsure.llm.shingles import ShingleHasher, mix
from innsure.llm.worker_memory import held
from innsure.workspace import new_run_dir

#: Hash groups whose sizes, over all documents, order the shingles: 2**18.
ORDER_BITS, SLICES = 18, 16
#: Coordinates of a point, and of the finer one that a pair must pass before texts are fetched,
#: and entries of a tree node.
COORDINATES, FINE, FANOUT = 256, 4096, 16
#: Turns of joining sets into clusters, the runs that a set takes part in during a turn, and how
#: many others it meets in each.
TURNS, RUNS, MET = 2, 4, 4
#: Sets in a block of a run, of which a worker holds one: about 4 KB each.
BLOCK_SETS = 1 << 15
#: Pairs that a worker collects before it hands them on.
MOST_PAIRS = 1 << 20
#: Counts are kept in one byte; this one stands for itself and any larger count.
FULL = 255
#: Bits that mark the documents whose texts are compared: 2**24, 2 MB whatever the input.
MARK_BITS = 24


def set_id(shingles: np.ndarray) -> int:
    """One number for equal sets."""
    total = shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total])).view(np.int64)[0])


def order_groups(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - ORDER_BITS)).astype(np.int64)


def point(shingles: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """How many shingles fall into each hash group."""
    counts = np.bincount((shingles % np.uint64(coordinates)).astype(np.int64), minlength=coordinates)
    return np.minimum(counts, FULL).astype(np.uint8)


def counts_of(points: np.ndarray) -> np.ndarray:
    """Upper bounds of the counts at points, for sums of minima."""
    return np.where(points == FULL, 1 << 40, points.astype(np.int64))


class CountTree:
    """An R-tree over points. A node keeps the largest count of each coordinate below it and
    the size of the smallest set."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, percent: int):
        self.percent = percent
        self.order = np.lexsort((points.argmax(1), sizes))
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > FANOUT:
            boxes, least = self.levels[-1]
            starts = np.arange(0, len(least), FANOUT)
            self.levels.append((np.maximum.reduceat(boxes, starts), np.minimum.reduceat(least, starts)))

    def search(self, at: np.ndarray, size: int) -> np.ndarray:
        """Numbers of the sets that may share enough with a set at this point."""
        nodes = np.arange(len(self.levels[-1][1]))
        for level in reversed(range(len(self.levels))):
            boxes, least = self.levels[level]
            overlap = np.minimum(boxes[nodes], at).sum(1)
            nodes = nodes[(100 + self.percent) * overlap >= self.percent * (size + least[nodes])]
            if level:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(self.levels[level - 1][1])]
        return self.order[nodes]


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the shared part of two sets is `percent` of all their shingles, or more."""
    small, large = (a, b) if len(a) < len(b) else (b, a)
    at = np.searchsorted(large, small)
    shared = int((large[np.minimum(at, len(large) - 1)] == small).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _measure(docs: DataFrame, words: int) -> DataFrame:
    """Per document its key, `place`, `set_id`, `n_shingles` and `point`; besides, per task, slices
    of the count of shingles in each order group (`slice`, `counts`), with no key."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, groups = held(ShingleHasher, words), np.zeros(1 << ORDER_BITS, np.int64)
        for batch in batches:
            key_type, ids, sizes, points = batch.schema.field(0).type, [], [], []
            for text in batch.column(2):
                shingles = hasher.sets(text.as_py())
                np.add.at(groups, order_groups(shingles), 1)
                ids.append(set_id(shingles))
                sizes.append(len(shingles))
                points.append(point(shingles).tobytes())
            found = [pa.array(c, t) for c, t in ((ids, pa.int64()), (sizes, pa.int64()), (points, pa.binary()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *found, pa.nulls(len(ids), pa.int32()), pa.nulls(len(ids), pa.binary())], names)
        if groups.any():
            parts = [p.astype("<i8").tobytes() for p in np.split(groups, SLICES)]
            none = [pa.nulls(SLICES, t) for t in (key_type, *[pa.int64()] * 3, pa.binary())]
            yield pa.RecordBatch.from_arrays([*none, pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], names)

    names = ["key", "place", "set_id", "n_shingles", "point", "slice", "counts"]
    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "place", "text").mapInArrow(measure, f"key {kind}, place long, set_id long, n_shingles long, point binary, slice int, counts binary")


def _group_sizes(measured: DataFrame) -> np.ndarray:
    """Shingles of all documents in each order group: 2 MB, whatever the input."""

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.frombuffer(c, "<i8") for c in rows["counts"])
        return pd.DataFrame({"slice": rows["slice"].iloc[:1], "counts": [counts.tobytes()]})

    rows = measured.where("slice is not null").groupBy("slice").applyInPandas(total, "slice int, counts binary").collect()
    return np.concatenate([np.frombuffer(r.counts, "<i8") for r in sorted(rows, key=lambda r: r.slice)]) if rows else np.zeros(1 << ORDER_BITS, np.int64)


def _runs(docs: DataFrame, group_sizes: np.ndarray, words: int, percent: int, block_sets: int = BLOCK_SETS) -> DataFrame:
    """Sets that share an early `shingle` with one of fitting size: `set_id`, `n` (its size),
    `most` (the largest size that a partner can have, given the shingle's place) and `block`
    (its part of the run: up to `block_sets` sets that follow each other by size)."""
    sizes = docs.sparkSession.sparkContext.broadcast(group_sizes)

    def early(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = held(ShingleHasher, words), set()
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], []]
            for text in batch.column(0):
                shingles = hasher.sets(text.as_py())
                n, own = len(shingles), set_id(shingles)
                if not n or own in seen:
                    continue
                seen.add(own)
                order = np.lexsort((shingles, sizes.value[order_groups(shingles)]))
                first = n - -(-percent * n // 100) + 1
                columns[0].append(shingles[order[:first]].view(np.int64))
                columns[1].append(np.full(first, own))
                # At place k, n - k shingles are left; that limits the size of a partner.
                columns[2].append((n << 32) + (n - np.arange(first)) * (100 + percent) // percent - n)
            if columns[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["shingle", "set_id", "size"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row so far, the largest partner that its run's rows allow, and its place there.
        last, reach, at = None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [c.to_numpy() for c in batch.columns]
            if last is not None:
                columns = [np.append(x, c) for x, c in zip(last, columns, strict=True)]
            shingle, own, size = columns
            n, most = size >> 32, size & 0xFFFFFFFF
            new = np.append(True, shingle[1:] != shingle[:-1])
            number = np.cumsum(new)
            sets = np.cumsum(new | np.append(True, own[1:] != own[:-1]))
            place = sets - sets[new][number - 1] + np.where(number == 1, at, 0)
            run = number << 32
            allowed = np.append(max(reach, most[0]), most[1:])
            allowed = np.maximum.accumulate(run + allowed) - run
            linked = np.flatnonzero(~new[1:] & (allowed[:-1] >= n[1:]) & (own[1:] != own[:-1]))
            last, reach, at = [c[-1] for c in columns], allowed[-1], place[-1]
            rows = np.union1d(linked, linked + 1)
            yield pa.RecordBatch.from_arrays([pa.array(c[rows]) for c in (shingle, own, n, most, place // block_sets)], ["shingle", "set_id", "n", "most", "block"])

    rows = docs.select("text").mapInArrow(early, "shingle long, set_id long, size long")
    together = rows.repartition("shingle").sortWithinPartitions("shingle", "size", "set_id")
    return together.mapInArrow(meet, "shingle long, set_id long, n long, most long, block long").distinct()


def _few_runs(runs: DataFrame, turn: int) -> DataFrame:
    """A few runs of each set. All sets choose in the same order, so similar ones choose alike."""
    order = Window.partitionBy("set_id").orderBy(F.xxhash64("shingle", F.lit(turn)))
    return runs.withColumn("choice", F.row_number().over(order)).where(F.col("choice") <= RUNS).drop("choice")


def _closest(runs: DataFrame, turn: int, percent: int) -> DataFrame:
    """For each pair of clusters whose sets met in a run, the pair `a`, `b` of sets with the
    highest bound, if that allows the threshold; each set brings only its closest one.
    `runs` has `cluster` and `point` besides the columns of `_runs`."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle, cluster, own, n = (batch.column(c).to_numpy() for c in ("shingle", "cluster", "set_id", "n"))
            points = np.frombuffer(b"".join(batch.column("point").to_pylist()), np.uint8).reshape(-1, COORDINATES)
            found = []
            for gap in range(1, MET // 2 + 1):
                at = np.flatnonzero((shingle[gap:] == shingle[:-gap]) & (cluster[gap:] != cluster[:-gap]))
                low = np.minimum(points[at], points[at + gap])
                # A full coordinate has no bound but the sizes.
                bound = np.where((low == FULL).any(1), np.minimum(n[at], n[at + gap]), low.sum(1, dtype=np.int64))
                both = n[at] + n[at + gap]
                near = (100 + percent) * bound >= percent * both
                at, share = at[near], bound[near] / both[near]
                found += [(at, at + gap, share), (at + gap, at, share)]
            a, b, share = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.lexsort((own[b], -share, own[a]))
            order = order[np.append(True, own[a][order][1:] != own[a][order][:-1])[: len(order)]]
            a, b, share = a[order], b[order], share[order]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (own[a], own[b], cluster[a], cluster[b], share)], ["a", "b", "from", "to", "share"])

    rows = runs.repartition("shingle").sortWithinPartitions("shingle", F.xxhash64("shingle", "set_id", F.lit(turn)))
    met = rows.mapInArrow(meet, "a long, b long, from long, to long, share double")
    best = met.groupBy("a").agg(F.max(F.struct("share", "b", "from", "to")).alias("best")).select("a", "best.*")
    chosen = best.groupBy(F.least("from", "to"), F.greatest("from", "to")).agg(F.max(F.struct("share", "a", "b", "to")).alias("best"))
    return chosen.select("best.a", "best.b", F.col("best.to").alias("cluster"))


def _across_clusters(runs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """Pairs `a`, `b` of sets in one run but different clusters that may reach the threshold.
    `runs` has `cluster` besides the columns of `_runs`; `points` has the `point` of each `set_id`.

    Each set outside its run's largest cluster asks every block of the run whose sizes fit."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(found: list[np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in np.unique(np.concatenate(found, 1), axis=1)], ["a", "b"])

        # A block's sets come before those that ask it; only the former are held.
        at, members, tree = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            shingle, block, asks, *columns = (batch.column(c).to_numpy() for c in ("shingle", "block", "asks", "cluster", "set_id", "n", "most", "main"))
            columns.append(np.frombuffer(b"".join(batch.column("point").to_pylist()), np.uint8).reshape(-1, COORDINATES))
            change = (shingle[1:] != shingle[:-1]) | (block[1:] != block[:-1]) | (asks[1:] != asks[:-1])
            edges = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
            found, n_found = [], 0
            for first, end in zip(edges, edges[1:], strict=False):
                if at != (shingle[first], block[first]):
                    at, members, tree = (shingle[first], block[first]), [], None
                part = [c[first:end] for c in columns]
                if not asks[first]:
                    members.append(part)
                    continue
                if tree is None:
                    cluster, own, n, most, main, low = (np.concatenate(c) for c in zip(*members, strict=True))
                    tree, members = CountTree(counts_of(low), n, percent), []
                for its_cluster, its_own, its_n, its_most, _, its_point in zip(*part, strict=True):
                    near = tree.search(counts_of(its_point), its_n)
                    # Two sets outside the largest cluster ask for each other; one pair is enough.
                    near = near[((main[near] == 1) | (own[near] < its_own)) & (cluster[near] != its_cluster) & (n[near] <= its_most) & (its_n <= most[near])]
                    found.append(np.stack([np.full(len(near), its_own), own[near]]))
                    n_found += len(near)
                    if n_found >= MOST_PAIRS:
                        yield pairs(found)
                        found, n_found = [], 0
            if n_found:
                yield pairs(found)

    sizes = runs.groupBy("shingle", "cluster").count()
    largest = sizes.groupBy("shingle").agg(F.max(F.struct("count", "cluster")).alias("top")).select("shingle", F.col("top.cluster").alias("largest"))
    names = ["shingle", "block", "cluster", "set_id", "n", "most", "main"]
    members = runs.join(largest, "shingle").withColumn("main", (F.col("cluster") == F.col("largest")).cast("int")).select(names)
    blocks = runs.groupBy("shingle", "block").agg(F.min("n").alias("least_n"), F.max("most").alias("reach"))
    asking = members.where("main = 0").drop("block").join(blocks, "shingle").where("least_n <= most and n <= reach").select(names)
    rows = members.withColumn("asks", F.lit(0)).union(asking.withColumn("asks", F.lit(1))).join(points, "set_id")
    return rows.repartition("shingle", "block").sortWithinPartitions("shingle", "block", "asks").mapInArrow(search, "a long, b long").distinct()


def _marked(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents with a `place` in `wanted`, and few others, found without moving any text."""
    slot = F.pmod("place", F.lit(1 << MARK_BITS))
    # Spark's bitmaps hold 2**15 bits each.
    part, place = F.shiftright(slot, 15), slot.bitwiseAND(F.lit((1 << 15) - 1))
    marks = wanted.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(place).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.join(F.broadcast(marks), part == F.col("part"))
    return found.where(F.getbit(byte, place.bitwiseAND(F.lit(7)).cast("int")) == 1).select(docs.columns)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows))


def _possible_pairs(pairs: DataFrame, docs: DataFrame, places: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs `a`, `b` whose finer points allow the threshold. Such a point is far
    smaller than a long text. `places` has the `place` of each `set_id`."""

    def fine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = held(ShingleHasher, words)
        for batch in _slices(batches):
            sets = [hasher.sets(t.as_py()) for t in batch.column(0)]
            columns = [pa.array(c, t) for c, t in (([set_id(s) for s in sets], pa.int64()), ([len(s) for s in sets], pa.int64()), ([point(s, FINE).tobytes() for s in sets], pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["set_id", "n", "fine"])

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, FINE) for c in ("fine_a", "fine_b"))
            low, n = np.minimum(a, b), [batch.column(c).to_numpy() for c in ("n_a", "n_b")]
            bound = np.where((low == FULL).any(1), np.minimum(*n), low.sum(1, dtype=np.int64))
            yield batch.filter(pa.array((100 + percent) * bound >= percent * (n[0] + n[1]))).select(["a", "b", "cluster"])

    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct().join(places, "set_id").select("place")
    points = _marked(docs, wanted).select("text").mapInArrow(fine, "set_id long, n long, fine binary").dropDuplicates(["set_id"])
    for end in ("a", "b"):
        pairs = pairs.join(points.toDF(end, f"n_{end}", f"fine_{end}"), end)
    return pairs.mapInArrow(possible, "a long, b long, cluster long")


def _similar_pairs(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs `a`, `b` that reach the threshold. `place` leads to a document with the
    set `b`; each `a` is paired with itself, too, which brings its own text.

    `cluster` names sets `b` that are known to belong together: one link to them is enough.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, at, own, done = held(ShingleHasher, words), None, np.empty(0, np.uint64), set()
        for batch in batches:
            links = []
            for a, b, cluster, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at == a and cluster in done:
                    continue
                shingles = hasher.sets(text)
                if set_id(shingles) != b:  # another text at the same place
                    continue
                if a == b:
                    at, own, done = a, shingles, set()
                elif at == a and similar(own, shingles, percent):
                    links.append((a, b))
                    done.add(cluster)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    rows = _marked(docs, pairs).join(pairs, "place").select("a", "b", "cluster", "text")
    return rows.repartition("a").sortWithinPartitions("a", F.col("a") != F.col("b")).mapInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least `percent`.

    A document's set is its distinct runs of `words` words; a shorter text is one run, and one
    without words, or NULL, has an empty set and no links. One row per input row: the key,
    `n_shingles` and `component_id`, the smallest key that links lead to, the row's own
    included. Rows that share a key are compared each by its own text.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "similar-documents")
    # Texts are fetched by a hash of the row, which rows without a key have, too.
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("place"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    measured = stored(_measure(docs, words), "measured")
    rows = measured.where("slice is null").drop("slice", "counts")
    sets = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("key").alias("first_key"), F.coalesce(F.min_by("place", "key"), F.min("place")).alias("place"))

    runs = stored(_runs(docs, _group_sizes(measured), words, percent), "runs")
    points = rows.groupBy("set_id").agg(F.first("point").alias("point"))
    links = spark.createDataFrame([], "a long, b long")
    clusters = None

    def between() -> DataFrame:
        """Runs with sets of several clusters; at first, each set is one."""
        if clusters is None:
            return runs.withColumn("cluster", F.col("set_id"))
        clustered = runs.join(clusters, F.col("set_id") == F.col("node"), "left").withColumn("cluster", F.coalesce("component", "set_id")).drop("node", "component")
        mixed = clustered.groupBy("shingle").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high")).where("low < high").select("shingle")
        return clustered.join(mixed, "shingle")

    def compared(pairs: DataFrame, name: str) -> DataFrame:
        pairs = stored(_possible_pairs(stored(pairs, f"{name}-pairs"), docs, sets, words, percent), f"{name}-possible")
        ends = pairs.select("a", "b", "cluster").union(pairs.select("a", "a", F.lit(None)).distinct())
        keyed = ends.join(sets, F.col("b") == F.col("set_id")).select("a", "b", "cluster", "place")
        return stored(_similar_pairs(stored(keyed, f"{name}-keys"), docs, words, percent), f"{name}-links")

    for turn in range(TURNS):
        links = links.union(compared(_closest(_few_runs(between(), turn).join(points, "set_id"), turn, percent), f"turn-{turn}"))
        clusters = connected_components(links, f"{folder}/turn-{turn}-clusters")
    rest = _across_clusters(stored(between(), "mixed"), points, percent).join(clusters, F.col("b") == F.col("node"), "left")
    links = links.union(compared(rest.select("a", "b", F.coalesce("component", "b").alias("cluster")), "rest"))
    found = connected_components(links, f"{folder}/clusters")

    grouped = sets.join(found, F.col("set_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "set_id"))
    grouped = stored(grouped.select("set_id", "component", "first_key"), "grouped")
    names = grouped.join(grouped.groupBy("component").agg(F.min("first_key").alias("component_id")), "component").select("set_id", "component_id")
    named = rows.where("n_shingles > 0").join(names, "set_id").select("key", "n_shingles", "component_id")
    alone = rows.where("n_shingles = 0").select("key", "n_shingles", F.col("key").alias("component_id"))
    return named.union(alone).withColumnRenamed("key", key)
