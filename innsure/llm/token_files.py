"""Token ids of documents as raw binary files, with an index that finds each by its key.

A store is a folder with three parts:
- `ids/`: files of nothing but ids, one document behind the other, as unsigned 16-bit integers
  where the vocabulary allows, else 32-bit ones, little-endian;
- `entries/`: Parquet, one row per document: key, copy, file, first id and number of ids;
- `index/`: Parquet, one row per bucket of keys, each with a minimal perfect hash function: a
  key's hash leads to its slot, where its fingerprint, file and place stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from innsure.llm.shingles import mix
from innsure.llm.token_ids import text_encoder

#: Keys in a bucket of the index, on average; a bucket is built and searched in one go.
BUCKET_KEYS = 50_000
#: Slots per key at each level of the hash function.
SPARE = 2


class PerfectHash:
    """Maps a fixed set of keys to 0 .. n-1 without gaps, in about four bits a key.

    At each level, keys that have a bit of the level's array to themselves keep it; the others
    go on to the next level. A key's number is the count of set bits before its own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.cumsum(bits) - bits

    @staticmethod
    def _at(level: int, size: int, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        return (mix(high ^ mix(low + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        """For distinct keys, each given as two 64-bit hashes."""
        sizes, levels = [], []
        while len(high):
            size = SPARE * len(high)
            at = cls._at(len(sizes), size, high, low)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            high, low = high[~alone[at]], low[~alone[at]]
        return cls(sizes, np.concatenate(levels).astype(np.int64) if levels else np.empty(0, np.int64))

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Each key's number; -1, or any other number, for a key that is not in the set."""
        out = np.full(len(high), -1, np.int64)
        left, base = np.arange(len(high)), 0
        for level, size in enumerate(self.sizes):
            at = base + self._at(level, size, high[left], low[left])
            hit = self.bits[at] == 1
            out[left[hit]] = self.before[at[hit]]
            left, base = left[~hit], base + size
        return out


def _hashed(keys: DataFrame, buckets: int) -> DataFrame:
    """Add two hashes of (key, copy), and the bucket."""
    keys = keys.withColumns({"high": F.xxhash64("key", "copy"), "low": F.xxhash64(F.lit(1), "copy", "key")})
    return keys.withColumn("bucket", F.pmod("high", F.lit(buckets)))


def _u64(column: pd.Series) -> np.ndarray:
    return column.to_numpy(np.int64).view(np.uint64)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 1, files: int | None = None) -> None:
    """Write the ids of every whole text, and `end_id`, in ascending order of the key.

    `folder` must be new and reachable from all executors. NULL and empty texts are `end_id`
    alone. Documents that share a key are numbered 0, 1, ... in the order of their texts, and
    all are kept. An attempt that is repeated writes a file of its own; only the files of
    finished tasks are listed in `entries/`.
    """
    spark = docs.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema[key].dataType.simpleString()
    ordered = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange(files, "key").sortWithinPartitions("key", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        width = "<u2" if encoder.library.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else "<u4"
        end = np.array([end_id], "<u4").tobytes()
        store, path = pyarrow.fs.FileSystem.from_uri(f"{folder}/ids")
        store.create_dir(path, recursive=True)
        task = TaskContext.get()
        name = f"{task.partitionId():07d}-{task.taskAttemptId()}.{width[1:]}"
        first, copy, previous = 0, -1, object()
        with store.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                rows = []
                for k, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    ids = np.frombuffer(encoder.ids(body.as_py()) + end, "<u4")
                    out.write(ids.astype(width).tobytes())
                    copy, previous = (copy + 1 if k == previous else 0), k
                    rows.append((copy, first, len(ids)))
                    first += len(ids)
                if rows:
                    copies, starts, lengths = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0), pa.array(copies, pa.int64()), pa.array([name] * len(rows)), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())],
                        ["key", "copy", "file", "first", "n_ids"],
                    )

    ordered.mapInArrow(write, f"key {kind}, copy long, file string, first long, n_ids long").write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    buckets = max(1, entries.count() // BUCKET_KEYS)

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        high, low = _u64(rows["high"]), _u64(rows["low"])
        found = PerfectHash.build(high, low)
        order = np.argsort(found.slots(high, low))
        codes, names = pd.factorize(rows["file"].to_numpy()[order])
        return pd.DataFrame({
            "bucket": rows["bucket"].iloc[:1], "sizes": [found.sizes], "bits": [np.packbits(found.bits.astype(bool)).tobytes()],
            "prints": [(low[order] >> np.uint64(32)).astype("<u4").tobytes()], "files": [list(names)], "file": [codes.astype("<i4").tobytes()],
            "first": [rows["first"].to_numpy("<i8")[order].tobytes()], "n_ids": [rows["n_ids"].to_numpy("<i8")[order].tobytes()],
        })

    hashed = _hashed(entries, buckets)
    schema = "bucket long, sizes array<long>, bits binary, prints binary, files array<string>, file binary, first binary, n_ids binary"
    hashed.groupBy("bucket").applyInPandas(index, schema).withColumn("buckets", F.lit(buckets)).write.parquet(f"{folder}/index")


def find_documents(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """Where the documents of `keys` (columns `key` and `copy`) stand: `file`, `first`, `n_ids`.

    Keys that the store lacks give no row, but for one in four thousand million of them, whose
    fingerprint happens to agree. `key` must have the type it was written with.
    """
    table = spark.read.parquet(f"{folder}/index")
    some = table.select("buckets").first()
    kind = keys.schema["key"].dataType.simpleString()

    def find(keys: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        out = keys[["key", "copy"]].assign(file="", first=0, n_ids=0)
        if keys.empty or index.empty:
            return out.iloc[:0]
        row = index.iloc[0]
        sizes = [int(n) for n in row["sizes"]]
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(sizes)).astype(np.int64)
        low = _u64(keys["low"])
        slots = PerfectHash(sizes, bits).slots(_u64(keys["high"]), low)
        there = (slots >= 0) & (np.frombuffer(row["prints"], "<u4")[slots] == (low >> np.uint64(32)).astype(np.uint32))
        at = slots[there]
        out = out[there]
        return out.assign(file=np.array(row["files"], object)[np.frombuffer(row["file"], "<i4")[at]], first=np.frombuffer(row["first"], "<i8")[at], n_ids=np.frombuffer(row["n_ids"], "<i8")[at])

    hashed = _hashed(keys.select("key", "copy"), some.buckets if some else 1)
    return hashed.groupBy("bucket").cogroup(table.groupBy("bucket")).applyInPandas(find, f"key {kind}, copy long, file string, first long, n_ids long")


def read_documents(spark: SparkSession, folder: str, places: DataFrame) -> DataFrame:
    """Add `ids` (little-endian unsigned 32-bit) to rows of `find_documents`, read straight
    from their places. Rows of a file are read in order, by several tasks if they are many."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pyarrow.fs.FileSystem.from_uri(f"{folder}/ids")
        name = file = None
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, ids = batch.slice(start, 500), []
                for row in part.select(["file", "first", "n_ids"]).to_pylist():
                    if row["file"] != name:
                        name, width = row["file"], int(row["file"][-1])
                        file = store.open_input_file(f"{path}/{name}")
                    data = file.read_at(width * row["n_ids"], width * row["first"])
                    ids.append(np.frombuffer(data, f"<u{width}").astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())], [*part.schema.names, "ids"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in places.schema)
    return places.repartitionByRange(tasks, "file", "first").sortWithinPartitions("file", "first").mapInArrow(read, f"{kinds}, ids binary")
