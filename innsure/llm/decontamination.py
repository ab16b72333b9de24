"""Finds benchmark passages inside documents."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from innsure.llm.worker_memory import held
from innsure.workspace import new_run_dir

#: Runs of letters and digits; every character beyond ASCII counts as a letter.
ORIGINAL_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Lower-cases A-Z and turns every other byte between words into a space.
TO_WORDS = bytes(b + 32 if 65 <= b < 91 else b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else 32 for b in range(256))
#: Characters of all windows in one automaton. Each takes about 50 bytes in every worker.
BLOCK_CHARS = 4_000_000

#: A stretch of hit words: numbers of its first word and of the one behind it, and character offsets.
STRETCHES = pa.list_(pa.struct([(name, pa.int64()) for name in ("first", "last", "start", "end")]))
SCHEMA = "n_words long, items array<string>, stretches array<struct<first: long, last: long, start: long, end: long>>"


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TO_WORDS).split()


def _spaced(words: list[bytes]) -> str:
    """Words between single spaces, one character per byte, so that offsets are bytes."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def window_blocks(items: Iterable[tuple[str, str]], size: int, most: int) -> Iterator[tuple[tuple[str, str], ...]]:
    """Cut items into blocks whose windows have up to `most` characters in all, or are one.

    An item that is cut goes on with the next window, so none is lost."""
    block: list[tuple[str, str]] = []
    held = 0
    for item, text in items:
        words, first = _words(text), 0
        for k in range(max(1, len(words) - size + 1) if words else 0):
            chars = sum(map(len, words[k : k + size])) + size + 1
            if held and held + chars > most:
                if k > first:
                    block.append((item, b" ".join(words[first : k + size - 1]).decode()))
                yield tuple(block)
                block, held, first = [], 0, k
            held += chars
        if words:
            block.append((item, b" ".join(words[first:]).decode()))
    if block:
        yield tuple(block)


class PassageFinder:
    """One automaton over all windows of `size` words of the given items."""

    def __init__(self, items: tuple[tuple[str, str], ...], size: int):
        windows: dict[str, set[str]] = defaultdict(set)
        lengths = {}
        for item, text in items:
            words = _words(text)
            for k in range(max(1, len(words) - size + 1) if words else 0):
                window = words[k : k + size]
                key = _spaced(window)
                windows[key].add(item)
                lengths[key] = len(window)
        self.automaton = ahocorasick.Automaton()
        for key, found in windows.items():
            self.automaton.add_word(key, (lengths[key], found))
        if windows:
            self.automaton.make_automaton()
        self.empty = not windows

    def find(self, text: str | None) -> tuple[int, list[str], list[dict]]:
        """Words, items with an occurring window, and the stretches of words inside one."""
        words = _words(text)
        if self.empty or not words:
            return len(words), [], []
        normal = _spaced(words)
        found = list(self.automaton.iter(normal))
        if not found:
            return len(words), [], []
        spaces = np.flatnonzero(np.frombuffer(normal.encode("latin-1"), np.uint8) == 32)
        ends = np.searchsorted(spaces, [at for at, _ in found])
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, ends - [n for _, (n, _) in found], 1)
        np.add.at(change, ends, -1)
        hit = np.cumsum(change)[:-1] > 0
        edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False]))))
        at = [m.span() for m in ORIGINAL_WORD.finditer(text)]
        stretches = [{"first": a, "last": b, "start": at[a][0], "end": at[b - 1][1]} for a, b in edges.reshape(-1, 2).tolist()]
        return len(words), sorted(set().union(*(i for _, (_, i) in found))), stretches


def _search(docs: DataFrame, block: tuple[tuple[str, str], ...], size: int) -> DataFrame:
    """Search all texts for one block. `docs` has a key and a text."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = held(PassageFinder, block, size)
        for batch in batches:
            n_words, found, stretches = zip(*(finder.find(t.as_py()) for t in batch.column(1)), strict=True) if batch.num_rows else ((),) * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(found, pa.list_(pa.string())), pa.array(stretches, STRETCHES)],
                [key, "n_words", "items", "stretches"],
            )

    key = docs.columns[0]
    kind = docs.schema[key].dataType.simpleString()
    return docs.mapInArrow(search, f"`{key}` {kind}, {SCHEMA}")


def united(stretches: list[dict]) -> list[dict]:
    """Stretches that overlap or touch become one."""
    out: list[dict] = []
    for s in sorted(stretches, key=lambda s: s["first"]):
        if out and s["first"] <= out[-1]["last"]:
            out[-1] |= {name: max(out[-1][name], s[name]) for name in ("last", "end")}
        else:
            out.append(dict(s))
    return out


def _search_blocks(docs: DataFrame, blocks: Iterable[tuple[tuple[str, str], ...]], size: int) -> DataFrame:
    """Search all texts once for each block, and unite what is found in a row."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "benchmark-passages")
    key, text = docs.columns
    # Stored, since numbers given while reading may differ from one reading to the next.
    docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text")).write.parquet(f"{folder}/documents")
    rows, parts = spark.read.parquet(f"{folder}/documents"), []
    for block in blocks:
        found = _search(rows.select("row", "text"), block, size)
        # The first search gives the words of every text; of the others, only hits matter.
        (found.where(F.size("stretches") > 0) if parts else found).write.parquet(f"{folder}/{len(parts)}")
        parts.append(f"{folder}/{len(parts)}")

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stretches = pa.array([united(s) for s in batch.column(3).to_pylist()], STRETCHES)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], stretches], batch.schema.names)

    lists = {c: F.flatten(F.collect_list(c)) for c in ("items", "stretches")}
    found = spark.read.parquet(*parts).groupBy("row").agg(F.max("n_words").alias("n_words"), F.array_sort(F.array_distinct(lists["items"])).alias("items"), lists["stretches"].alias("stretches"))
    found = found.mapInArrow(unite, f"row long, {SCHEMA}")
    return rows.select("row", F.col("key").alias(key)).join(found, "row").drop("row")


def find_benchmark_passages(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text", size: int = 10, block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Search whole documents for every window of `size` consecutive words of the items.

    An item of fewer words is one window; one without words, or with a NULL text or id, has
    none. One row per document: the key, `n_words`, `n_hit` (words inside an occurring
    window), `items` (ids with an occurring window, as sorted text) and `spans` (hit stretches
    as character offsets of the original text). A NULL text has no words.

    A worker holds windows of up to `block_chars` characters at a time. Documents are searched
    once for each such block of the benchmark; with more than one, they are stored first.
    """
    items = items.select(F.col(item_key).cast("string").alias("item"), F.col(item_text).alias("words")).dropna()
    blocks = window_blocks(((r.item, r.words) for r in items.distinct().toLocalIterator()), size, block_chars)
    first, second = next(blocks, ()), next(blocks, None)
    docs = docs.select(key, text)
    found = _search(docs, first, size) if second is None else _search_blocks(docs, chain((first, second), blocks), size)
    return found.select(
        key, "n_words", F.aggregate("stretches", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"]).alias("n_hit"), "items",
        F.transform("stretches", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias("spans"),
    )
