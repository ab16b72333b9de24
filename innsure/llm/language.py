"""Tells a text's language by how few phrases of a language's sample text spell it out."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from innsure.llm.worker_memory import held

UNKNOWN = "und"
#: Symbols parsed side by side as one lane; each lane starts a phrase of its own.
LANE = 512
#: Characters of text held at a time by a worker.
BATCH_CHARS = 4_000_000
#: Byte of everything between letters, and one that UTF-8 never has, for a lane's unused end.
GAP, FILL = 32, 255
#: Symbols of an automaton: bytes that its text lacks, and a lane's unused end. Others follow.
STRANGE, END = 0, 1


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point the small letter, or GAP if it is no letter."""
    table = np.full(0x110000, GAP, "<u4")
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            table[code] = ord(c.lower()) if len(c.lower()) == 1 else code
    return table


def letter_bytes(text: str) -> np.ndarray:
    """The text's letters in UTF-8, with one gap between words. Every letter of every script
    keeps a spelling of its own, in at most 256 symbols."""
    out = letters()[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
    gap = out == GAP
    out = out[~(gap & np.concatenate(([True], gap[:-1])))]
    return np.frombuffer(out.tobytes().decode("utf-32-le").encode(), np.uint8)


def suffix_automaton(text: np.ndarray, n_symbols: int) -> np.ndarray:
    """Next states, times two, of the automaton of all substrings of a text.

    State 0 is the start. Where a substring cannot go on, the entry is the state of a new
    phrase that begins with the symbol, plus one. In the last state every symbol begins a
    new phrase; texts start there and return to it behind symbols that the text lacks.
    """
    step: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for c in text.tolist():
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    between = len(step)
    table = np.empty((between + 1, n_symbols), np.int32)
    table[:] = [2 * step[0].get(c, between) + 1 for c in range(n_symbols)]
    table[:, END] = 2 * between
    for state, following in enumerate(step):
        for c, target in following.items():
            table[state, c] = 2 * target
    return table


class LanguageParser:
    """Cross-parses texts against one sample per language, many lanes at a time."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.names = [name for name, _ in samples]
        coded = [letter_bytes(text) for _, text in samples]
        # Each language numbers the bytes of its own sample, which keeps the automata narrow. They
        # are never copied, as they take most of a worker's memory.
        self.numbers, self.automata = [], []
        for text in coded:
            used = np.unique(text)
            own = np.full(256, STRANGE)
            own[used] = np.arange(len(used)) + END + 1
            own[FILL] = END
            self.numbers.append(own)
            self.automata.append(suffix_automaton(own[text], len(used) + END + 1))

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases needed for each text (rows) in each language (columns)."""
        lanes = [max(1, -(-len(t) // LANE)) for t in texts]
        first = np.cumsum([0, *lanes])
        cells = np.full((first[-1], LANE), FILL, np.uint8)
        flat = cells.ravel()
        for at, t in zip(first, texts, strict=False):
            flat[at * LANE : at * LANE + len(t)] = t
        columns = np.ascontiguousarray(cells.T)
        longest = LANE if max(map(len, texts), default=0) >= LANE else max(map(len, texts), default=0)
        counts = np.zeros((len(self.automata), first[-1]), np.int32)
        for own, numbers, automaton in zip(counts, self.numbers, self.automata, strict=True):
            states = np.full(first[-1], len(automaton) - 1)
            for column in columns[:longest]:
                found = automaton[states, numbers[column]]
                own += found & 1
                states = found >> 1
        return np.add.reduceat(counts, first[:-1], 1).T

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text. The score is the share of phrases saved against
        the runner-up, from 0 (a tie, won by the first name) to 1."""
        out: list[tuple[str, float]] = [(UNKNOWN, 0.0)] * len(texts)
        coded = [letter_bytes(t or "") for t in texts]
        lettered = [k for k, s in enumerate(coded) if (s != GAP).any()]
        if not self.names or not lettered:
            return out
        phrases = self.phrases([coded[k] for k in lettered])
        best = phrases.argmin(1)
        for k, b, row in zip(lettered, best.tolist(), np.sort(phrases, 1).tolist(), strict=True):
            out[k] = (self.names[b], 1 - row[0] / row[1] if len(row) > 1 else 1.0)
        return out


def language_samples(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
    documents: int = 64, chars: int = 60_000,
) -> tuple[tuple[str, str], ...]:
    """Sample text per language for `predict_language`.

    A bounded sample: of each language, up to `documents` rows in the order of their key's
    hash, up to `chars` characters in all; the text that goes beyond is cut. Rows without text
    or language are not used. The keys are chosen before any text is read. Rows that share a key
    are chosen together.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    chosen = (
        labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
        .select(F.col(key).alias("key"), F.col(lang).alias("lang"))
        .withColumn("at", F.row_number().over(order)).where(F.col("at") <= documents)
    )
    texts = labelled.select(F.col(key).alias("key"), F.substring(text, 1, chars).alias("words"))
    rows = texts.join(F.broadcast(chosen), "key").select("lang", "at", "words").collect()
    found: dict[str, str] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.at, r.words)):
        found[row.lang] = f"{found.get(row.lang, '')} {row.words}"[: chars + 1]
    return tuple(sorted(found.items()))


def predict_language(docs: DataFrame, samples: tuple[tuple[str, str], ...], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add nothing to `docs` but its key: one row per document with `lang_pred` and `score`.

    Whole texts are cut into the longest phrases that occur in a language's sample; the
    language needing fewest wins. Text that is NULL or has no letter gives `und` and 0, as
    does everything when there are no samples.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = held(LanguageParser, samples)
        for batch in batches:
            found: list[tuple[str, float]] = []
            texts: list[str | None] = []
            size = 0
            for value in batch.column(1):
                texts.append(value.as_py())
                size += len(texts[-1] or "")
                if size >= BATCH_CHARS:
                    found += parser.predict(texts)
                    texts, size = [], 0
            found += parser.predict(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [key, "lang_pred", "score"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(predict, f"`{key}` {kind}, lang_pred string, score double")
