"""Counts tokens of whole texts for SentencePiece models, most of them without encoding."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from innsure.llm.worker_memory import Remembered, held

SPACE = "▁"
#: A run of spaces and the word behind it, or the spaces that end a text.
CHUNK = re.compile(r" +[^ ]*|^[^ ]+")


class TokenCounter:
    """Counts ids as the library gives them, without begin or end ids.

    No piece of the vocabulary may go on over a space behind another character; then merges
    never cross from a word to the next, and a text's count is the sum of its words' counts.
    A model without that property is counted by encoding each text whole.
    """

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = self.model.get_piece_size()
        pieces = [self.model.id_to_piece(i) for i in range(n)]
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces) and len(self.model.encode("a ")) == 2
        self.whole = self._whole_words(pieces) if self.by_word else {}
        self.memory = Remembered(self.whole)

    def _whole_words(self, pieces: list[str]) -> dict[str, int]:
        """The vocabulary's words that are proven to encode alone as the one id of their piece."""
        words = [(p[1:], i) for i, p in enumerate(pieces) if p[:1] == SPACE and len(p) > 1 and SPACE not in p[1:]]
        found = self.model.encode([w for w, _ in words])
        return {w: 1 for (w, i), ids in zip(words, found, strict=True) if ids == [i]}

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.by_word:
            return len(self.model.encode(text))
        text = text.replace(SPACE, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            words = [c[1:] for c in CHUNK.findall(" " + text)]
        else:
            words = text.split(" ")
        known = self.memory.results
        new = set(words).difference(known)
        if new:
            merged = list(new)
            known.update(zip(merged, map(len, self.model.encode(merged, num_threads=1)), strict=True))
            if "" in new:
                known[""] = 1
        n_tokens = sum(map(known.__getitem__, words))
        self.memory.settle(new)
        return n_tokens


def count_tokens(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`n_bytes` (UTF-8) and `n_tokens` of every whole text, one row per input row.

    NULL and empty texts have 0 of both. Repeated rows give repeated rows; other columns are
    ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = held(TokenCounter, model)
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array([counter.count(t) for t in texts], pa.int64())],
                [key, "n_bytes", "n_tokens"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(count, f"`{key}` {kind}, n_bytes long, n_tokens long")
