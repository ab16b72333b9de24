"""Token ids of whole texts, exactly as the `tokenizers` library gives them.

White space ends every token of the vocabularies used here, so a text's ids are those of its
space-separated chunks in a row. Each worker remembers the ids of the chunks it has met and
asks the library only about new ones, many at a time.
"""

from __future__ import annotations

import json
import re
from codecs import charmap_decode
from struct import pack

import numpy as np
from tokenizers import Tokenizer

from innsure.llm.worker_memory import Remembered, held

#: Stands between chunks when many are encoded at once; encodes as one id of its own.
MARK = "\x01"
#: How the vocabularies read by chunks prepare and split text.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: A word of Latin letters with any punctuation behind it: two tokens to merge, each alone.
LATIN = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+)([!-/:-@[-`{-~]*)")
#: The characters that stand for bytes: printable Latin-1 ones for themselves, the others for
#: the code points from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: 256 + k for k, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}
SPELLING = "".join(chr(BYTE_CHARS.get(b, b)) for b in range(256))


class TextEncoder:
    """Encodes texts without special tokens around them.

    `ids(text)` gives little-endian unsigned 32-bit ids as bytes; NULL counts as empty text.
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.memory = Remembered({"": b""})
        with open(path, encoding="utf-8") as f:
            self.by_chunk = _splits_at_spaces(json.load(f))
        mark = self.library.encode(MARK, add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else None

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")

    def _word(self, word: str) -> bytes:
        """Ids of one lower-case word of letters, straight from the library's merge model."""
        known = self.memory.results
        if word not in known:
            # ASCII letters stand for themselves.
            spelled = word if word.isascii() else charmap_decode(word.encode(), "strict", SPELLING)[0]
            ids = [t.id for t in self.library.model.tokenize(spelled)]
            known[word] = pack(f"<{len(ids)}I", *ids)
        return known[word]

    def _learn(self, chunks: set[str]) -> None:
        known, others = self.memory.results, []
        for chunk in chunks:
            if chunk.isascii() and chunk.isalpha():
                known[chunk] = self._word(chunk.lower())
                continue
            latin = LATIN.fullmatch(chunk)
            if latin and (not latin[2] or latin[2] in known):
                known[chunk] = self._word(latin[1].lower()) + known.get(latin[2], b"")
            elif latin:
                known[latin[2]] = self._encode(latin[2]).tobytes()
                known[chunk] = self._word(latin[1].lower()) + known[latin[2]]
            elif MARK in chunk or self.mark is None:
                known[chunk] = self._encode(chunk).tobytes()
            else:
                others.append(chunk)
        if others:
            ids = self._encode(f" {MARK} ".join(others))
            ends = np.append(np.flatnonzero(ids == self.mark), len(ids))
            data, start = ids.tobytes(), 0
            for chunk, end in zip(others, ends.tolist(), strict=True):
                known[chunk] = data[4 * start : 4 * end]
                start = end + 1

    def ids(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_chunk:
            return self._encode(text).tobytes()
        chunks = text.replace("\n", " ").split(" ")
        known = self.memory.results
        new = set(chunks).difference(known)
        if new:
            self._learn(new)
        ids = b"".join(map(known.__getitem__, chunks))
        self.memory.settle(new)
        return ids


def _splits_at_spaces(config: dict) -> bool:
    """Whether white space gets no ids and always ends a token."""
    normalizers = (config.get("normalizer") or {}).get("normalizers") or []
    steps = (config.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    return (
        [n["type"] for n in normalizers] == NORMALIZERS
        and (steps[0].get("pattern") or {}).get("Regex") == SPLIT
        and not any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in config["added_tokens"])
    )


def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file."""
    return held(TextEncoder, path)
