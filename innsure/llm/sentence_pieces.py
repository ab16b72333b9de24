"""Encodes texts with SentencePiece models and tells which bytes of a text each id stands for.

A model rewrites a text before it cuts it into pieces: its compiled character map replaces the
longest sequence that it knows at each place, and spaces become a character of their own. Here
this is done step by step, so that every byte of the rewritten text keeps the place it came
from. Pieces cover the rewritten text without a gap; their ends lead back to the original.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from innsure.llm.worker_memory import held

SPACE = "▁"
#: Bytes of text, or of ids, whose results a worker holds before it hands them on.
HANDED_ON = 4_000_000
#: Fields read from a model file: its pieces and its normaliser. In a piece, its type, of which
#: one marks symbols defined by the model's user. In the normaliser, the compiled map, whether a
#: space is put in front, and whether surplus spaces go.
PIECES, NORMALIZER = 1, 3
PIECE_TYPE, USER_DEFINED = 3, 4
COMPILED, PREFIX, TRIM = 2, 3, 4
#: A normaliser that changes nothing: no map, no space in front, and no surplus ones taken out.
PLAIN = b"\x0a\x08identity\x18\x00\x20\x00"


def _number(data: bytes, at: int) -> tuple[int, int]:
    """A variable-length number and the place behind it."""
    value = shift = 0
    while True:
        byte = data[at]
        value |= (byte & 127) << shift
        at, shift = at + 1, shift + 7
        if byte < 128:
            return value, at


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes, bytes]]:
    """Number, value and whole encoding of each field of a protocol buffer message."""
    at = 0
    while at < len(data):
        start = at
        tag, at = _number(data, at)
        if tag & 7 == 0:
            value, at = _number(data, at)
        else:
            size, at = _number(data, at) if tag & 7 == 2 else ({1: 8, 5: 4}[tag & 7], at)
            value, at = data[at : at + size], at + size
        yield tag >> 3, value, data[start:at]


class CharacterMap:
    """Replacements of byte sequences, read from the model's compiled map.

    The map is a double-array trie of 32-bit units, behind its size in bytes, and the
    replacements, each ended by a zero byte.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
        self.replacements = compiled[4 + size :]
        root = self._below(0)
        firsts = [b for b in range(1, 256) if (root ^ b) < len(self.units) and self.units[root ^ b] & 0x800000FF == b]
        self.starts = re.compile(b"[" + b"".join(re.escape(bytes([b])) for b in firsts) + b"]") if firsts else None

    def _below(self, node: int) -> int:
        """Where the children of a node begin."""
        unit = self.units[node]
        return node ^ ((unit >> 10) << ((unit >> 6) & 8))

    def longest(self, data: bytes, at: int) -> tuple[int, bytes]:
        """Length of the longest known sequence at a place, and what replaces it; 0 if none."""
        below, found = self._below(0), (0, b"")
        for end in range(at, len(data)):
            node = below ^ data[end]
            if node >= len(self.units) or self.units[node] & 0x800000FF != data[end]:
                break
            below = self._below(node)
            if self.units[node] >> 8 & 1:
                first = self.units[below] & 0x7FFFFFFF
                found = end + 1 - at, self.replacements[first : self.replacements.index(b"\0", first)]
        return found

    def apply(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """The rewritten bytes, and for each the place that it came from."""
        made = np.ones(len(data), np.int64)
        parts, done = [], 0
        for match in self.starts.finditer(data) if self.starts else ():
            at = match.start()
            size, new = self.longest(data, at) if at >= done else (0, b"")
            if size:
                parts += [data[done:at], new]
                made[at : at + size] = 0
                made[at], done = len(new), at + size
        return b"".join([*parts, data[done:]]), np.repeat(np.arange(len(data)), made)


class PieceEncoder:
    """Ids of whole texts as the library gives them, and the bytes that each stands for.

    Models with symbols defined by their user, which rules of their own cut out, are refused.
    """

    def __init__(self, path: str):
        with open(path, "rb") as f:
            parts = list(message_fields(f.read()))
        if any((PIECE_TYPE, USER_DEFINED) in [(n, v) for n, v, _ in message_fields(piece)] for number, piece, _ in parts if number == PIECES):
            raise ValueError(f"{path} has symbols defined by its user")
        rules = {n: v for n, v, _ in message_fields(b"".join(v for number, v, _ in parts if number == NORMALIZER))}
        self.map = CharacterMap(rules[COMPILED]) if rules.get(COMPILED) else None
        self.prefix, self.trim = rules.get(PREFIX, 1), rules.get(TRIM, 1)
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        # The same pieces for text that is rewritten already.
        plain = b"".join(raw for number, _, raw in parts if number != NORMALIZER) + bytes([NORMALIZER << 3 | 2, len(PLAIN)]) + PLAIN
        self.model = sentencepiece.SentencePieceProcessor(model_proto=plain)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.sizes = np.array([1 if self.model.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)], "<u4")
        self.unknown = self.model.unk_id()

    def rewritten(self, text: str) -> tuple[str, np.ndarray]:
        """The text that is cut into pieces. For each of its bytes, and for its end, the place
        in the original's UTF-8 bytes."""
        data = text.encode()
        new, places = self.map.apply(data) if self.map else (data, np.arange(len(data)))
        # A space that the text spells as the model does is a space, too.
        spelt = new.decode().replace(SPACE, " ") if SPACE.encode() in new else None
        if spelt is not None:
            row = np.frombuffer(new, np.uint8)
            first = np.flatnonzero((row[:-2] == 0xE2) & (row[1:-1] == 0x96) & (row[2:] == 0x81))
            places = np.delete(places, np.concatenate([first + 1, first + 2]))
            new = spelt.encode()
        space = np.frombuffer(new, np.uint8) == 32
        if self.trim and space.any():
            keep = ~space | np.append(False, ~space[:-1])
            if not (~space).any():
                keep[:] = False
            elif space[-1]:
                keep[np.flatnonzero(~space)[-1] + 1 :] = False
            new, places, space = np.frombuffer(new, np.uint8)[keep].tobytes(), places[keep], space[keep]
        if not new:
            return "", np.array([len(data)])
        places = np.repeat(places, np.where(space, len(SPACE.encode()), 1))
        front = SPACE if self.prefix else ""
        return front + new.decode().replace(" ", SPACE), np.concatenate([np.repeat(places[:1], len(front.encode())), places, [len(data)]])

    def encode(self, text: str | None) -> tuple[bytes, bytes, bytes]:
        """Ids, and where the bytes of each begin and end in the text's UTF-8 bytes."""
        new, places = self.rewritten(text or "")
        ids = np.array(self.model.encode(new), "<u4")
        sizes = self.sizes[ids]
        if self.unknown in ids:
            sizes = np.array([len(p.piece.encode()) for p in self.model.encode(new, out_type="immutable_proto").pieces])
        bounds = places[np.append(0, np.cumsum(sizes, dtype=np.int64))].astype("<u4")
        return ids.tobytes(), bounds[:-1].tobytes(), bounds[1:].tobytes()


def _library(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut so that the last column takes up to HANDED_ON bytes, or is one value."""
    for batch in batches:
        ends = np.cumsum([len(v.as_buffer() or b"") for v in batch.columns[-1]])
        first = 0
        while first < batch.num_rows:
            held_before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, held_before + HANDED_ON, "right")))
            yield batch.slice(first, last - first)
            first = last


def encode_pieces(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text", ends: bool = True) -> DataFrame:
    """Piece ids of every whole text and the original bytes behind them, one row per input row.

    `ids`, `starts` and `ends` hold little-endian unsigned 32-bit numbers: id k stands for the
    bytes from start k to end k of the text in UTF-8. Bytes that the model drops belong to the
    piece in front of them. With `ends`, the model's begin and end ids stand around each text
    and cover nothing. NULL counts as empty text. Repeated rows give repeated rows; other
    columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = held(PieceEncoder, model)
        begin, end = (np.array(i, "<u4").tobytes() if ends else b"" for i in (encoder.library.bos_id(), encoder.library.eos_id()))
        for part in _parts(batches):
            rows = []
            for value in part.column(1):
                source = value.as_py() or ""
                ids, starts, stops = encoder.encode(source)
                first, last = (np.array(i, "<u4").tobytes() if ends else b"" for i in (0, len(source.encode())))
                rows.append((begin + ids + end, first + starts + last, first + stops + last))
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, pa.binary()) for c in zip(*rows, strict=True))], [key, "ids", "starts", "ends"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(encode, f"`{key}` {kind}, ids binary, starts binary, ends binary")


def decode_pieces(encoded: DataFrame, model: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """`encoded` with the text that its ids stand for, in place of the ids. NULL gives NULL."""
    names = [c for c in encoded.columns if c not in (ids, text)]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = held(_library, model)
        for part in _parts(batches):
            texts = [library.decode(np.frombuffer(v.as_py(), "<u4").tolist()) if v.is_valid else None for v in part.columns[-1]]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*names, text])

    kept = encoded.select(*names, ids)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[:-1])
    return kept.mapInArrow(decode, f"{schema}, `{text}` string")
