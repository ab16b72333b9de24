"""Packs documents into training sequences of several context sizes."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from innsure.llm.token_ids import text_encoder

#: Ids and documents packed together; bounds a task's memory.
BLOCK_IDS, BLOCK_DOCS = 1 << 21, 20_000
#: (length, document, first id)
Piece = tuple[int, int, int]


def pack_lengths(rest: list[Piece], windows: Sequence[int]) -> Iterator[tuple[int, list[Piece]]]:
    """Fill windows with pieces, longest first, and yield (window size, pieces).

    The longest piece left picks the smallest window that holds it, so each size is packed
    before the next shorter one. What it leaves free goes to the longest shorter pieces that
    fit whole; when none fits, the shortest piece is cut. So only the last window can have
    room left. `rest` must be sorted; no piece may be longer than the largest window.
    """
    while rest:
        first = rest.pop()
        window = next(w for w in windows if w >= first[0])
        pieces, free = [first], window - first[0]
        while free and rest:
            fits = bisect_right(rest, (free, float("inf"), 0))
            if fits:
                piece = rest.pop(fits - 1)
            else:
                length, doc, start = rest.pop(0)
                piece = (free, doc, start)
                insort(rest, (length - free, doc, start + free))
            pieces.append(piece)
            free -= piece[0]
        yield window, pieces


def balanced_steps(sequences: list[list[Piece]], per_step: int) -> list[list[list[Piece]]]:
    """Deal sequences of one size to steps of nearly equal attention cost: costliest first,
    back and forth over the steps."""
    n = -(-len(sequences) // per_step)
    steps: list[list[list[Piece]]] = [[] for _ in range(n)]
    for k, s in enumerate(sorted(sequences, key=lambda s: -sum(p[0] ** 2 for p in s))):
        steps[k % n if k // n % 2 == 0 else n - 1 - k % n].append(s)
    return steps


def pack_documents(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
    windows: Sequence[int] = (256, 512, 1024, 2048), end_id: int = 1, per_step: int = 16,
) -> DataFrame:
    """Pack every document into sequences of the given context sizes.

    A document is its text's ids and `end_id`; NULL and empty texts are `end_id` alone.
    Documents longer than the largest window first give whole windows of their own. One row
    per piece: the key, `start` and `length` within the document, `doc_tokens`, `ids`
    (little-endian unsigned 32-bit), `sequence_id`, `offset` within the sequence, `window`
    (its context size) and `step_id` (sequences of one size to train on together).

    Each task packs the rows it reads, so nothing is shuffled, and all but its last sequence
    are full. Rows that share a key are packed one by one; other columns are ignored.
    """
    windows = sorted(windows)
    top = windows[-1]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer).ids
        end = end_id.to_bytes(4, "little")
        number = TaskContext.get().partitionId() << 33
        sequence = step = 0
        held: dict[int, tuple[object, bytes]] = {}
        pieces: list[Piece] = []
        n_ids = doc = 0

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, step, pieces, held, n_ids
            by_size: dict[int, list[list[Piece]]] = defaultdict(list)
            left: list[Piece] = []
            pieces.sort()
            for window, found in pack_lengths(pieces, windows):
                if last or sum(p[0] for p in found) == window:
                    by_size[window].append(found)
                else:
                    left = found
            out = defaultdict(list)
            for window, sequences in sorted(by_size.items()):
                for group in balanced_steps(sequences, per_step):
                    for found in group:
                        offset = 0
                        for length, d, start in found:
                            name, ids = held[d]
                            row = (name, start, length, len(ids) // 4, ids[4 * start : 4 * (start + length)], number + sequence, offset, window, number + step)
                            for k, v in enumerate(row):
                                out[k].append(v)
                            offset += length
                        sequence += 1
                    step += 1
            pieces, n_ids = left, 0
            held = {d: held[d] for _, d, _ in left}
            if out:
                kinds = [key_type, *[pa.int64()] * 3, pa.binary(), *[pa.int64()] * 4]
                yield pa.RecordBatch.from_arrays([pa.array(out[k], t) for k, t in enumerate(kinds)], names)

        for batch in batches:
            key_type = batch.schema.field(0).type
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(body.as_py()) + end
                held[doc], n = (name, ids), len(ids) // 4
                pieces += [(top, doc, s) for s in range(0, n - top + 1, top)]
                if n % top:
                    pieces.append((n % top, doc, n - n % top))
                doc, n_ids = doc + 1, n_ids + n
                if n_ids >= BLOCK_IDS or len(held) >= BLOCK_DOCS:
                    yield from packed(False)
        if pieces:
            yield from packed(True)

    names = [key, "start", "length", "doc_tokens", "ids", "sequence_id", "offset", "window", "step_id"]
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, window long, step_id long"
    return docs.select(key, text).mapInArrow(pack, schema)
