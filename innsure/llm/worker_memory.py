"""What a Python worker keeps from one task to the next.

Spark reuses its Python workers, so whatever an operator leaves in a worker stays there while
other operators run. Only one large object is kept at a time, and remembered results are
bounded in bytes, so that a long job needs no more memory than its largest step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

_held: dict[str, Any] = {}

#: Bytes that a worker's remembered results may take, and characters of the longest text remembered.
REMEMBERED_BYTES, LONGEST = 40_000_000, 64


def held[T](build: Callable[..., T], *args: object) -> T:
    """`build(*args)`, built once and kept until another object is asked for."""
    if _held.get("made_by") != (build, args):
        _held.clear()
        _held["object"] = build(*args)
        _held["made_by"] = (build, args)
    return _held["object"]


class Remembered:
    """Results for short texts, such as the ids of a word, in the dictionary `results`.

    New results go in freely while a document is worked on. Call `settle` with their texts
    behind it: long ones are forgotten, and all of them once they take too many bytes.
    """

    def __init__(self, always: dict, most: int = REMEMBERED_BYTES):
        self.results, self.always, self.most, self.chars = dict(always), always, most, 0

    def settle(self, new: Iterable[str]) -> None:
        for text in new:
            if len(text) > LONGEST:
                self.results.pop(text, None)
            else:
                self.chars += len(text)
        # An entry takes about 200 bytes besides its text and ids.
        if 200 * len(self.results) + 6 * self.chars > self.most:
            self.results, self.chars = dict(self.always), 0
