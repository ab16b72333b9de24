"""Repairs the turns of conversations with the cheapest edits.

A sound conversation has an optional system turn and then a user turn and an assistant turn in
alternation, the last one an assistant's; it may also be empty. Edits are letters: a turn is
kept (K), deleted (D) or given the role that is due (R), or a missing one is inserted (I).

What may follow a turn depends only on the last role and on how many turns are used up. Each
such state is a place in a graph, and edits are arcs. Costs to the end are found backwards. The
arcs on cheapest ways are then ranked by their next 1, 2, 4, ... letters: a rank for twice the
length is the pair of an arc's rank and that of the arc so many letters on. The least way starts
with the arc of the lowest rank, and the pointers that were doubled with the ranks lead to all
of its letters at once. Thousands of conversations are worked on together, as whole arrays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: States: at the start, behind a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that is due in each state, as the state behind it, and its name.
DUE = np.array([USER, USER, ASSISTANT, USER])
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Letters of the edits in the order of their codes, and what each costs.
DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
#: Added to a turn that stays although its text breaks off.
TRUNCATED = 5
NEVER = 1 << 40

SOUND, BLANK, DUPLICATE, BROKEN = range(4)
#: Anything but ASCII white space.
INK = re.compile(r"[^\x20\x09-\x0D]")
LAST_INK = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")
FOLLOWING = {"su", "ua", "au"}
#: Characters worked on together, each turn counting as a few hundred more.
BATCH_SIZE, TURN_SIZE = 8_000_000, 400

COLUMNS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role: string, text: string>>"


def faults(turns: list[tuple[str, str]]) -> list[int]:
    """The first fault of each turn: no visible text, the same as an earlier turn, or an end
    other than a full stop, an exclamation or a question mark."""
    seen: set[tuple[str, str]] = set()
    out = []
    for role, text in turns:
        last = LAST_INK.search(text) if INK.search(text) else None
        out.append(BLANK if last is None else DUPLICATE if (role, text) in seen else SOUND if last[0] in ".!?" else BROKEN)
        seen.add((role, text))
    return out


def cheapest_edits(roles: np.ndarray, found: np.ndarray, starts: np.ndarray) -> tuple[list[int], list[list[int]]]:
    """Cost and edits of each conversation: of several cheapest ways, the one whose letters
    come first in the alphabet.

    `roles` holds the state that each turn leads to if kept (-1 if never), `found` its fault;
    conversation c has the turns from `starts[c]` to `starts[c + 1]`.
    """
    sizes = np.diff(starts)
    n, longest = len(sizes), int(sizes.max(initial=0))
    # Places: state by state for each number of used turns; each conversation has one more than turns.
    first = starts[:-1] + np.arange(n)
    total = int(starts[-1]) + n
    cost = np.full((total, 4), NEVER)
    arcs = np.full((total, 4, 4), -1)  # by letter: the place that an arc on a cheapest way leads to
    states = np.arange(4)
    for at in range(longest, -1, -1):
        # Conversations that end here, and those that have a turn here.
        last, has = np.flatnonzero(sizes == at), np.flatnonzero(sizes > at)
        cost[first[last] + at] = [0, NEVER, NEVER, 0]
        own, turn = first[has] + at, starts[has] + at
        following, fault, role = cost[own + 1], found[turn][:, None], roles[turn][:, None]
        stays = np.where(fault == BROKEN, TRUNCATED, 0) + np.where((fault == BLANK) | (fault == DUPLICATE), NEVER, 0)
        fits = (role == DUE) | ((role == SYSTEM) & (states == START))
        kept = np.where(fits, np.take_along_axis(following, np.maximum(role, 0).repeat(4, 1), 1), NEVER)
        ways = {DELETE: COSTS[DELETE] + following, KEEP: COSTS[KEEP] + stays + kept, REROLE: COSTS[REROLE] + stays + following[:, DUE]}
        least = np.minimum.reduce(list(ways.values()))
        if len(own):
            cost[own] = least
        here = np.concatenate([own, first[last] + at])
        # A missing turn may call for another one; more than two never pay.
        for _ in range(2):
            cost[here] = np.minimum(cost[here], COSTS[INSERT] + cost[here][:, DUE])
        targets = {DELETE: np.broadcast_to(states, fits.shape), KEEP: np.broadcast_to(role, fits.shape), REROLE: np.broadcast_to(DUE, fits.shape)}
        for letter, way in ways.items():
            arcs[own, :, letter] = np.where((way == cost[own]) & (way < NEVER), 4 * (own + 1)[:, None] + targets[letter], -1)
        arcs[here, :, INSERT] = np.where((COSTS[INSERT] + cost[here][:, DUE] == cost[here]) & (cost[here] < NEVER), 4 * here[:, None] + DUE, -1)

    # Arcs become nodes, numbered from 1; 0 is the end of all ways. No two arcs of a place share
    # a letter, so the first letter tells which of them goes on.
    arcs = arcs.reshape(-1, 4)
    place, letter = np.nonzero(arcs >= 0)
    leaving = np.zeros(len(arcs), np.int64)
    places, at = np.unique(place, return_index=True)
    leaving[places] = at + 1
    rank, pointers = np.append(0, letter + 1), [np.append(0, leaving[arcs[place, letter]])]
    while pointers[-1].any():
        rank = np.unique(rank * (rank.max() + 1) + rank[pointers[-1]], return_inverse=True)[1]
        pointers.append(pointers[-1][pointers[-1]])

    edits = []
    begin = 4 * first + START
    for low, high in zip(np.searchsorted(place, begin).tolist(), np.searchsorted(place, begin, "right").tolist(), strict=True):
        # Nodes of the way that lie ever closer to each other; the end is left out.
        way = np.array([low + 1 + int(rank[low + 1 : high + 1].argmin())] if high > low else [], np.int64)
        for pointer in reversed(pointers):
            way = np.stack([way, pointer[way]], 1).ravel()
            way = way[way > 0]
        edits.append(letter[way - 1].tolist())
    return cost[first, START].tolist(), edits


def _applied(turns: list[tuple[str, str]], roles: list[int], edits: list[int]) -> list[dict[str, str]]:
    out, state, at = [], START, 0
    for edit in edits:
        if edit == KEEP:
            state = roles[at]
            out.append({"role": turns[at][0], "text": turns[at][1]})
        elif edit != DELETE:
            state = int(DUE[state])
            out.append({"role": NAMES[state], "text": turns[at][1] if edit == REROLE else ""})
        at += edit != INSERT
    return out


def repaired(conversations: list[tuple[list[int | None], list[tuple[str, str]]]]) -> list[tuple]:
    """The columns of COLUMNS for conversations, each given as its turn numbers and its turns."""
    initials = [[role[:1] for role, _ in turns] for _, turns in conversations]
    roles = [[{"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(i, -1) for i in own] for own in initials]
    found = [faults(turns) for _, turns in conversations]
    starts = np.cumsum([0, *map(len, roles)])
    costs, edits = cheapest_edits(*(np.fromiter(chain.from_iterable(x), np.int64) for x in (roles, found)), starts)
    out = []
    for (numbers, turns), own, roles_, found_, cost, way in zip(conversations, initials, roles, found, costs, edits, strict=True):
        known = [n for n in numbers if n is not None]
        gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
        illegal = sum(a + b not in FOLLOWING for a, b in zip(own, own[1:], strict=False))
        kinds = [found_.count(k) for k in (BLANK, DUPLICATE, BROKEN)]
        out.append((gaps, *kinds, illegal, cost, "".join(LETTERS[e] for e in way), _applied(turns, roles_, way)))
    return out


def repair_conversations(
    turns: DataFrame, conversations: DataFrame | None = None,
    key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """Find the faults of conversations and repair them with the cheapest edits.

    Turns are taken by number, NULL first, then by role and text. A NULL role or text counts as
    one space. Only the first letter of a role matters, and a turn whose role begins with none
    of s, u and a can't stay as it is. Turns without visible text, and copies of earlier ones,
    are always deleted.

    One row per conversation: the key, `gaps` (turn numbers that are missing between the first
    and the last), `blank`, `duplicate` and `truncated` turns, each turn by its first fault,
    `illegal` (roles that may not follow each other), `cost`, `audit` (the edits' letters) and
    `repaired`. With `conversations`, each of its keys gets a row, also without turns. All turns
    of one conversation meet in one task, which holds them at once.
    """
    rows = turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), *(F.coalesce(F.col(c), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    if conversations is not None:
        none = F.lit(None).cast("string")
        rows = rows.union(conversations.select(F.col(key), F.lit(None).cast("long"), none, none).distinct())

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            columns = zip(*repaired(held), strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([keys, *columns], types, strict=True)], names)

        keys, held, size = [], [], 0
        for batch in batches:
            types[0] = batch.schema.field(0).type
            for own, number, role_, text_ in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not keys or keys[-1] != own:
                    if size >= BATCH_SIZE:
                        yield done()
                        keys, held, size = [], [], 0
                    keys.append(own)
                    held.append(([], []))
                if text_ is not None:
                    held[-1][0].append(number)
                    held[-1][1].append((role_, text_))
                    size += TURN_SIZE + len(text_)
        if keys:
            yield done()

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    names = [key, *counts, "audit", "repaired"]
    types = [None, *[pa.int64()] * len(counts), pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
    ordered = rows.repartition("key").sortWithinPartitions("key", "turn", "role", "text")
    return ordered.mapInArrow(repair, f"`{key}` {turns.schema[key].dataType.simpleString()}, {COLUMNS}")


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """`repair_conversations` with `repaired_sha256` in place of the turns: a digest of one
    `role:text` per turn, with a line break between them."""
    found = repair_conversations(turns, conversations)
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return found.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
