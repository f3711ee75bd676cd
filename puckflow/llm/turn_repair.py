"""Repair of the turn structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn. Each turn may be kept, given another role or deleted, and empty
turns may be inserted. The ways to edit a conversation form a graph of (turn, last
role) without cycles. The weight of a path is one integer: its high digits are the
cost, its low digits spell the edits, the first edit in the highest place and zeros
after the last. The smaller integer is the cheaper way and, at equal cost, the one
whose edits come first in the alphabet.

Long conversations are worked off in chunks from their end. Only costs pass from
one chunk to the one before it, so the integers stay short. That is exact: from one
state, equal edits lead to equal states, so the edits within a chunk decide every tie.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 3, 4, 3, 3
CHUNK = 256
_BITS = 3
_EDITS = " DIKR"  # in alphabetical order; the first stands for no edit
_FORBIDDEN = 1 << 60

# The last role seen: none, system, user, assistant. What may come next, and what it leads to.
_NEXT_ROLE = ["user", "user", "assistant", "user"]
_AFTER = {"user": 2, "assistant": 3}
_KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}

_INK = re.compile(r"[^\x20\x09-\x0D]")
_LAST_INK = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")


def _path(codes: str, start: int, edits: str) -> int:
    """The state that edits lead to over the turns of a chunk."""
    turn = 0
    for edit in edits:
        if edit == "K":
            start = _KEPT[start, codes[turn].lower()]
        elif edit != "D":
            start = _AFTER[_NEXT_ROLE[start]]
        turn += edit != "I"
    return start


@lru_cache(maxsize=100_000)
def cheapest_edits(codes: str, chunk: int = CHUNK) -> tuple[int, str]:
    """The least cost of repairing a conversation, and the first letters of the edits.

    `codes` has a character for each turn: the first letter of its role (in capitals
    if its text is cut short), or "-" if it must be deleted.
    """
    width = _BITS * (2 * chunk + 2)
    low = (1 << width) - 1

    def edge(weight: int, cost: int, edit: str) -> int:
        letter = _EDITS.index(edit) << width - _BITS
        return (weight >> width) + cost << width | letter | (weight & low) >> _BITS

    one = edge(0, INSERT, "I")
    ends, solved = [0, edge(one, INSERT, "I"), one, 0], []
    for first in range((max(len(codes), 1) - 1) // chunk * chunk, -1, -chunk):
        part, weights = codes[first : first + chunk], ends
        for code in reversed(part):
            own = []
            for state in range(4):
                ways = [edge(weights[state], DELETE, "D")]
                if code != "-":
                    extra = CUT_SHORT * code.isupper()
                    ways.append(edge(weights[_AFTER[_NEXT_ROLE[state]]], REROLE + extra, "R"))
                    if (state, code.lower()) in _KEPT:
                        ways.append(edge(weights[_KEPT[state, code.lower()]], KEEP + extra, "K"))
                own.append(min(ways))
            # Two turns inserted in a row lead back to where they started.
            weights = [min(own[i], edge(own[_AFTER[_NEXT_ROLE[i]]], INSERT, "I")) for i in range(4)]
        solved.append((part, weights))
        ends = [weight >> width << width for weight in weights]
    state, edits = 0, []
    for part, weights in reversed(solved):
        digits = weights[state] & low
        places = range(width - _BITS, -1, -_BITS)
        own = "".join(_EDITS[digits >> place & 7] for place in places).rstrip()
        state = _path(part, state, own)
        edits.append(own)
    return solved[-1][1][0] >> width, "".join(edits)


def repaired_turns(roles: list[str], texts: list[str], edits: str) -> Iterator[tuple[str, str]]:
    """The turns that are left after the edits."""
    turn, state = 0, 0
    for edit in edits:
        if edit == "K":
            yield roles[turn], texts[turn]
            state = _KEPT[state, roles[turn][0]]
        elif edit != "D":
            role = _NEXT_ROLE[state]
            yield role, "" if edit == "I" else texts[turn]
            state = _AFTER[role]
        turn += edit != "I"


def repair(turns: list[int | None], roles: list[str], texts: list[str]) -> dict:
    """Faults, cheapest edits and repaired text of one conversation in order."""
    known = {turn for turn in turns if turn is not None}
    found = {"gaps": max(known) - min(known) + 1 - len(known) if known else 0, "blank": 0, "duplicate": 0, "truncated": 0}
    seen, codes = set(), []
    for role, text in zip(roles, texts):
        code = role[:1] if role[:1] in ("s", "u", "a") else "?"
        last = _LAST_INK.search(text) if _INK.search(text) else None
        if last is None:
            found["blank"] += 1
            code = "-"
        elif (role, text) in seen:
            found["duplicate"] += 1
            code = "-"
        elif last[1] not in ".!?":
            found["truncated"] += 1
            code = code.upper() if code != "?" else "X"
        seen.add((role, text))
        codes.append(code)
    first = [role[:1] for role in roles]
    found["illegal"] = sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:]))
    found["cost"], found["audit"] = cheapest_edits("".join(codes))
    found["repaired"] = "\n".join(f"{role}:{text}" for role, text in repaired_turns(roles, texts, found["audit"]))
    return found


def repair_conversations(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Repair every conversation; `rows` has one row per turn.

    Returns per conversation `id_col`, the numbers of missing turn numbers (`gaps`),
    `blank`, `duplicate` (role and text seen before) and `truncated` turns (the first
    of these faults counts) and of `illegal` neighbours, the least `cost`, the `audit`
    of edits (K keep, R change role, D delete, I insert) and the `repaired` text, with
    `role:text` on a line per turn. Blank and duplicate turns are always deleted.

    Turns are taken by number, those without one first, then by role and text. A null
    role or text is one space; rows with a null id are one conversation. A repeated row is a
    duplicate turn. Without rows there is no conversation. Other columns are ignored.
    A conversation is repaired in one task, as its repaired text is one value.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]
    kinds = [pa.int64()] * 6 + [pa.string()] * 2

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def write(ids: list, found: list[dict]) -> pa.RecordBatch:
        columns = [pa.array([x[name] for x in found], kind) for name, kind in zip(names, kinds)]
        return pa.record_batch([pa.array(ids, pa.int64()), *columns], names=[id_col, *names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, size = [], [], 0
        for key, group in groupby(read(batches), lambda row: row[0]):
            _, turns, roles, texts = map(list, zip(*group))
            ids.append(key)
            found.append(repair(turns, roles, texts))
            size += len(found[-1]["repaired"])
            if size > 1 << 20 or len(ids) >= 10_000:
                yield write(ids, found)
                ids, found, size = [], [], 0
        if ids:
            yield write(ids, found)

    turns = rows.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(turn_col).cast("bigint").alias("turn"),
        F.coalesce(F.col(role_col), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text_col), F.lit(" ")).alias("text"),
    )
    ordered = turns.repartition("id").sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text")
    return ordered.mapInArrow(run, f"{id_col} bigint, " + ", ".join(f"{x} bigint" for x in names[:6]) + ", audit string, repaired string")
