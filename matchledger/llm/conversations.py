"""Repair of conversations whose turns are missing, doubled, empty, cut off or out of role.

A sound conversation is an optional system turn and then pairs of a user's and an assistant's
turn. An edit script turns any conversation into a sound one: keep a turn (K), give it the other
role (R), delete it (D) or insert an empty one (I). Four states tell what may come next, so the
cheapest scripts are found by vectors of four costs.

Hirschberg's method finds the script itself in linear space: costs run forward from the start
and backward from the end until they meet in the middle, the best crossing state splits the
conversation in two, and both halves are solved alike. Of equally cheap scripts the first in
ASCII order is taken. Forward vectors therefore also rank the scripts that lead to each state.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
START, SYSTEM, USER, ASSISTANT = range(4)
#: From each state, the state after a user's or assistant's turn: only one of the two may follow.
_NEXT = (USER, USER, ASSISTANT, USER)
_NEVER = 1 << 40
#: Cost of completing the conversation with inserted turns.
_TO_END = (0, 2 * INSERT, INSERT, 0)
_FILLED = regex.compile(r"[^\x20\x09-\x0D]")
_LAST = regex.compile(r"(?r)[^\x20\x09-\x0D]")
_ROLES = {USER: "user", ASSISTANT: "assistant"}

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_TURN = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])


def _moves(code: str, state: int) -> list[tuple[int, str, int]]:
    """(cost, edits, next state) for one turn from ``state``, turns inserted before it included.

    A turn's code is its role's initial, in upper case if its text is cut off, or '-' if it must go.
    """
    out, before = [], ""
    while True:
        spent = INSERT * len(before)
        out.append((spent + DELETE, before + "D", state))
        if code != "-":
            extra = TRUNCATED if code.isupper() else 0
            out.append((spent + extra + REROLE, before + "R", _NEXT[state]))
            role = code.lower()
            if role == "s" and state == START:
                out.append((spent + extra + KEEP, before + "K", SYSTEM))
            elif role == "ua"[_NEXT[state] - USER]:
                out.append((spent + extra + KEEP, before + "K", _NEXT[state]))
        if len(before) == 2:  # more inserted turns lead to no other state
            return out
        before, state = before + "I", _NEXT[state]


_MOVES = {(code, state): _moves(code, state) for code in "suaxSUAX-" for state in range(4)}


def forward(codes: str, state: int) -> list[tuple[int, int]]:
    """For each state after ``codes``: the least cost from ``state``, and its script's rank among the four.

    Every script ends with the edit of the last turn, so none is the beginning of another, and
    the rank of what came before decides wherever two scripts come from different states.
    """
    at = [(_NEVER, 0)] * 4
    at[state] = (0, 0)
    for code in codes:
        best: list[tuple[int, int, str]] = [(_NEVER, 0, "")] * 4
        for q, (cost, rank) in enumerate(at):
            if cost < _NEVER:
                for more, edits, to in _MOVES[code, q]:
                    best[to] = min(best[to], (cost + more, rank, edits))
        ranks = {script: i for i, script in enumerate(sorted(b[1:] for b in best))}
        at = [(b[0], ranks[b[1:]]) for b in best]
    return at


def backward(codes: str, end: tuple[int, ...]) -> tuple[int, ...]:
    """For each state before ``codes``: the least cost of going on to the end, whose costs are ``end``."""
    for code in reversed(codes):
        end = tuple(min(cost + end[to] for cost, _, to in _MOVES[code, q]) for q in range(4))
    return end


@lru_cache(1 << 16)
def script(codes: str, state: int = START, end: tuple[int, ...] = _TO_END) -> str:
    """The cheapest edits from ``state`` to the ``end``, the first in ASCII order among equals."""
    if len(codes) < 2:
        moves = _MOVES[codes, state] if codes else [(0, "", state)]
        return min((cost + end[to], edits + "I" * (end[to] // INSERT if end[to] < _NEVER else 0)) for cost, edits, to in moves)[1]
    half = len(codes) // 2
    there, back = forward(codes[:half], state), backward(codes[half:], end)
    _, _, cross = min((cost + back[q], rank, q) for q, (cost, rank) in enumerate(there))
    meet = tuple(0 if q == cross else _NEVER for q in range(4))
    return script(codes[:half], state, meet) + script(codes[half:], cross, end)


def repair(turns: list[tuple[int | None, str, str]]) -> tuple[dict[str, int], str, list[tuple[str, str]]]:
    """Counts of faults, the edit script and the sound turns of one conversation (turn, role, text)."""
    seen, codes, found = set(), [], dict.fromkeys(COUNTS, 0)
    for _, role, text in turns:
        if not _FILLED.search(text):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = None if _LAST.search(text)[0] in ".!?" else "truncated"
        seen.add((role, text))
        if fault:
            found[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        codes.append("-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    initials = [role[:1] for _, role, _ in turns]
    found["illegal"] = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    numbers = {n for n, _, _ in turns if n is not None}
    found["gaps"] = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0

    audit, at, state, out = script("".join(codes)), 0, START, []
    for edit in audit:
        if edit != "I":
            _, role, text = turns[at]
            truncated = codes[at].isupper()
            at += 1
        if edit == "D":
            found["cost"] += DELETE
            continue
        if edit == "K":
            state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
            out.append((role, text))
        else:
            state = _NEXT[state]
            out.append((_ROLES[state], text if edit == "R" else ""))
        found["cost"] += INSERT if edit == "I" else (REROLE if edit == "R" else KEEP) + TRUNCATED * truncated
    return found, audit, out


def repaired_conversations(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: counts of its faults, the cheapest edits and its sound turns.

    Columns: the id; ``gaps`` in the turn numbers; ``blank``, ``duplicate`` (an earlier turn has
    the same role and text) and ``truncated`` (no full stop, exclamation or question mark at the
    end) turns, each counted by its first fault; ``illegal`` neighbours; ``cost``; ``audit``, the
    edits in order; and ``repaired``, an array of (role, text).

    Turns are taken by number, those without one first, then by role and text. Null roles and
    texts count as empty. Rows without an id form one conversation. A task streams the turns of
    its conversations and holds one conversation at a time, as one row of the result does.
    """
    names = ["_id", "_turn", "_role", "_text"]
    rows = turns.select(F.col(f"`{id}`").alias("_id"), F.col(f"`{turn}`").cast("long").alias("_turn"),
                        *[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(n) for c, n in ((role, "_role"), (text, "_text"))])
    schema = T.StructType([rows.schema["_id"], *[T.StructField(c, T.LongType()) for c in COUNTS],
                           T.StructField("audit", T.StringType()), T.StructField("repaired", T.ArrayType(_TURN))])

    def repaired(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, key = [], None

        def row() -> tuple:
            found, audit, out = repair(held)
            return (key, *found.values(), audit, [{"role": r, "text": t} for r, t in out])

        for frame in frames:
            done = []
            columns = [frame[n].astype(object).where(frame[n].notna(), None) for n in names]
            for k, n, r, t in zip(*columns):
                if held and k != key:
                    done.append(row())
                    held = []
                key = k
                held.append((None if n is None else int(n), r, t))
            yield pd.DataFrame(done, columns=schema.names)
        if held:
            yield pd.DataFrame([row()], columns=schema.names)

    return rows.repartition("_id").sortWithinPartitions(*names).mapInPandas(repaired, schema).withColumnRenamed("_id", id)
