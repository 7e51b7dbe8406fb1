"""Repairing the order of roles in conversations, by generalised LR parsing with paid edits.

A well-formed conversation is empty or has an optional system turn, then pairs
of a user and an assistant turn:

    chat  -> (nothing) | pairs | system pairs
    pairs -> user assistant | pairs user assistant

Damaged logs break this, and there are many ways to mend them.  The parser
follows all of them at once: its stacks share what they have in common, and
after each turn, stacks with the same top are merged into the one with the
least (cost, edits), since what can follow depends on the top alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
ROLES = {"u": "user", "a": "assistant"}

# Tops of the stack: nothing yet, a system turn, an unanswered user turn, complete pairs.
START, SYSTEM, ASKED, ANSWERED = range(4)
# SHIFT[top][initial of the next role] is the top after that turn, pairs being reduced at once.
SHIFT = {
    START: {"s": SYSTEM, "u": ASKED},
    SYSTEM: {"u": ASKED},
    ASKED: {"a": ANSWERED},
    ANSWERED: {"u": ASKED},
}
COMPLETE = (START, ANSWERED)

# Edits are written as initials: Keep costs nothing, Rerole makes the turn the user's or assistant's, Delete, Insert an empty turn.
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
# Any top can be turned into any other by two inserts and a deleted system turn, so a costlier stack can't win any more.
MOST_BEHIND = 2 * INSERT_COST + DELETE_COST

Tops = dict[int, tuple[int, str]]


def _merge(tops: Tops, top: int, cost: int, edits: str) -> bool:
    """Put a stack among ``tops`` if it beats the one with the same top."""
    better = top not in tops or (cost, edits) < tops[top]
    if better:
        tops[top] = cost, edits
    return better


def _with_inserts(tops: Tops) -> Tops:
    waiting = list(tops)
    while waiting:
        cost, edits = tops[top := waiting.pop()]
        waiting += [SHIFT[top][r] for r in ROLES if r in SHIFT[top] and _merge(tops, SHIFT[top][r], cost + INSERT_COST, edits + "I")]
    return tops


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits for (role initial, fault) turns, the ASCII-least of equally cheap ones.

    Blank and duplicate turns have to be deleted; a truncated one costs more unless it is.
    """
    tops: Tops = {START: (0, "")}
    settled = []
    for initial, fault in turns:
        after: Tops = {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for top, (cost, edits) in _with_inserts(tops).items():
            _merge(after, top, cost + DELETE_COST, edits + "D")
            if fault in ("blank", "duplicate"):
                continue
            for role, following in SHIFT[top].items():
                if role == initial:
                    _merge(after, following, cost + extra, edits + "K")
                elif role in ROLES:
                    _merge(after, following, cost + extra + REROLE_COST, edits + "R")
        least = min(cost for cost, _ in after.values())
        after = {top: stack for top, stack in after.items() if stack[0] <= least + MOST_BEHIND}
        shared = commonprefix([edits for _, edits in after.values()])  # what all stacks share is decided
        settled.append(shared)
        tops = {top: (cost, edits[len(shared):]) for top, (cost, edits) in after.items()}
    cost, edits = min(stack for top, stack in _with_inserts(tops).items() if top in COMPLETE)
    return cost, "".join(settled) + edits


def edited(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The (role, text) turns after ``edits``; the grammar tells the role that a new or changed one needs."""
    result, top, rest = [], START, iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if top == ASKED else "u"]
        top = SHIFT[top][role[0]]
        result.append((role, text))
    return result


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text) turn: blank, duplicate of an earlier one, truncated, or none."""
    found, seen = [], set()
    for turn in turns:
        text = turn[1].rstrip(BLANKS)
        found.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in SENTENCE_ENDS else "truncated")
        seen.add(turn)
    return found


def _report(rows: list[dict] | None) -> dict:
    turns = [(r["role"] or "", r["text"] or "") for r in rows or []]
    numbers = {r["turn"] for r in rows or []} - {None}
    found = faults(turns)
    initials = [role[:1] for role, _ in turns]
    cost, edits = cheapest_edits(list(zip(initials, found, strict=True)))
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": edits, "turns": [{"role": role, "text": text} for role, text in edited(turns, edits)]}


REPORT = pa.schema([*[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()),
                    ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def repaired(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: what is wrong with its turns, and the ``turns`` of the cheapest repair.

    ``turns`` has conv_id, turn, role and text.  Results: conv_id; ``gaps``,
    the turn numbers missing between the first and the last; the numbers of
    ``blank``, ``duplicate`` and ``truncated`` turns; ``illegal`` neighbouring
    roles; ``cost`` and ``audit`` of the repair, as in :func:`cheapest_edits`;
    ``turns``, an array of (role, text).

    Turns are taken in order of turn (null first), role and text.  A null role
    or text counts as empty, and rows with a null conv_id form a conversation
    of their own.  With ``conversations``, the result has a row for each of
    its conv_id values, also those without turns.  An empty table gives an
    empty result.  A conversation must fit into a row.  Other columns are
    ignored.
    """
    rows = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("rows"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").alias("id")).distinct()
        rows = ids.join(rows, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(F.col("id").alias("conv_id"), "rows")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100)
                reports = pa.RecordBatch.from_pylist([_report(r.as_py()) for r in part["rows"]], REPORT)
                yield pa.RecordBatch.from_arrays([part["conv_id"], *reports.columns], ["conv_id", *REPORT.names])

    return rows.select(F.col("conv_id").cast("bigint"), "rows").mapInArrow(
        run, "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
             "turns array<struct<role: string, text: string>>")
