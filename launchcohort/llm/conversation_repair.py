"""Mends the order of roles in conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then user and assistant turns by turns, the last
one an assistant's. Turns are kept, get another role, or are deleted, and empty ones are inserted. The cheapest edits
are found by depth-first branch and bound: a stack holds the open beginnings of edits, a lower bound for all turns
that are still to come rules out what can't beat the best edits found so far, and a table of the best beginning
for each turn and last role rules out worse ones. When the stack is empty, the best edits are proved to be the best.

A long conversation is searched in stretches: for each role that a stretch can follow and end with, the
cheapest edits are found, and the cheapest chain of them is the answer for the whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchcohort.llm.conversations import in_stretches, read_in_order

KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# Roles by their first letters: what may follow each, and the one that another turn can be turned into.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
WANTED = {"": "u", "s": "u", "u": "a", "a": "u"}
UNWANTED = ("blank", "duplicate")
ROLES = {"u": "user", "a": "assistant"}
BLANKS = " \t\n\v\f\r"

REPAIRED = (
    "conv_id bigint, stretch bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, turns array<struct<turn: bigint, role: string, text: string>>"
)


def _kept_where_possible(turns: list[tuple[str, str]], last: str, ends: str | tuple) -> tuple[int, str] | None:
    """Edits that keep every turn that may follow the one before and turn others into what is wanted, if that ends well."""
    cost, audit = 0, ""
    for letter, fault in turns:
        if fault in UNWANTED:
            cost, audit = cost + DELETE_COST, audit + DELETE
            continue
        fits = letter in FOLLOWS[last]
        cost += TRUNCATED_COST * (fault == "truncated") + (0 if fits else RENAME_COST)
        audit, last = audit + (KEEP if fits else RENAME), letter if fits else WANTED[last]
    for _ in FOLLOWS:
        if last in ends:
            return cost, audit
        cost, audit, last = cost + INSERT_COST, audit + INSERT, WANTED[last]


def cheapest_edits(turns: list[tuple[str, str]], start: str = "", ends: str | tuple = ("", "a")) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits, the first in alphabetical order of equally cheap ones.

    ``turns`` has each turn's first letter and fault. ``start`` is the letter before the first turn, and ``ends``
    are those that the last one may have. There are none if an end can't be reached.
    """
    least = [0]
    for letter, fault in reversed(turns):
        kept = (0 if letter in ("s", "u", "a") else RENAME_COST) + TRUNCATED_COST * (fault == "truncated")
        least.append(least[-1] + (DELETE_COST if fault in UNWANTED else min(kept, DELETE_COST)))
    least.reverse()
    best, met, stack = _kept_where_possible(turns, start, ends), {}, [(0, "", 0, start)]
    while stack:
        cost, audit, i, last = stack.pop()
        if best and (cost + least[i], audit) > (best[0], best[1][: len(audit)]):
            continue
        # Beginnings come in alphabetical order, so one that isn't cheaper than an earlier one is worse.
        if met.get((i, last), cost + 1) <= cost:
            continue
        met[i, last] = cost
        if i == len(turns) and last in ends:
            best = min(best or (cost, audit), (cost, audit))
            continue
        wanted = WANTED[last]
        if i == len(turns):
            stack.append((cost + INSERT_COST, audit + INSERT, i, wanted))
            continue
        letter, fault = turns[i]
        if fault not in UNWANTED:
            kept = cost + TRUNCATED_COST * (fault == "truncated")
            if letter != wanted:
                stack.append((kept + RENAME_COST, audit + RENAME, i + 1, wanted))
            if letter in FOLLOWS[last]:
                stack.append((kept, audit + KEEP, i + 1, letter))
        stack.append((cost + INSERT_COST, audit + INSERT, i, wanted))
        stack.append((cost + DELETE_COST, audit + DELETE, i + 1, last))
    return best


def _fault(role: str, text: str, seen: set) -> str:
    content = text.rstrip(BLANKS)
    again = (role, text) in seen
    seen.add((role, text))
    return "blank" if not content else "duplicate" if again else "" if content[-1] in ".!?" else "truncated"


def _read(rows: Iterable[tuple]) -> tuple[list, list, tuple | None]:
    """The turns of a stretch, each one's first letter and fault, and the turn before them."""
    turns, marks, before, seen = [], [], None, set()
    for _, _, _, context, turn, role, text, repeated, *_ in rows:
        role, text = role or " ", text or ""
        if context:
            before = turn, role, text
            continue
        fault = _fault(role, text, seen)
        turns.append((turn, role, text))
        marks.append((role[0], "duplicate" if repeated and fault != "blank" else fault))
    return turns, marks, before


def _crossings(conv_id: int, stretch: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The cheapest edits of a stretch for each role before it and each last one."""
    _, marks, _ = _read(rows)
    for start in FOLLOWS if stretch else ("",):
        for end in FOLLOWS:
            found = cheapest_edits(marks, start, (end,))
            if found:
                yield conv_id, stretch, start, end, *found


def _chain(conv_id: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The cheapest chain of a conversation's stretches: before and last role of each."""
    best, stretch, reached = {"": (0, "", None)}, 0, {}
    for _, at, start, end, cost, audit in rows:
        if at != stretch:
            best, stretch, reached = reached, at, {}
        if start in best:
            so_far = best[start]
            found = so_far[0] + cost, so_far[1] + audit, (so_far[2], start, end)
            if end not in reached or found[:2] < reached[end][:2]:
                reached[end] = found
    chain = min((reached[end] for end in ("", "a") if end in reached), key=lambda found: found[:2])[2]
    while chain:
        chain, start, end = chain
        yield conv_id, stretch, start, end
        stretch -= 1


def _mended(turns: list[tuple], audit: str, last: str) -> Iterator[dict]:
    left = iter(turns)
    for edit in audit:
        turn, role, text = (None, "", "") if edit == INSERT else next(left)
        if edit != DELETE:
            role = role if edit == KEEP else ROLES[WANTED[last]]
            last = role[0]
            yield {"turn": turn, "role": role, "text": text}


def _repair(conv_id: int, stretch: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    rows = list(rows)
    start, end = rows[0][-2:]
    turns, marks, before = _read(rows)
    cost, audit = cheapest_edits(marks, start, ("", "a") if end is None else (end,))
    faults = [fault for _, fault in marks]
    neighbours = list(pairwise(([before] if before else []) + turns))
    gaps = sum(max(0, b[0] - a[0] - 1) for a, b in neighbours if a[0] is not None)
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in neighbours)
    yield conv_id, stretch, gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, list(_mended(turns, audit, start))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation's faults, the cheapest edits and the mended ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A turn's first fault counts: ``blank``
    (no text but white space), ``duplicate`` (same role and text as an earlier turn) or ``truncated`` (doesn't end in one of
    ``.!?``). Blank and duplicate turns are deleted. ``gaps`` counts the missing numbers between turns, ``illegal`` the
    neighbours that no sound conversation has. ``audit`` has a letter for each edit: K keep, R another role, D delete,
    I insert. A null text is blank and a null role is none of the known ones. Rows without a ``conv_id`` are one conversation.

    A conversation of up to ``STRETCH_TURNS`` turns is one row. A longer one has a row for each stretch; their
    numbers add up, and their audits and turns follow each other.
    """
    rows = in_stretches(turns, 1)
    keys, order = ["conv_id", "stretch"], ["position", "turn", "role", "text"]
    text = lambda value: F.lit(value).cast("string")
    short = rows.filter("position is null").withColumns({"repeated": F.lit(False), "start": text(""), "end": text(None)})
    long = rows.filter("position is not null")
    if long.isEmpty():
        return read_in_order(short, keys, order, "text", _repair, REPAIRED)
    content = [F.coalesce("role", F.lit(" ")), F.sha2(F.coalesce("text", F.lit("")), 256)]
    firsts = long.filter("not context").groupBy(F.col("conv_id").alias("_id"), *content).agg(F.min("position").alias("_first")).select("_id", "_first")
    marked = long.join(firsts, F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("position") == F.col("_first")), "left")
    marked = marked.withColumn("repeated", F.col("_first").isNull()).drop("_id", "_first")
    crossings = read_in_order(marked, keys, order, "text", _crossings, "conv_id bigint, stretch bigint, start string, end string, cost bigint, audit string")
    chains = read_in_order(crossings, ["conv_id"], ["stretch"], "audit", _chain, "_id bigint, _stretch bigint, start string, end string")
    routed = marked.join(chains, F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("stretch") == F.col("_stretch"))).drop("_id", "_stretch")
    return read_in_order(short.unionByName(routed), keys, order, "text", _repair, REPAIRED)
