"""Writes conversations as training text in windows of a token budget, with a mask of what to learn.

Running totals of the turns' tokens show how many whole turns fit into a window. Each window starts with the
conversation's system turn and repeats the last turns before it, as far as their own budget goes. Only the
assistant's texts are learned, and each of them once: repeated ones are masked.

A turn is written between marks that name its role. Where a text holds such a mark, a backslash is put before it, and
one more where there are some already, so every text can be read back exactly.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame

from launchcohort.llm.conversations import in_stretches, read_in_order

# Tokens of a window and, within it, of repeated turns, of which there are so many at most.
WINDOW_TOKENS = 1024
HISTORY_TOKENS = 256
HISTORY_TURNS = 16
# What the marks around a turn take.
MARK_TOKENS = 8

_MARK = re.compile(r"(\\*</?turn\b)")
_MARKED = re.compile(r"\\(\\*</?turn\b)")
_TURN = re.compile(r"<turn ([^>]*)>\n(.*?)\n</turn>\n", re.DOTALL)
_TOKEN = re.compile(r"\w+|[^\w\s]")

WINDOW = (
    "conv_id bigint, stretch bigint, window int, turns int, repeated int, tokens bigint, text string, "
    "loss array<struct<start: int, end: int>>"
)


def count_tokens(text: str) -> int:
    """Words and single other characters but white space, a simple stand-in for a model's tokenizer."""
    return sum(1 for _ in _TOKEN.finditer(text))


def escape(text: str) -> str:
    return _MARK.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return _MARKED.sub(r"\1", text)


def written(turns: list[tuple[str, str]], repeated: int) -> tuple[str, list[dict]]:
    """The text of some turns, and where the assistant's texts stand in it but for the first ``repeated`` turns."""
    parts, loss, at = [], [], 0
    for i, (role, text) in enumerate(turns):
        head, body = f"<turn {quote(role, safe='')}>\n", escape(text)
        if role == "assistant" and i >= repeated:
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += head, body, "\n</turn>\n"
        at += len(head) + len(body) + len("\n</turn>\n")
    return "".join(parts), loss


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a window's text."""
    return [(unquote(role), unescape(body)) for role, body in _TURN.findall(text)]


def windows(sizes: list[int], new: int, system: bool, budget: int, history: int) -> Iterator[tuple[list[int], int]]:
    """The turns of each window, and how many of them are repeated.

    ``sizes`` are the turns' tokens; the first window starts at turn ``new``. With ``system``, turn 0 stands in every window.
    """
    totals = [0, *accumulate(sizes)]
    while new < len(sizes):
        lead = [0] if system and new else []
        room = budget - sum(sizes[i] for i in lead)
        # Repeated turns leave room for at least one new turn.
        allowed = max(0, min(history, room - sizes[new]))
        first = max(len(lead), new - HISTORY_TURNS)
        while totals[new] - totals[first] > allowed:
            first += 1
        first = min(first, new)
        end = max(new + 1, bisect_right(totals, totals[first] + room) - 1)
        yield [*lead, *range(first, end)], len(lead) + new - first
        new = end


def format_conversations(turns: DataFrame, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS, tokens: Callable[[str], int] = count_tokens) -> DataFrame:
    """Training windows of all conversations: ``text``, and in ``loss`` the places of the texts to learn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored, null texts and roles are empty. The first
    ``repeated`` of a window's ``turns`` have stood in earlier windows. Turns are never cut: one that is larger
    than the budget gets a window with nothing but the system turn beside it, which is then too large. Windows end after every
    ``STRETCH_TURNS`` turns of a long conversation, and are ordered by ``stretch`` and ``window``.
    """

    def make(conv_id: int, stretch: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        found = [(context, role or "", text or "") for _, _, _, context, _, role, text in rows]
        sizes = [tokens(text) + MARK_TOKENS for _, _, text in found]
        new = sum(context for context, _, _ in found)
        for number, (chosen, repeated) in enumerate(windows(sizes, new, found[0][1] == "system", budget, history)):
            text, loss = written([found[i][1:] for i in chosen], repeated)
            yield conv_id, stretch, number, len(chosen), repeated, sum(sizes[i] for i in chosen), text, loss

    return read_in_order(in_stretches(turns, HISTORY_TURNS), ["conv_id", "stretch"], ["position", "turn", "role", "text"], "text", make, WINDOW)
