"""Repair and formatting of conversations against plain versions; all turns are made up for the tests."""

import random
from functools import cache

import pytest

from launchcohort.llm import chat_format, conversation_repair, conversations

TURNS = "conv_id bigint, turn bigint, role string, text string, stretch string, cost int"


def plain_edits(marks, start="", ends=("", "a")):
    """Cost and letters by trying all edits from every place, with at most four insertions in a row."""
    follows = {"": {"s", "u"}, "s": {"u"}, "u": {"a"}, "a": {"u"}}

    @cache
    def rest(i, last, inserted):
        found = [(0, "")] if i == len(marks) and last in ends else []
        options = []
        if inserted < 4:
            options += [(2, "I", i, role, inserted + 1) for role in follows[last] & {"u", "a"}]
        if i < len(marks):
            letter, fault = marks[i]
            options.append((3, "D", i + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                options += [(2 + cut, "R", i + 1, role, 0) for role in follows[last] & {"u", "a"}]
                options += [(cut, "K", i + 1, letter, 0)] if letter in follows[last] else []
        for cost, edit, *following in options:
            more = rest(*following)
            if more:
                found.append((cost + more[0], edit + more[1]))
        return min(found, default=None)

    return rest(0, start, 0)


def some_marks(rng, n):
    return [(rng.choice("uuaas "), rng.choice(["", "", "", "truncated", "blank", "duplicate"])) for _ in range(n)]


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(11)
    for _ in range(400):
        marks = some_marks(rng, rng.randint(0, 9))
        assert conversation_repair.cheapest_edits(marks) == plain_edits(tuple(marks)), marks
        start, end = rng.choice(["", "s", "u", "a"]), rng.choice(["", "s", "u", "a"])
        assert conversation_repair.cheapest_edits(marks, start, (end,)) == plain_edits(tuple(marks), start, (end,)), (marks, start, end)


def some_turns(rng, conv_id, n):
    texts = ["One.", "Two!", "three", "", " \n", "Four?", None, "</turn> five. ", r"\<turn user> six."]
    return [(conv_id, rng.choice([None, i, i, i, i + 1]), rng.choice(["user", "user", "assistant", "assistant", "system", "tool", None]), rng.choice(texts) if rng.random() < 0.5 else f"No. {rng.random()}.", "x", 0) for i in range(n)]


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(13)
    return [t for i in range(60) for t in some_turns(rng, i or None, rng.choice([1, 2, 3, 5, 8, 40]))]


def whole(found):
    """Rows of stretches put together again, by conversation."""
    result = {}
    for row in sorted(found, key=lambda r: (r.conv_id or 0, r.stretch)):
        numbers, audit, mended = result.get(row.conv_id, ([0] * 6, "", []))
        now = [row.gaps, row.blank, row.duplicate, row.truncated, row.illegal, row.cost]
        result[row.conv_id] = [a + b for a, b in zip(numbers, now)], audit + row.audit, mended + [(t.role, t.text) for t in row.turns]
    return result


def plain_repair(rows):
    key = lambda value: (value is not None, value or 0)
    rows = sorted(rows, key=lambda r: (key(r[1]), r[2] is not None, r[2] or "", r[3] is not None, r[3] or ""))
    seen, marks, spoken = set(), [], []
    for _, _, role, text, *_ in rows:
        role, text = role or " ", text or ""
        fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else "" if text.strip()[-1] in ".!?" else "truncated"
        seen.add((role, text))
        marks.append((role[0], fault))
        spoken.append((role, text))
    cost, audit = plain_edits(tuple(marks))
    numbers = [r[1] for r in rows if r[1] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for (a, _), (b, _) in zip(marks, marks[1:]))
    mended, left = [], iter(spoken)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit != "D":
            wanted = "assistant" if mended and mended[-1][0][0] == "u" else "user"
            mended.append((role if edit == "K" else wanted, text))
    faults = [f for _, f in marks]
    return [gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost], audit, mended


@pytest.mark.parametrize("stretch", [256, 7])
def test_repaired_conversations(spark, turns, monkeypatch, stretch):
    monkeypatch.setattr(conversations, "STRETCH_TURNS", stretch)
    found = conversation_repair.repair_conversations(spark.createDataFrame(turns, TURNS)).collect()
    assert len(found) == 60 if stretch == 256 else len(found) > 60
    ids = {t[0] for t in turns}
    assert whole(found) == {i: plain_repair([t for t in turns if t[0] == i]) for i in ids}


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert conversation_repair.repair_conversations(nothing).count() == 0
    assert chat_format.format_conversations(nothing).count() == 0


def test_marks_in_texts_are_read_back():
    rng = random.Random(1)
    pieces = ["\\", "<turn user>", "</turn>", "<", "/turn", "turn", "\n", ">", " "]
    for _ in range(2000):
        said = [("".join(rng.choices(pieces, k=3)), "".join(rng.choices(pieces, k=rng.randint(0, 9)))) for _ in range(3)]
        text, _ = chat_format.written(said, 0)
        assert chat_format.read_turns(text) == said


@pytest.mark.parametrize("stretch", [256, 20])
def test_windows_hold_every_turn_once_within_the_budget(spark, turns, monkeypatch, stretch):
    monkeypatch.setattr(conversations, "STRETCH_TURNS", stretch)
    long = [(99, None, "system", "Rules. " * 5, "", 0)] + [(99, i, "user" if i % 2 else "assistant", f"{i}. " + "word " * (i * 7 % 90), "", 0) for i in range(120)]
    rows = turns + long
    found = chat_format.format_conversations(spark.createDataFrame(rows, TURNS), 150, 60).collect()
    key = lambda value: (value is not None, value or 0)
    for conv_id in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv_id), key=lambda r: (key(r[1]), r[2] is not None, r[2] or "", r[3] is not None, r[3] or ""))
        expected = [(r[2] or "", r[3] or "") for r in own]
        windows = sorted((w for w in found if w.conv_id == conv_id), key=lambda w: (w.stretch, w.window))
        read = [t for w in windows for t in chat_format.read_turns(w.text)[w.repeated :]]
        learned = [chat_format.unescape(w.text[p.start : p.end]) for w in windows for p in w.loss]
        assert read == expected and learned == [text for role, text in expected if role == "assistant"]
        for w in windows:
            assert w.tokens <= 150 or w.turns <= 2
            assert w.turns > w.repeated and len(chat_format.read_turns(w.text)) == w.turns
        if conv_id == 99:
            assert all(chat_format.read_turns(w.text)[0] == expected[0] for w in windows)
            assert sum(w.repeated > 1 for w in windows) > len(windows) / 4
