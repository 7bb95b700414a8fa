"""The draw against a plain version that sorts all scores; the texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib

import pytest

from launchcohort.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return [zlib.crc32(r.encode()) % 10000 for r in runs], len(words)


def plain_draw(docs, target, share=25, least=20):
    s, t = [0] * 10000, [0] * 10000
    for counts, texts in ((s, [d[1] for d in docs]), (t, target)):
        for text in texts:
            for bucket in plain_features(text)[0]:
                counts[bucket] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10000) / ((a + 1) * (sum(t) + 10000)))) for a, b in zip(s, t)]
    rows = []
    for doc_id, text in docs:
        found, words = plain_features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        drawn = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))), None, words])
    open_ = sorted((r for r in rows if r[0] is not None and r[5] >= least), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(open_[: share * len(open_) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=repr)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    words = ["Äpfel", "the", "OF", "x1", "réal", "bench", "mark", "tail", "Go", "run"]
    docs = [(i, " ".join(rng.choices(words, weights=range(1, 11), k=rng.choice([0, 1, 2, 19, 20, 21, 60, 400])))) for i in range(240)]
    docs += [(500, None), (501, ""), (502, "-- !?"), (None, "the of " * 30), (503, "run-mark " * 20000), (7, "the bench " * 15), (-4, "bench mark\n" * 30)]
    return docs, ["bench mark tail", "Bench, mark: go", None, ""]


def draw(spark, docs, target, **options):
    table = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id bigint, text string, rank int, score string")
    items = spark.createDataFrame([(t,) for t in target], "text string")
    return sorted(map(tuple, resampling.resample(table, items, **options).collect()), key=repr)


def test_draw_equals_sorted_scores(spark, texts):
    assert draw(spark, *texts) == plain_draw(*texts)


def test_other_shares(spark, texts):
    docs, target = texts
    assert draw(spark, docs, target, share=100, least_words=1) == plain_draw(docs, target, 100, 1)
    assert all(r[4] is None for r in draw(spark, docs[:30], target, share=1))


def test_rows_that_repeat_an_id_fill_the_share_exactly(spark):
    docs = [(1, "the same text " * 10)] * 40 + [(2, "some other text " * 10)] * 8
    ranks = [r[4] for r in draw(spark, docs, ["other"]) if r[4]]
    assert sorted(ranks) == list(range(1, 13))


def test_empty_tables(spark, texts):
    docs, target = texts
    assert draw(spark, [], target) == []
    assert draw(spark, docs, []) == plain_draw(docs, [])
