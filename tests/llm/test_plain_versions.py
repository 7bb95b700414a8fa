"""Operators against brute-force versions, on small random tables made up for the tests."""

import pickle
import random
import re

import pytest

from launchcohort.llm import decontamination, language, mixing, nearest

TEXTS = "doc_id bigint, text string"


def benchmark_hits(texts, items, window=10):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    tests = {}
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - window + 1) if found else 0):
            tests.setdefault(tuple(found[i : i + window]), set()).add(item)
    for doc, text in texts:
        found, hit, owners = words(text), set(), set()
        for size in {len(t) for t in tests}:
            for i in range(len(found) - size + 1):
                if owned := tests.get(tuple(found[i : i + size])):
                    hit |= set(range(i, i + size))
                    owners |= owned
        yield doc, len(found), sorted(hit), sorted(str(x) for x in owners if x is not None)


@pytest.mark.parametrize("pass_bytes", [8 << 20, 700])
def test_benchmark_search(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    rng = random.Random(pass_bytes)
    prose = lambda n: " ".join(rng.choices(["Ab", "c", "d-e", "ß", "f1"], [9, 3, 1, 1, 1], k=n))
    items = [(i % 25, prose(rng.choice([0, 1, 6, 9, 10, 11, 30]))) for i in range(40)] + [(None, prose(12)), (3, None)]
    items += [items[-3], (77, items[6][1])]
    texts = []
    for i in range(55):
        passage = rng.choice(items)[1] or ""
        texts.append((i % 50, f"{prose(rng.randrange(60))} {passage} {prose(3)}" if i % 3 else prose(i)))
    texts += [(None, prose(20)), (90, None), (91, ""), (92, "?!")]
    found = decontamination.find_benchmark_passages(spark.createDataFrame(texts, TEXTS), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    covered = lambda r: [i for s in r.spans for i in range(s.first, s.last + 1)]
    assert sorted(((r.doc_id, r.n_words, covered(r), r["items"]) for r in found), key=repr) == sorted(benchmark_hits(texts, items), key=repr)


def test_benchmark_search_tables_are_small():
    rng = random.Random(1)
    text = " ".join(str(rng.randrange(30_000)) for _ in range(170_000))
    numbers, strings = decontamination._test_strings([("a", text.encode())], 10)
    assert len(pickle.dumps(strings)) < 8 * len(text)


def test_source_targets(spark):
    rng = random.Random(6)
    for _ in range(3):
        sizes = {source: rng.choice([0, 3, 50, 700, 9000]) for source in ["a", "b", "c", "d", "e", None]}
        weight = dict(zip(sizes, [5, 2, 1, 5, 2, 1]))
        target, left, open_ = {}, sum(sizes.values()), set(sizes)
        while over := {s for s in open_ if left * weight[s] / sum(weight[x] for x in open_) > 3 * sizes[s]}:
            target |= {s: 3 * sizes[s] for s in over}
            left, open_ = left - sum(3 * sizes[s] for s in over), open_ - over
        target |= {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        rows = spark.createDataFrame([(s, n, 1) for s, n in sizes.items()], "source string, size bigint, n bigint")
        assert {r.source: r.target for r in mixing.source_targets(rows).collect()} == pytest.approx(target)


def test_languages_share_the_texts_to_learn_from(spark):
    rows = [(i, f"{'abc'[i % 3] * 5} {'abc'[i % 3] * (i % 9)} number", "abc"[i % 3]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit_languages(docs, texts_in_all=3)
    assert {r.doc_id: r.lang_pred for r in language.identify_languages(docs, model, ["doc_id"]).collect()} == {i: lang for i, _, lang in rows}


def test_neighbours_in_several_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERIES_PER_BLOCK", 7)
    rng = random.Random(2)
    vectors = {i: [float(rng.randrange(-4, 5)) for _ in range(5)] + [1.0] for i in range(400)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<float>").repartition(5)
    found = nearest.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), k=4).collect()
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(vectors[a], vectors[b])) ** 0.5
    wanted = {q: sorted((distance(q, i), i) for i in vectors if i != q)[:4] for q in vectors if q % 20 == 0}
    assert {(r.query_id, r["rank"]): r.neighbour_id for r in found} == {(q, k): i for q, best in wanted.items() for k, (_, i) in enumerate(best, 1)}
