"""Each operator against a plain Python version, on small made-up rows with nulls, repeats and ties."""

import random
import re

import numpy as np
import pytest
from launchcohort.llm import decontamination, language, licenses, mixing, near_duplicates, nearest, toxicity, web_archives, word_pieces
from launchcohort.runtime import fresh_dir

DOCS = "doc_id bigint, text string, source string, n_words string, id string, component string"
RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdefgh", k=4)) for _ in range(400)]


def prose(n):
    return " ".join(RNG.choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def rows():
    base = prose(60)
    near = base.split()
    near[30] = "changed"
    texts = [base, base.upper(), " ".join(near), prose(40), None, "", " \t\n", "one two", "one two", "ÄÖ ß", prose(3000), prose(8) + "\n" + base + "\n" + base]
    return [(i, t, [None, "b", "a"][i % 3], "x", "y", "z") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {r[0]: shingle_set(r[1]) for r in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_texts_of_one_id_are_one_document(spark):
    one, other = prose(60), prose(90)
    rows = [(1, one), (5, one + " more"), (5, other), (5, ""), (9, other + " more"), (11, prose(50)), (12, "")]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (5, 1), (5, 1), (5, 1), (9, 1), (11, 11), (12, 12)]


def test_texts_just_below_the_threshold_are_not_compared(spark, monkeypatch):
    compared, similar = [], near_duplicates._similar
    monkeypatch.setattr(near_duplicates, "_similar", lambda pairs, sets: compared.append(pairs.count()) or similar(pairs, sets))
    base = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(40):  # made-up variants that share two thirds of their shingles with each other
        words = base[:]
        for at in range(4):
            words[10 + 40 * at + i] = f"changed{i}-{at}"
        rows.append((i, " ".join(words)))
    rows.append((40, rows[7][1] + " more"))
    for per_member in (4, 0):
        monkeypatch.setattr(near_duplicates, "PAIRS_PER_MEMBER", per_member)
        found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
        sets = [shingle_set(t) for _, t in rows]
        alike = {(i, j) for i in range(41) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])}
        group = list(range(41))
        for _ in group:
            for i, j in alike:
                group[i] = group[j] = min(group[i], group[j])
        assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
        assert 1 <= sum(compared) <= 3 * len(alike) + 20
        compared.clear()


def test_links_become_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 20)] + [(40, 30), (30, 30), (50, 40)], "a bigint, b bigint")
    found = {r.id: r.component for r in near_duplicates.group_links(links).collect()}
    assert found == {**{i: 1 for i in range(1, 21)}, 30: 30, 40: 30, 50: 30}


def test_benchmark_passages(spark, docs, rows):
    base = rows[0][1].split()
    items = [(1, " ".join(base[10:25])), (2, "One, two!"), (3, None), (4, ""), (None, " ".join(base[40:50])), (1, "ÄÖ ß")]
    found = {r.doc_id: r for r in decontamination.find_benchmark_passages(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    assert [tuple(s) for s in found[0].spans] == [(10, 24), (40, 49)] and found[0]["items"] == ["1"]
    assert found[7]["items"] == found[8]["items"] == ["2"] and found[4].spans == [] and found[3].spans == []
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert all(not r.spans for r in decontamination.find_benchmark_passages(docs, nothing).collect())


def test_mix_meets_targets(spark, docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 12 and sorted(rows, key=repr) == sorted(mixing.mix_sources(docs).collect(), key=repr)
    sources = {r.source: r for r in rows}
    assert sum(r.target for r in sources.values()) == pytest.approx(sum(r.source_size for r in sources.values()))
    for source, one in sources.items():
        taken = sum(r.copies * r["size"] for r in rows if r.source == source)
        assert 0 <= one.target <= 3 * one.source_size and abs(taken - one.target) <= max(r["size"] for r in rows if r.source == source) / 2 + 1
    assert all(0 <= r.copies <= 3 for r in rows)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 6)]) for i in range(1, 300)]
    odd = [(None, [1.0] * 6), (300, None), (301, [0.0] * 6), (302, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (303, [float("nan")] * 6), (304, [1.0, 2.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<float>")
    found = {(r.query_id, r["rank"]): (r.neighbour_id, r.score) for r in nearest.nearest_neighbours(table, table.filter("vec_id % 50 = 0")).collect()}
    usable = [(i, np.array(v)) for i, v in vectors if any(v)]
    for query, v in [u for u in usable if u[0] % 50 == 0]:
        best = sorted((float(np.sqrt(((v - w) ** 2).sum())), i) for i, w in usable if i != query)[:10]
        assert [found[query, k + 1] for k in range(10)] == [(i, pytest.approx(d)) for d, i in best]


def test_piece_counts_equal_greedy_split(docs):
    pieces = [b" ", b" a", b" ab", b" abc", b"cde", b"c", b"d", b"de", b"e", b"a", b"b", b"bcd"]
    counter = word_pieces.PieceCounter(pieces)

    def greedy(word):
        at, count, left = 0, 0, b" " + word
        while at < len(left):
            fits = [p for p in pieces if left.startswith(p, at) and (p[:1] == b" ") == (at == 0)]
            if not fits:
                return 1
            at, count = at + len(max(fits, key=len)), count + 1
        return count

    for _ in range(500):
        word = "".join(RNG.choices("abcdex", weights=[5, 5, 5, 5, 5, 1], k=RNG.randint(1, 9))).encode()
        assert counter[word] == greedy(word), word
    assert {r.doc_id: r.n_pieces for r in word_pieces.count_pieces(docs, pieces).collect()}[4] == 0


def test_notices_with_errors(spark):
    texts = ["Under the MIT  License.", "under the MIT Licence", "the commit license", None, "Mit\nLicense, mit-license"]
    found = [r.places for r in sorted(licenses.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect())]
    assert [[(p.label, p.first_word, p.errors) for p in places] for places in found] == [[("mit", 2, 0)], [("mit", 2, 1)], [], [], [("mit", 0, 0), ("mit", 2, 0)]]


def test_notices_side_by_side_and_other_words(spark):
    texts = ["emit license", "it license", "apache licence apache license", "apachee license apache lizense", "general publik license general public license",
             "SPDX-License-Identifier: AGPL-3.0", "GNU Lesser General Public License"]
    found = [r.places for r in sorted(licenses.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect())]
    labels = [[(p.label, p.first_word) for p in places] for places in found]
    assert labels == [[], [], [("apache", 0), ("apache", 2)], [("apache", 0), ("apache", 2)], [("gpl", 0), ("gpl", 3)], [("agpl", 0)], [("lgpl", 1), ("gpl", 2)]]


def test_toxic_words_are_learned_from_confirmed_texts(spark):
    texts = [(i, prose(30) + (" gnarf blorg" if i % 5 == 0 else "")) for i in range(400)] + [(400, None), (401, "")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(None, 1), (301, None)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels), ["doc_id"]).collect()}
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(300, 400)) and scores[400] == scores[401] < 0.5
    clean = toxicity.fit_toxicity(docs, labels.filter("toxic = 0"))
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(docs, clean, ["doc_id"]).collect())


def test_languages_within_families(spark):
    alphabets = {"de": "abcdß", "en": "abcdw", "fr": "mnopé", "es": "mnopñ"}
    text = lambda code: " ".join("".join(RNG.choices(alphabets[code], k=6)) for _ in range(30))
    rows = [(i, text(code), code) for i, code in enumerate(list(alphabets) * 40)] + [(900, None, "de"), (901, "12 - 3", "en"), (902, text("fr"), None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit_languages(docs.filter("doc_id < 100 or doc_id > 800"))
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, model, ["doc_id"]).collect()}
    assert all(found[i] == code for i, _, code in rows[100:160]) and (found[900], found[901], found[902]) == ("und", "und", "fr")


def test_archives_of_both_versions(spark):
    page = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + b"same \r\n\r\n payload" * 80
    fields = {1: b"URL IP-address Archive-date Content-type Archive-length", 2: b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    files = []
    for version, between in ((1, b""), (2, b"200 - - 0 x.arc ")):
        head = b"%d 0 test\n%s\n" % (version, fields[version])
        parts = [b"filedesc://x.arc 0.0.0.0 20080102030405 text/plain %s%d\n%s" % (between, len(head), head)]
        parts += [b"http://a/%d b 1.2.3.4 20080102030405 text/html %s%d\n%s" % (version, between, len(b), b) for b in (page, b"", b"short")]
        files.append((f"x{version}.arc", b"\n".join(parts) + b"\n"))
    records = web_archives.read_arc(spark.createDataFrame(files + [("none", None)], "path string, content binary"))
    assert records.count() == 6
    path = fresh_dir(spark, "warc-test")
    web_archives.write_warc(records, path, "url")
    found = web_archives.read_warc(spark, path).collect()
    assert sorted((r.url, r.record_type, r.payload_bytes) for r in found if r.payload_bytes > 1000) == [("http://a/1 b", "revisit", 1360), ("http://a/2 b", "response", 1360)]
    assert len(found) == 6 and {r.refers_to for r in found if r.refers_to} == {r.record_id for r in found if r.url == "http://a/2 b" and r.payload_bytes > 1000}


def test_records_without_http_header_are_resources(spark):
    head = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
    blocks = [(b"dns:a", b"text/dns", b"a 1.2.3.4"), (b"ftp://a/1", b"text/plain", b"same" * 400), (b"ftp://a/2", b"text/csv", b"same" * 400), (b"http://a", b"text/html", b"HTTP/1.1 200 OK\r\n\r\npage")]
    parts = [b"%s 1.2.3.4 20080102030405 %s %d\n%s\n" % (url, media, len(block), block) for url, media, block in [(b"filedesc://x", b"text/plain", head), *blocks]]
    path = fresh_dir(spark, "warc-test")
    web_archives.write_warc(web_archives.read_arc(spark.createDataFrame([("x.arc", b"".join(parts))], "path string, content binary")), path, "url")
    found = {r.url: (r.record_type, r.content_type, r.payload_bytes) for r in web_archives.read_warc(spark, path).collect()}
    assert found == {
        "dns:a": ("resource", "text/dns", 9), "ftp://a/1": ("resource", "text/plain", 1600), "ftp://a/2": ("resource", "text/csv", 1600),
        "http://a": ("response", "application/http; msgtype=response", 4),
    }


def test_damaged_archive_keeps_all_other_records():
    # The damage is made up for the test: a broken header line, lengths that are too long and too short, and a cut end.
    head = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
    line = lambda name, length: b"http://a/%s 1.2.3.4 20080102030405 text/plain %d\n" % (name, length)
    parts = [line(b"1", 3) + b"one", b"http://a/2 1.2.3.4 2008\ntwo", line(b"3", 5) + b"three", line(b"4", 20) + b"four", line(b"5", 4) + b"five", line(b"6", 2) + b"six", line(b"7", 5) + b"seven", line(b"8", 99) + b"eight"]
    content = b"filedesc://x 0.0.0.0 20080102030405 text/plain %d\n%s\n" % (len(head), head) + b"\n".join(parts)
    found = list(web_archives.arc_records("x.arc", content))
    assert [r[6] for r in found if not r[-1]] == [b"one", b"three", b"five", b"seven"]
    assert [r[6].strip() for r in found if r[-1]] == [parts[i] for i in (1, 3, 5, 7)]
    assert [r[6] for r in web_archives.arc_records("y.arc", b"no archive")] == [b"no archive"]
