"""Finds benchmark passages in documents with a Wu-Manber search over words.

Every run of ``window`` consecutive words of a benchmark item is a test string; an item with fewer
words is one shorter test string. Words are numbered, and the search reads a document at the last
two words of a window: a shift table tells how many words may be skipped because no test string
holds those two words there. Only where the shift is zero does the hash of the window's second
half select a bucket of test strings (ordered by the hash of the first half), whose words are
then compared one by one. Many stretches of text are searched side by side as numpy arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchcohort.llm.corpus import alphanumeric_words, measure_texts, read, staged

WINDOW = 10
# Benchmark text searched for in one pass over the documents; more text takes more passes.
PASS_BYTES = 8 << 20
# Stretches of this many words are searched side by side.
STRETCH = 256
_FIELDS = "n_words bigint, spans array<struct<first:bigint,last:bigint>>, items array<string>"


def _hashed(columns: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each row of word numbers."""
    value = np.zeros(len(columns), np.uint64)
    for i in range(columns.shape[1]):
        value = (value ^ columns[:, i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    return value >> np.uint64(32)


@dataclass
class TestStrings:
    """The test strings of one length, each as its place in the benchmark's text, with their shift table and buckets.

    ``text`` holds the word numbers of all items, ``starts`` the first word of each test string and ``items`` the
    number of the item that it comes from. Equal test strings are one, which several items can own.
    """

    length: int
    text: np.ndarray
    starts: np.ndarray
    items: np.ndarray

    def __post_init__(self) -> None:
        words = self._words(self.starts)
        buckets = self._bucket(words)
        order = np.argsort(buckets, kind="stable")
        words = words[order]
        new = np.ones(len(order), bool)
        new[1:] = (words[1:] != words[:-1]).any(axis=1)
        owned = np.unique(np.stack([np.cumsum(new) - 1, self.items[order]], 1), axis=0)
        self.items = owned[:, 1].astype(np.int32)
        self.first_item = np.searchsorted(owned[:, 0], np.arange(new.sum() + 1))
        self.starts, self.buckets = self.starts[order][new], buckets[order][new]
        block = min(2, self.length)
        self.bits = int(np.clip(np.ceil(np.log2(8 * min(len(self.text), words.size) + 1)), 12, 26))
        self.shift = np.full(1 << self.bits, self.length - block + 1, np.min_scalar_type(self.length))
        for end in range(block - 1, self.length):
            last = self.starts + end
            slots = self._slot(self.text[last - 1] if block == 2 else None, self.text[last])
            self.shift[slots] = np.minimum(self.shift[slots], self.length - 1 - end)

    def _words(self, starts: np.ndarray) -> np.ndarray:
        return self.text[starts[:, None] + np.arange(self.length)]

    def _slot(self, first: np.ndarray | None, last: np.ndarray) -> np.ndarray:
        pair = last.astype(np.uint64) + (0 if first is None else first.astype(np.uint64) << np.uint64(32))
        return (pair * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _bucket(self, words: np.ndarray) -> np.ndarray:
        half = self.length // 2
        return _hashed(words[:, half:]) << np.uint64(32) | _hashed(words[:, :half])

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The last word's position, and the test string, of every occurrence in ``text``."""
        at = np.arange(self.length - 1, len(text), STRETCH)
        until = np.minimum(at + STRETCH, len(text))
        stops = []
        while len(at):
            skip = self.shift[self._slot(text[at - 1] if self.length > 1 else None, text[at])].astype(np.int64)
            stops.append(at[skip == 0])
            at = at + np.maximum(skip, 1)
            going = at < until
            at, until = at[going], until[going]
        ends = np.concatenate(stops) if stops else np.empty(0, np.int64)
        windows = text[ends[:, None] + np.arange(1 - self.length, 1)]
        bucket = self._bucket(windows)
        low, high = (np.searchsorted(self.buckets, bucket, side) for side in ("left", "right"))
        found = []
        while (open_ := low < high).any():  # once, unless hashes collide
            ends, windows, low, high = ends[open_], windows[open_], low[open_], high[open_]
            same = (self._words(self.starts[low]) == windows).all(axis=1)
            found.append((ends[same], low[same]))
            low = low + 1
        return tuple(np.concatenate(x) if found else np.empty(0, np.int64) for x in (zip(*found) if found else ((), ())))


def _test_strings(items: list[tuple[str | None, bytes | None]], window: int) -> tuple[dict[bytes, int], list[TestStrings]]:
    numbers: dict[bytes, int] = {}
    texts = [np.array([numbers.setdefault(w, len(numbers) + 1) for w in alphanumeric_words(text)], np.int32) for _, text in items]
    sizes = np.array([len(t) for t in texts], np.int64)
    first = np.cumsum(sizes) - sizes
    lengths = np.minimum(sizes, window)
    text, found = np.concatenate([np.empty(0, np.int32), *texts]), []
    for length in np.unique(lengths[lengths > 0]).tolist():
        own = np.flatnonzero(lengths == length)
        starts = [np.arange(first[i], first[i] + sizes[i] - length + 1) for i in own]
        found.append(TestStrings(length, text, np.concatenate(starts), np.repeat(own, [len(x) for x in starts])))
    return numbers, found


def _search(docs: DataFrame, keep: list[str], items: list[tuple[str | None, bytes | None]], window: int) -> DataFrame:
    numbers, strings = _test_strings(items, window)
    names = [item for item, _ in items]

    def measure(texts: list[bytes | None]) -> tuple[list, list, list]:
        number = numbers.get
        flat: list[int] = []
        starts, counts = [], []
        for text in texts:
            words = alphanumeric_words(text)
            starts.append(len(flat))
            counts.append(len(words))
            flat += [number(w, 0) for w in words]
            flat.append(0)  # no test string reaches over the end of a text
        text = np.array(flat, np.int32)
        first = np.array(starts, np.int64)
        hit = np.zeros(len(text) + 1, np.int8)
        found: list[set[str | None]] = [set() for _ in texts]
        for group in strings:
            ends, which = group.find(text)
            for back in range(group.length):
                hit[ends - back] = 1
            where = np.searchsorted(first, ends, "right") - 1
            for d, s in np.unique(np.stack([where, which], 1), axis=0).tolist() if len(ends) else ():
                found[d].update(names[i] for i in group.items[group.first_item[s] : group.first_item[s + 1]])
        edges = np.flatnonzero(np.diff(hit, prepend=0))
        spans: list[list[dict]] = [[] for _ in texts]
        for a, b in edges.reshape(-1, 2).tolist():
            d = int(np.searchsorted(first, a, "right")) - 1
            spans[d].append({"first": a - starts[d], "last": b - 1 - starts[d]})
        return counts, spans, [sorted(x - {None}) for x in found]

    return measure_texts(docs, keep, "text", measure, _FIELDS)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_column: str = "doc_id") -> DataFrame:
    """Where benchmark passages stand in each document.

    ``docs`` has ``id_column`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns
    are ignored. Returns a row for each document: its id, ``n_words``, ``spans`` (hit stretches as
    first and last word, from 0) and ``items`` (ids of the items found, as sorted strings).

    A null or empty text has no words and no spans; an item without words finds nothing. An item
    without an id marks spans but isn't listed. Items that repeat an id are searched for together.
    With an empty benchmark every document is clean. Repeated documents are each searched.
    A benchmark over ``PASS_BYTES`` is searched for in several passes, each over one copy of all documents,
    so what a task holds stays bounded; only what they find is shuffled.
    """
    tests = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    size = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    if passes == 1:
        return _search(docs, [id_column], [tuple(r) for r in tests.collect()], window)
    part = F.pmod(F.xxhash64("text"), F.lit(passes))
    rows = staged(docs.select(F.struct(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id")).alias("_row"), "text"), "texts")
    found = None
    for i in range(passes):
        one = _search(rows, ["_row"], [tuple(r) for r in tests.filter(part == i).collect()], window)
        found = one if found is None else found.unionByName(one)
    merged = found.groupBy("_row").agg(
        F.max("n_words").alias("n_words"),
        _merged_spans(F.array_sort(F.flatten(F.collect_list("spans")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return merged.select(F.col("_row.id").alias(id_column), "n_words", "spans", "items")


def _merged_spans(spans):
    """Sorted spans with those that touch or overlap joined."""
    joined = lambda done, s: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["last"] >= s["first"] - 1),
        F.concat(
            F.slice(done, 1, F.size(done) - 1),
            F.array(F.struct(F.element_at(done, -1)["first"].alias("first"), F.greatest(F.element_at(done, -1)["last"], s["last"]).alias("last"))),
        ),
    ).otherwise(F.concat(done, F.array(s)))
    return F.aggregate(spans, F.array().cast("array<struct<first:bigint,last:bigint>>"), joined)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words lie inside benchmark passages, and whose they are."""
    found = find_benchmark_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    hits = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )
