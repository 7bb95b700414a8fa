"""Near-duplicate documents by SuperMinHash signatures, banding, exact checks and grouping.

A document is its set of five-word shingles. Each shingle orders the places of a signature by a
permutation of its own and gives them the ranks 0, 1, 2 and so on plus a random fraction; each place
keeps the smallest value. Ranks of one shingle never meet in a place, which makes the signature more
accurate than independent hashes, and once every place holds a value below the next rank the
remaining ranks can change nothing and are skipped.

Documents whose signatures agree in a band are compared on their full sets. Texts with equal sets
are one document here. In a large bucket one member after the other is compared with all those
it isn't linked with yet, so a group of thousands of near copies costs about one comparison each.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from launchcohort.llm.corpus import measure_texts, read, sent, spaced_words, staged

SHINGLE_WORDS = 5
# Two documents are linked when they share at least this percentage of their united shingles.
SIMILAR_PERCENT = 75
PLACES = 512
# Documents at the threshold miss each other in all 51 bands of 5 places about once in a million times.
BANDS = 51
BAND_PLACES = 5
# Two bits of each place make a sketch. At the threshold 96 places differ in it on average, with a
# standard deviation of 8.8, and more than this about once in a million times. Other pairs with more are
# dissimilar, and their sets need no comparison.
DIFFERENT_PLACES = 138
# Buckets are compared pair by pair once that takes so few pairs for each member, or after so many turns.
PAIRS_PER_MEMBER = 4
TURNS = 3
# Bits of an outline, each telling whether an odd number of shingles falls on it.
OUTLINE_BITS = 1024
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ORDERS = np.random.default_rng(10).permuted(np.tile(np.arange(PLACES), (4096, 1)), axis=1).astype(np.uint16)
_SKETCH = [f"s{i}" for i in range(PLACES // 32)]
_OUTLINE = [f"o{i}" for i in range(OUTLINE_BITS // 64)]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * _MIX
    return (values ^ values >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def shingles(text: bytes | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's different shingles; fewer words than ``size`` are one."""
    words = spaced_words(text)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return hashes
    runs = [hashes[i : len(hashes) - size + 1 + i] for i in range(size)]
    return np.unique(reduce(lambda done, following: _mixed(done) + following, runs, np.full(len(runs[0]), size, np.uint64)))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest rank and fraction (upper and lower half of a number) in each place."""
    places = np.full(PLACES, np.iinfo(np.uint64).max, np.uint64)
    orders, turn = hashes & np.uint64(4095), (hashes >> np.uint64(12) & np.uint64(PLACES - 1)).astype(np.uint16)
    rank, step = 0, 1 + 2 * PLACES // len(hashes)  # small sets take several ranks at once
    while rank < PLACES and places.max() >= rank << 32:
        ranks = np.arange(rank, min(rank + step, PLACES), dtype=np.uint64)
        fraction = _mixed(hashes[:, None] + ranks) >> np.uint64(32)
        np.minimum.at(places, _ORDERS[orders, rank : rank + step] ^ turn[:, None], ranks << np.uint64(32) | fraction)
        rank += step
    return places


def _bands(places: np.ndarray) -> np.ndarray:
    columns = places[: BANDS * BAND_PLACES].reshape(-1, BAND_PLACES).T
    return reduce(lambda done, following: _mixed(done ^ following), columns, np.arange(columns.shape[1], dtype=np.uint64)).view(np.int64)


def _sketch(places: np.ndarray) -> np.ndarray:
    pairs = (places & np.uint64(3)).astype(np.uint8).reshape(-1, 4)
    return (pairs << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8).view(np.int64)


def _outline(hashes: np.ndarray) -> np.ndarray:
    odd = np.bincount((hashes >> np.uint64(32)).astype(np.int64) % OUTLINE_BITS, minlength=OUTLINE_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _different_places(a: Column, b: Column) -> Column:
    """How many of the 32 two-bit places in two whole numbers differ."""
    bits = a.bitwiseXOR(b)
    bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
    return F.bit_count(bits.bitwiseAND(F.lit(0x5555555555555555)))


def _content(hashes: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None


def _sets(texts: list[bytes | None]) -> tuple[list, ...]:
    sets = [shingles(t) for t in texts]
    return [s.view(np.int64) for s in sets], [_outline(s) for s in sets], [_content(s) for s in sets]


def _signed(texts: list[bytes | None]) -> tuple[list, ...]:
    sets = [shingles(t) for t in texts]
    signatures = [signature(s) if len(s) else None for s in sets]
    return (
        [len(s) for s in sets],
        [_content(s) for s in sets],
        [[] if s is None else _sketch(s) for s in signatures],
        [[] if s is None else _bands(s) for s in signatures],
    )


def group_links(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of everything linked by columns ``a`` and ``b``.

    Every id is hung under the smallest one it is linked with, and then with their neighbours, until
    nothing moves: a union-find forest, flattened by joins instead of in one task's memory.
    """
    tree = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("up")).filter("id <> up").distinct()
    before = None
    while True:
        tree = staged(tree, "links")
        state = tree.agg(F.count("*"), F.sum(F.xxhash64("id", "up").cast("decimal(38,0)"))).first()
        if state == before:
            return tree.select("id", F.col("up").alias("component")).unionByName(
                tree.select(F.col("up").alias("id"), F.col("up").alias("component")).distinct()
            )
        before = state
        both = tree.unionByName(tree.select(F.col("up").alias("id"), F.col("id").alias("up")))
        least = both.groupBy("id").agg(F.least(F.min("up"), F.first("id")).alias("least"))
        higher = both.filter("up > id").join(least, "id").select(F.col("up").alias("id"), F.col("least").alias("up")).distinct()
        least = higher.groupBy("id").agg(F.min("up").alias("least"))
        lower = higher.join(least, "id").select(F.when(F.col("up") == F.col("least"), F.col("id")).otherwise(F.col("up")).alias("id"), F.col("least").alias("up"))
        tree = lower.unionByName(least.select("id", F.col("least").alias("up"))).distinct()


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar enough.

    The sets of ``a`` travel to those of ``b``; sets that no pair asks for stay where they are.
    """
    pairs = staged(pairs, "pairs")
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"of_{name}"))
    asked = side("b").join(sent(pairs.select("b")), "b", "left_semi")
    both = side("a").join(sent(pairs), "a").join(asked, "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    united = F.size("of_a") + F.size("of_b") - shared
    return both.filter(100 * shared >= SIMILAR_PERCENT * united).select("a", "b")


def _alike(x: str, y: str) -> Column:
    """Whether two texts can be similar by their sizes, outlines and sketches.

    Two sets differ in at least as many shingles as their outlines differ in bits. That tells short texts apart that
    are just below the threshold, where sketches are too coarse; sketches tell long ones apart.
    """
    low, high = F.least(f"{x}.n_shingles", f"{y}.n_shingles"), F.greatest(f"{x}.n_shingles", f"{y}.n_shingles")
    total = lambda counts: reduce(Column.__add__, counts)
    differing = total([F.bit_count(F.col(f"{x}.{c}").bitwiseXOR(F.col(f"{y}.{c}"))) for c in _OUTLINE])
    different = total([_different_places(F.col(f"{x}.{c}"), F.col(f"{y}.{c}")) for c in _SKETCH])
    enough = (100 + SIMILAR_PERCENT) * (low + high - differing) >= 2 * SIMILAR_PERCENT * (low + high)
    return (100 * low >= SIMILAR_PERCENT * high) & enough & (different <= DIFFERENT_PLACES)


def _pairs(buckets: DataFrame, chosen: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of the ``chosen`` members of buckets with the others, if in different components. Sketches are looked up once for each pair."""
    x, y = buckets.alias("x"), chosen.alias("y")
    met = x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") != F.col("y.component")))
    met = met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    both = met.join(known.alias("x"), F.col("a") == F.col("x.node")).join(known.alias("y"), F.col("b") == F.col("y.node"))
    return both.filter(_alike("x", "y")).select("a", "b")


def _pairs_of_large(buckets: DataFrame, known: DataFrame) -> DataFrame:
    """All pairs of members in different components. Most are turned down where they meet, and the rest are made only in the first bucket that both are in."""
    rows = buckets.join(known, "node").withColumn("before", F.expr("slice(bands, 1, band)")).drop("bands")
    x, y = rows.alias("x"), rows.alias("y")
    new = (F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component")) & _alike("x", "y")
    met = x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & new & ~F.arrays_overlap("x.before", "y.before"))
    return met.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def _connect(buckets: DataFrame, known: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
    """Components of the texts that ``links`` join or that share buckets and are similar.

    A turn compares one member of each bucket, the one with most documents around it, with all members outside its component, and takes it out.
    Members of one component need no comparison, so buckets shrink until comparing the rest pair by
    pair costs no more than a few further turns.
    """
    groups = None
    for turn in range(TURNS):
        sizes = buckets.groupBy("bucket").count().agg(F.sum("count"), F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()
        if not sizes[0]:
            break
        few = sizes[1] <= PAIRS_PER_MEMBER * sizes[0]
        rest = few or turn == TURNS - 1
        if few:
            pairs = _pairs(buckets, buckets, known)
        elif rest:
            pairs = _pairs_of_large(buckets, known)
        else:
            chosen = buckets.groupBy("bucket").agg(F.max(F.struct("around", "node", "component")).alias("one")).select("bucket", "one.node", "one.component")
            pairs = _pairs(buckets, chosen, known)
        links = links.unionByName(staged(_similar(pairs, sets), "similar"))
        groups = staged(group_links(links).withColumnRenamed("id", "node"), "groups")
        if rest:
            break
        left = buckets.join(chosen.select("bucket", "node"), ["bucket", "node"], "left_anti")
        left = left.join(sent(groups.withColumnRenamed("component", "_new")), "node", "left").withColumn("component", F.coalesce("_new", "node")).select(buckets.columns)
        together = Window.partitionBy("bucket")
        left = left.withColumn("_low", F.min("component").over(together)).withColumn("_high", F.max("component").over(together))
        buckets = staged(left.filter("_low <> _high").select(buckets.columns), "buckets")
    return group_links(links).withColumnRenamed("id", "node") if groups is None else groups


def _keys_by_id(signed: DataFrame, contents: DataFrame) -> DataFrame:
    """``id``, ``n_shingles`` and the ``key`` of each row's text; a blank text has a key of another text of its id, or none."""
    named = signed.filter("id is not null and content is not null").select("id", "n_shingles", "content")
    keys = staged(named.join(contents.select("content", "key"), "content").select("id", "n_shingles", "key"), "text-keys")
    blank = staged(signed.filter("id is not null and content is null").select("id", "n_shingles"), "blank-texts")
    others = keys.join(sent(blank.select("id")), "id", "left_semi").groupBy("id").agg(F.min("key").alias("key"))
    return keys.unionByName(blank.join(others, "id", "left"))


def _same_id(keys: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the different texts of each id."""
    repeated = staged(keys.groupBy("id").count().filter("count > 1").select("id"), "repeated-ids")
    texts = keys.join(sent(repeated), "id").select("id", "key").distinct()
    first = texts.groupBy("id").agg(F.min("key").alias("b"))
    return staged(texts.join(first, "id").select(F.col("key.node").alias("a"), F.col("b.node").alias("b")).filter("a <> b").distinct(), "same-id")


def group_near_duplicates(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The group of near duplicates that each document is in.

    Returns each row's id with ``n_shingles`` (size of its set), ``component_id`` (the smallest id
    among all documents that links lead to, its own included) and ``kept`` (whether that is its own id).
    A-Z are lower-cased and words stand between white space. Null and blank texts have no shingles
    and stay alone. Rows that repeat an id are one document, and links of any of their texts count. A row without an id stays alone too, with a null
    component, and is kept. Ids are whole numbers; columns other than the id and ``text`` are ignored.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), "text")
    signed = staged(measure_texts(rows, ["id"], "text", _signed, "n_shingles bigint, content binary, sketch array<bigint>, bands array<bigint>"), "signatures")
    named = signed.filter("id is not null and content is not null")
    contents = named.groupBy("content").agg(F.min(F.struct("id", "n_shingles", "sketch", "bands")).alias("one"))
    # Different texts are numbered, as an id can stand on several. The numbers last because they are written.
    contents = staged(contents.select(F.monotonically_increasing_id().alias("node"), "content", "one.*"), "contents")
    members = contents.select("node", F.posexplode("bands").alias("band", "bucket"))
    shared = members.withColumn("size", F.count("*").over(Window.partitionBy("bucket"))).filter("size > 1")
    shared = staged(shared, "shared-buckets")
    # A member with many others around it is compared first: the original that near copies were made from.
    around = staged(shared.groupBy("node").agg(F.sum("size").alias("around")), "around")
    buckets = shared.drop("size").join(sent(around), "node").withColumn("component", F.col("node"))
    found = staged(contents.join(sent(around.select("node")), "node", "left_semi"), "candidates")
    texts = rows.join(sent(found.select("id", "node", F.col("content").alias("wanted"))), "id")
    sets = measure_texts(texts, ["node", "wanted"], "text", _sets, "shingles array<bigint>, outline array<bigint>, content binary")
    sets = staged(sets.filter("content = wanted").select("node", "shingles", "outline"), "shingles")
    parts = [F.col(name)[i].alias(c) for name, columns in (("sketch", _SKETCH), ("outline", _OUTLINE)) for i, c in enumerate(columns)]
    known = staged(found.join(sets.select("node", "outline").dropDuplicates(["node"]), "node").select("node", "n_shingles", "bands", *parts), "sketches")
    keys = staged(_keys_by_id(signed, contents.select("content", F.struct("node", "id").alias("key"))), "keys")
    groups = _connect(buckets, known, sets, _same_id(keys.filter("key is not null")))
    # A component is called by the smallest id on any of its texts.
    groups = staged(groups.join(contents.select("node", "id"), "node"), "groups")
    names = groups.groupBy("component").agg(F.min("id").alias("name"))
    named = sent(staged(groups.join(names, "component").select("node", "name"), "names"))
    grouped = keys.withColumn("node", F.col("key.node")).join(named, "node", "left")
    grouped = grouped.select("id", "n_shingles", F.coalesce("name", "key.id", "id").alias("component_id"))
    found = grouped.unionByName(signed.filter("id is null").select("id", "n_shingles", F.col("id").alias("component_id")))
    return found.select(F.col("id").alias(id_column), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents; the one with the smallest id of each is kept."""
    return group_near_duplicates(read(spark, tables_dir, "documents"))
