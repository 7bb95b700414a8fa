"""Draws the documents that resemble a target collection most, with some chance, by importance resampling.

Words and pairs of neighbouring words fall into buckets by their hashes. A bucket's gain is the logarithm of
how much more often the target collection uses it, and a document's weight is the mean gain of its features.
A random number that belongs to the document's id (a Gumbel variate) is added, so taking the highest scores
draws documents without replacement with chances in proportion to their exponential weights.

The scores are written once. How high a score must be is then found by halving the range of possible
values: each step is an exact count over that table, so nothing is sorted to find the cut.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchcohort.llm.corpus import alphanumeric_words, measure_texts, read, staged, text_slices
from launchcohort.operators.delivery import with_position

BUCKETS = 10_000
SHARE_PERCENT = 25
LEAST_WORDS = 20
SEED = 7


def features(text: bytes | None) -> np.ndarray:
    """The bucket of every word and of every two neighbouring words with a space between them."""
    words = alphanumeric_words(text)
    if not words:
        return np.empty(0, np.int64)
    single = list(map(crc32, words))
    pairs = map(crc32, words[1:], map(crc32, repeat(b" "), single))  # each goes on from the word before it
    return np.fromiter(chain(single, pairs), np.int64, 2 * len(words) - 1) % BUCKETS


def feature_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket; every task adds up its own texts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in text_slices(batch, 0):
                counts += np.bincount(np.concatenate([features(t) for t in part.column(0).to_pylist()]), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], ["bucket", "n"])

    found = docs.select(F.col("text").cast("binary")).mapInArrow(run, "bucket bigint, n bigint")
    totals = np.zeros(BUCKETS, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row for each bucket
        totals[row.bucket] = row.n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier the target's features fall into each bucket."""
    sources, targets = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * sources / ((s + 1) * targets))) for s, t in zip(map(float, source), map(float, target))])


def _random(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that only depends on the key and the seed."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("bigint")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))


def _least(low: int, high: int, holds: Callable[[int], bool]) -> int:
    """The smallest number from ``low`` to ``high`` from which on ``holds`` is true."""
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if holds(middle) else (middle + 1, high)
    return low


def _drawn(scored: DataFrame, eligible: Column, share: int) -> tuple[Column, int]:
    """A condition for the rows of the highest scores, and how many of them the share allows.

    Rows that share both the last score and the last id all meet the condition, so they can be more.
    """
    count = lambda condition: scored.filter(eligible & condition).count()
    rows, low, high = scored.filter(eligible).agg(F.count("*"), F.min("score"), F.max("score")).first()
    wanted = share * rows // 100
    if not wanted:
        return F.lit(False), 0
    last = _least(low, high, lambda score: count(F.col("score") > score) < wanted)
    above, tied = F.col("score") > last, F.col("score") == last
    missing = wanted - count(above)
    low, high = scored.filter(eligible & tied).agg(F.min("id"), F.max("id")).first()
    last_id = _least(low, high, lambda id_: count(tied & (F.col("id") <= id_)) >= missing)
    return eligible & (above | tied & (F.col("id") <= last_id)), wanted


def resample(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", share: int = SHARE_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Every document with its weight and score, and its ``rank`` if it is among the ``share`` percent drawn.

    ``docs`` and ``target`` have ``text``; words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased. Returns the id with ``n_features``, ``weight``, ``score`` and ``rank`` (from 1 for the highest
    score, ties to the smaller id, null if not drawn). Texts that are null or without words have no features and
    weight 0. Texts of fewer than ``least_words`` words and rows without an id are never drawn nor counted for the share.
    Rows that repeat an id are drawn each on its own. Ids are whole numbers; other columns are ignored.
    """
    gains = bucket_gains(feature_counts(docs), feature_counts(target))

    def weigh(texts: list[bytes | None]) -> tuple[list, list]:
        found = [features(t) for t in texts]
        return [len(f) for f in found], [int(gains[f].sum()) // len(f) if len(f) else 0 for f in found]

    weighed = measure_texts(docs, [F.col(id_column).cast("bigint").alias("id")], "text", weigh, "n_features bigint, weight bigint")
    scored = staged(weighed.withColumns({"score": F.col("weight") + _random(F.col("id"), seed), "row": F.monotonically_increasing_id()}), "scores")
    eligible = F.col("id").isNotNull() & (F.col("n_features") >= 2 * least_words - 1)
    drawn, wanted = _drawn(scored, eligible, share)
    ranked = with_position(scored.filter(drawn), [F.desc("score"), F.col("id"), F.col("row")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    every = ranked.unionByName(scored.filter(~drawn).withColumn("rank", F.lit(None).cast("bigint")))
    return every.select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of all documents, drawn to resemble the benchmark's texts."""
    return resample(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
