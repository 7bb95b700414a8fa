"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Confirmed toxic texts are few and the rest of a corpus is simply not labelled. A linear classifier
over the words a text holds is therefore trained with the non-negative risk of
positive-unlabelled learning: the loss of calling unlabelled texts clean, less the part of it
that toxic texts among them cause (known from their share, the class prior), never below zero.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchcohort.llm.corpus import alphanumeric_words, fold, measure_texts, read

# The classifier is fitted on at most this many labelled rows.
FITTED_ROWS = 20_000
TELLING = 4.5
PENALTY = 1e-5
_BITS = 20


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float


def _features(text: bytes | None) -> np.ndarray:
    """Hash buckets of the different words of a text."""
    return np.array(sorted({zlib.crc32(w) >> (32 - _BITS) for w in set(alphanumeric_words(text))}), np.int32)


def _risk_slopes(margin: np.ndarray, toxic: np.ndarray, prior: float) -> np.ndarray:
    """The slope of the non-negative risk in each text's margin, for the logistic loss."""
    chance = 1 / (1 + np.exp(-margin))
    known = prior * toxic / toxic.sum()
    clean = 1 / len(margin) - known  # all texts as clean, less what toxic ones among them cause
    if (clean * np.logaddexp(0, margin)).sum() < 0:  # only over-fitting gets here: step back
        return -clean * chance
    return known * (chance - 1) + clean * chance


def train(features: list[np.ndarray], toxic: np.ndarray, prior: float, steps: int = 300, rate: float = 0.05) -> ToxicityModel:
    """Fits a weight for each telling word by full-batch Adam steps.

    ``toxic`` marks the confirmed texts; their labels are used for nothing else, and all texts
    together serve as the unlabelled sample. A word is telling if three texts hold it and its share
    among the confirmed texts is ``TELLING`` standard errors away from its share among all.
    """
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    buckets, columns, counts = np.unique(np.concatenate(features), return_inverse=True, return_counts=True)
    share = counts / len(features)
    gap = np.bincount(columns, toxic[rows].astype(float), len(buckets)) / toxic.sum() - share
    telling = (counts >= 3) & (np.abs(gap) >= TELLING * np.sqrt(share * (1 - share) / toxic.sum()))
    kept = telling[columns]
    rows, columns, buckets = rows[kept], (np.cumsum(telling) - 1)[columns[kept]], buckets[telling]
    w, first, second = np.zeros((3, len(buckets) + 1))
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        slope = _risk_slopes(w[-1] + np.bincount(rows, w[columns], len(features)), toxic, prior)
        gradient = np.append(np.bincount(columns, slope[rows], len(buckets)) + PENALTY * w[:-1], slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        w = w - rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-6)
    weights = np.zeros(1 << _BITS, np.float32)
    weights[buckets] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FITTED_ROWS) -> ToxicityModel:
    """Trains on up to ``rows`` labelled documents, those with the smallest id hashes.

    Documents marked toxic are the confirmed examples; all of them together, with their labels
    hidden, are the unlabelled text, and the share marked toxic is the class prior. Texts of equal
    words count once. Without a toxic row, or with nothing else, every text is called clean.
    """
    picked = (
        labels.filter("doc_id is not null")
        .groupBy("doc_id")
        .agg((F.max(F.coalesce("toxic", F.lit(0))) == 1).alias("_toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    measure = lambda texts: ([_features(t).tobytes() for t in texts],)
    found = measure_texts(texts, ["doc_id", "_toxic"], "text", measure, "words binary").filter(F.length("words") > 0).collect()
    by_words: dict[bytes, bool] = {}
    for r in found:
        by_words[r.words] = by_words.get(r.words, False) or r._toxic
    toxic = np.array([by_words[w] for w in sorted(by_words)], bool)
    if not toxic.any() or toxic.all():
        return ToxicityModel(np.zeros(1 << _BITS, np.float32), -10.0)
    return train([np.frombuffer(w, np.int32) for w in sorted(by_words)], toxic, float(toxic.mean()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[Column | str]) -> DataFrame:
    """The ``keep`` columns of every row with ``score``, 0 to 1, of its whole text.

    Null and empty texts get the score of a text without known words. Only the text is looked at.
    """

    def measure(texts: list[bytes | None]) -> tuple[np.ndarray]:
        margins = [model.bias + float(model.weights[_features(t)].sum()) for t in texts]
        return (1 / (1 + np.exp(-np.clip(np.array(margins, float), -30, 30))),)

    return measure_texts(docs, keep, "text", measure, "score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths of the ids."""
    docs = read(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_toxicity(docs, read(spark, tables_dir, "labels").filter(~held_out))
    scored = score_toxicity(docs, model, ["doc_id", held_out.alias("held_out")])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
