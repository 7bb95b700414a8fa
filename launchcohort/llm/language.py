"""Language identification in two steps: the family first, then the language within it.

A text is a vector of square roots of its letter-trigram frequencies (hashed). Linear support
vector machines, one for each pair of classes, vote first on the language family and then,
within that family, on the language, so closely related languages are told apart by machines that
saw nothing else. The machines are fitted with numpy on a bounded number of texts per language.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from launchcohort.llm.corpus import fold, measure_texts, read

# ISO 639-1 codes by language family; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nl nn no sv yi",
    "romance": "an ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt ug uz",
    "semitic": "am ar he mt",
    "indo-aryan": "bn gu hi mr ne pa sd si ur",
    "dravidian": "kn ml ta te",
    "celtic": "br cy ga gd",
    "baltic": "lt lv",
}
# At most this many texts of each language are fitted on, and of all languages together.
TEXTS_PER_LANGUAGE = 500
TEXTS_IN_ALL = 20_000
UNDETERMINED = "und"
_BUCKETS = 4096
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def _family(language: str) -> str:
    return next((f for f, codes in FAMILIES.items() if language.split("-")[0] in codes.split()), language)


def has_letter(text: bytes | None) -> bool:
    return bool(text) and bool(_ASCII_LETTER.search(text) or any(map(str.isalpha, text.decode("utf-8", "ignore"))))


def _profile(text: bytes | None) -> np.ndarray:
    letters = np.frombuffer(b" " + b" ".join((text or b"").translate(_LETTERS).split()) + b" ", np.uint8).astype(np.uint32)
    if len(letters) < 3:
        return np.zeros(_BUCKETS, np.float32)
    trigrams = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(2654435761) >> np.uint32(20)
    counts = np.bincount(trigrams, minlength=_BUCKETS)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def _machine(x: np.ndarray, y: np.ndarray, steps: int = 150, penalty: float = 1e-4) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, classes weighted equally.

    Full-batch accelerated gradient steps from zero, so the same texts give the same machine.
    """
    share = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum()).astype(np.float32)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    w, ahead = np.zeros((2, x.shape[1]), np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - np.float32(0.25) * (np.float32(penalty) * ahead - 2 * (share * slack * y) @ x)
        ahead = new + np.float32(step / (step + 3)) * (new - w)
        w = new
    return w


class LanguageModel:
    """Pairwise machines for the families and for the languages within each family."""

    def __init__(self, profiles: np.ndarray, languages: np.ndarray) -> None:
        members: dict[str, list[str]] = {}
        for language in sorted(set(languages)):
            members.setdefault(_family(language), []).append(language)
        families = np.array([_family(x) for x in languages])
        self.members = members
        self.top = self._pairs(profiles, families, sorted(members))
        self.within = {f: self._pairs(profiles, languages, x) for f, x in members.items()}

    @staticmethod
    def _pairs(x: np.ndarray, labels: np.ndarray, classes: list[str]) -> tuple[list[str], list[tuple[int, int]], np.ndarray]:
        pairs = list(combinations(range(len(classes)), 2))
        machines = []
        for a, b in pairs:
            rows = np.isin(labels, [classes[a], classes[b]])
            machines.append(_machine(x[rows], np.where(labels[rows] == classes[a], 1, -1).astype(np.float32)))
        return classes, pairs, np.array(machines).reshape(len(pairs), x.shape[1] + 1)

    @staticmethod
    def _vote(x: np.ndarray, model) -> tuple[np.ndarray, np.ndarray]:
        """The class with most pairwise wins (ties: larger margins) and its mean win probability."""
        classes, pairs, machines = model
        if not pairs:
            return np.zeros(len(x), int), np.ones(len(x))
        chance = 1 / (1 + np.exp(-4 * np.clip(x @ machines[:, :-1].T + machines[:, -1], -20, 20)))
        wins, total = np.zeros((2, len(x), len(classes)))
        for k, (a, b) in enumerate(pairs):
            for side, p in ((a, chance[:, k]), (b, 1 - chance[:, k])):
                wins[:, side] += p >= 0.5
                total[:, side] += p / (len(classes) - 1)
        best = np.argmax(wins + total / 2, axis=1)
        return best, total[np.arange(len(x)), best]

    def predict(self, profiles: np.ndarray) -> tuple[list[str], np.ndarray]:
        family, score = self._vote(profiles, self.top)
        named = np.empty(len(profiles), object)
        for i, f in enumerate(self.top[0]):
            rows = np.flatnonzero(family == i)
            if len(rows):
                language, chance = self._vote(profiles[rows], self.within[f])
                named[rows] = np.array(self.members[f], object)[language]
                score[rows] *= chance
        return named.tolist(), score


def fit_languages(docs: DataFrame, label: str = "lang", texts_per_language: int = TEXTS_PER_LANGUAGE, texts_in_all: int = TEXTS_IN_ALL) -> LanguageModel | None:
    """Fits the machines on up to ``texts_per_language`` texts of each value of ``label``.

    With many languages each has an equal share of ``texts_in_all`` (at least one text), as the machines are fitted
    in one place. The texts with the smallest hashes are taken, so reruns agree. Rows without a label or
    without a letter in their text teach nothing; None when no row is left.
    """
    usable = docs.select("text", F.col(label).alias("_label")).filter("text is not null and _label is not null")
    languages = docs.select(label).distinct().count()
    most = max(1, min(texts_per_language, texts_in_all // max(1, languages)))
    # The smallest hashes of a language are those of its ranges of hashes, so no task sees all texts of a frequent one.
    picked = usable.select("_label", F.xxhash64("text").alias("_hash")).distinct()
    for part in (["_label", F.shiftrightunsigned("_hash", 58)], ["_label"]):
        rank = F.row_number().over(Window.partitionBy(*part).orderBy("_hash"))
        picked = picked.withColumn("_rank", rank).filter(F.col("_rank") <= most)
    texts = usable.withColumn("_hash", F.xxhash64("text")).join(F.broadcast(picked.drop("_rank")), ["_label", "_hash"])
    texts = texts.dropDuplicates(["_label", "_hash"])
    measure = lambda texts: ([_profile(t).tobytes() if has_letter(t) else None for t in texts],)
    rows = measure_texts(texts, ["_label", "_hash"], "text", measure, "profile binary").filter("profile is not null").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r._label, r._hash))
    return LanguageModel(np.stack([np.frombuffer(r.profile, np.float32) for r in rows]), np.array([r._label for r in rows], object))


def identify_languages(docs: DataFrame, model: LanguageModel | None, keep: list[Column | str]) -> DataFrame:
    """The ``keep`` columns of every row with ``lang_pred`` and ``score`` (0 to 1) of its whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every text without a model.
    Repeated rows get the same answer; other columns are never looked at.
    """

    def measure(texts: list[bytes | None]) -> tuple[list, list]:
        names: list[str] = [UNDETERMINED] * len(texts)
        scores = [0.0] * len(texts)
        known = [i for i, t in enumerate(texts) if model and has_letter(t)]
        if known:
            found, sure = model.predict(np.stack([_profile(texts[i]) for i in known]))
            for i, name, score in zip(known, found, sure.tolist()):
                names[i], scores[i] = name, score
        return names, scores

    return measure_texts(docs, keep, "text", measure, "lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 3) == 1
    return identify_languages(docs, fit_languages(docs.filter(~held_out)), ["doc_id", held_out.alias("held_out")])
