"""Finds short licence notices in documents, also with a few wrong characters.

A notice that may hold ``k`` errors is cut into ``k + 1`` seeds. Wherever the notice stands with no more
errors, at least one seed stands unchanged, so only the surroundings of exact seeds are searched with
the bounded-error matching of the ``regex`` library, which confirms the place and counts its errors.
"""

from __future__ import annotations

from dataclasses import dataclass

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchcohort.llm.corpus import alphanumeric_words, measure_texts, read

# Notices as lower-case words, with the licence they name.
NOTICES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc",
    "licensed under cc by": "cc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by nd": "cc-by-nd",
    "released into the public domain": "public-domain",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "isc license": "isc",
    "bsd license": "bsd",
    "zlib license": "zlib",
    "boost software license": "boost",
    "artistic license": "artistic",
    "python software foundation license": "psf",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "spdx license identifier mit": "mit",
    "spdx license identifier apache 2 0": "apache",
    "spdx license identifier gpl": "gpl",
    "spdx license identifier lgpl": "lgpl",
    "spdx license identifier agpl": "agpl",
    "spdx license identifier bsd": "bsd",
    "spdx license identifier isc": "isc",
    "spdx license identifier mpl 2 0": "mpl",
}
# The phrases whose exact places are counted.
PHRASES = ("mit license", "apache license", "general public license")
# One error is allowed for so many characters of a notice, and at least one.
CHARACTERS_PER_ERROR = 12
# Words of up to so many characters must be right: one change makes another word of them.
SHORT_WORD = 4
_FIELDS = "n_words bigint, places array<struct<notice:string,label:string,first_word:bigint,last_word:bigint,errors:int>>"


@dataclass
class Notice:
    """A notice with its seeds (each with its offset) and its bounded-error pattern."""

    text: str
    label: str

    def __post_init__(self) -> None:
        self.phrase = self.text.encode()
        self.errors = max(1, len(self.phrase) // CHARACTERS_PER_ERROR)
        cuts = [len(self.phrase) * i // (self.errors + 1) for i in range(self.errors + 2)]
        self.short = {w for w in self.phrase.split() if len(w) <= SHORT_WORD}
        self.seeds = [(a, self.phrase[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.pattern = rb"(?e)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(self.phrase, literal_spaces=True), self.errors)

    def windows(self, text: bytes) -> list[list[int]]:
        """Stretches of ``text`` around exact seeds, joined where they overlap."""
        found = []
        for offset, seed in self.seeds:
            at = text.find(seed)
            while at >= 0:
                found.append((at - offset - self.errors - 1, at - offset + len(self.phrase) + self.errors + 1))
                at = text.find(seed, at + 1)
        joined: list[list[int]] = []
        for a, b in sorted(found):
            if joined and a <= joined[-1][1]:
                joined[-1][1] = max(b, joined[-1][1])
            else:
                joined.append([max(0, a), b])
        return joined

    def places(self, text: bytes) -> list[tuple[int, int, int]]:
        """Start, end and errors of each place; ``text`` is words between single spaces."""
        found = []
        for a, b in self.windows(text):
            part = text[a:b]
            exact = part.find(b" " + self.phrase + b" ")
            clear = 0
            while clear < len(part):  # between exact places the rest is searched with errors
                stop = exact + 1 if exact >= 0 else len(part)
                for m in regex.finditer(self.pattern, part, pos=clear, endpos=stop, overlapped=True):
                    if self.short <= set(m[0].split()) and not (found and a + m.start() < found[-1][1]):
                        found.append((a + m.start(), a + m.end(), sum(m.fuzzy_counts)))
                if exact < 0:
                    break
                clear = exact + 1 + len(self.phrase)
                found.append((a + exact + 1, a + clear, 0))
                exact = part.find(b" " + self.phrase + b" ", clear)
        return found


def find_notices(docs: DataFrame, notices: dict[str, str] = NOTICES, id_column: str = "doc_id") -> DataFrame:
    """Where licence notices stand in each document.

    ``notices`` maps a notice (lower-case words) to its label. Returns each document's id, ``n_words``
    and ``places``: notice, label, first and last word (from 0) and errors (wrong, missing or extra
    characters) in order of position. Layout, case and punctuation don't matter. Null and empty texts have no
    words and no places; repeated rows are each searched; other columns are ignored.
    """
    known = [Notice(text, label) for text, label in notices.items()]

    def measure(texts: list[bytes | None]) -> tuple[list, list]:
        counts, places = [], []
        for raw in texts:
            words = alphanumeric_words(raw)
            text = b" " + b" ".join(words) + b" "
            found = sorted((*place, n.text, n.label) for n in known for place in n.places(text))
            # A place with errors gives way to one over the same words with fewer.
            found = [p for i, p in enumerate(found) if not p[2] or not any(o[2] < p[2] and o[0] < p[1] and p[0] < o[1] for o in found[max(0, i - len(known)) : i + len(known)])]
            own = []
            at = spaces = 0
            for start, end, errors, notice, label in found:
                spaces += text.count(b" ", at, start)
                at = start
                first = spaces - 1
                own.append({"notice": notice, "label": label, "first_word": first, "last_word": first + text.count(b" ", start, end), "errors": errors})
            counts.append(len(words))
            places.append(own)
        return counts, places

    return measure_texts(docs, [id_column], "text", measure, _FIELDS)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in each document, with the exact places of the three common phrases.

    ``score`` is the share of right characters in the best place, 0 without any.
    """
    exact = F.filter("places", lambda p: (p["errors"] == 0) & p["notice"].isin(*PHRASES))
    names = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(exact, lambda p: p["first_word"])
    right = F.transform("places", lambda p: 1 - p["errors"] / F.length(p["notice"]))
    return find_notices(read(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(exact).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        names(exact).alias("base_labels"),
        names(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(right), F.lit(0.0)).alias("score"),
    )
