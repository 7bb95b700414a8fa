"""Counts the word pieces of whole texts without building the pieces.

A word is split greedily: the longest piece of the vocabulary that starts it, then the longest that
continues it, and so on. The vocabulary is a trie. Where the next byte has no branch, a failure link
leads to the branch that the greedy split would be in, and a number stored with the link says how
many pieces were completed on the way. Each byte of a word is so read once.
"""

from __future__ import annotations

import base64
import os
import re
from collections import deque
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from launchcohort.llm.corpus import measure_texts, read

# Counts of this many different words are remembered in a task, if they have at most so many bytes.
REMEMBERED_WORDS = 200_000
REMEMBERED_BYTES = 64
# Runs of letters, digits and non-ASCII characters; any other visible character is a word.
_WORDS = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[!-/:-@\[-`{-~]")


def ranked_pieces(path: str) -> list[bytes]:
    """The pieces of a vocabulary file with a base64 piece and its rank in each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class PieceCounter(dict):
    """Number of pieces by word (bytes); words that aren't known yet are counted and remembered.

    Pieces with a leading space start a word, all others continue one. A word that the vocabulary
    can't spell is one unknown piece.
    """

    def __init__(self, pieces: Iterable[bytes]) -> None:
        super().__init__()
        # Nodes 0 and 1: nothing read yet at the start of a word, and after a complete piece.
        self.branch: list[dict[int, int]] = [{}, {}]
        self.fail: list[int] = [-1, -1]
        self.done: list[int] = [0, 0]
        ends = set()
        for piece in pieces:
            node = 0 if piece[:1] == b" " else 1
            for byte in piece:
                if byte not in self.branch[node]:
                    self.branch[node][byte] = len(self.branch)
                    self.branch.append({})
                node = self.branch[node][byte]
            ends.add(node)
        self.fail += [-1] * (len(self.branch) - 2)
        self.done += [0] * (len(self.branch) - 2)
        waiting = deque([0, 1])
        while waiting:  # by depth, so the shorter strings that links lead to are ready
            parent = waiting.popleft()
            for byte, node in self.branch[parent].items():
                waiting.append(node)
                if node in ends:
                    self.fail[node], self.done[node] = 1, 1
                else:
                    at, count = self.fail[parent], self.done[parent]
                    while at >= 0 and byte not in self.branch[at]:
                        at, count = self.fail[at], count + self.done[at]
                    if at >= 0:
                        self.fail[node], self.done[node] = self.branch[at][byte], count

    def __missing__(self, word: bytes) -> int:
        if len(word) > REMEMBERED_BYTES:
            return self.count(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = count = self.count(word)
        return count

    def count(self, word: bytes) -> int:
        branch, fail, done = self.branch, self.fail, self.done
        node = count = 0
        for byte in b" " + word:
            while (following := branch[node].get(byte)) is None:
                count += done[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = following
        while node != 1:
            count += done[node]
            node = fail[node]
            if node < 0:
                return 1
        return count


def count_pieces(docs: DataFrame, pieces: Iterable[bytes], id_column: str = "doc_id") -> DataFrame:
    """Each document's id with ``n_words`` and ``n_pieces`` of its whole text.

    Null and empty texts, and texts of nothing but white space, have none. Repeated rows are each
    counted; columns other than the id and ``text`` are ignored. The vocabulary travels to every task.
    """
    counter = PieceCounter(pieces)

    def measure(texts: list[bytes | None]) -> tuple[list[int], list[int]]:
        words = [_WORDS.findall(t or b"") for t in texts]
        return [len(w) for w in words], [sum(map(counter.__getitem__, w)) for w in words]

    return measure_texts(docs, [id_column], "text", measure, "n_words bigint, n_pieces bigint")


def document_pieces(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Word-piece counts of all documents; ``vocabulary`` is a file in the folder TOKENIZER_DIR by default."""
    if not vocabulary and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a vocabulary file, or set TOKENIZER_DIR to the folder that holds byte_bpe_50k.tiktoken")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_pieces(read(spark, tables_dir, "documents"), ranked_pieces(path))
