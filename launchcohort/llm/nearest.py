"""Nearest neighbours by randomly rotated one-bit codes.

The index holds, for every vector, one bit for each dimension: the signs of its offset from the
centre after a random rotation, with the offset's length and its alignment with those signs. From
these an inner product is estimated with a known error, and so a lower bound for each distance.
Only vectors whose lower bound reaches the best distances found so far are measured exactly.

The index is dealt into even parts once and then stays in place. Queries are sent to all of its tasks in
blocks of bounded size; a task reads its part in batches, keeps the best few of each query, and hands only
those to the final ranking.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from launchcohort.llm.corpus import read, staged

NEIGHBOURS = 10
VECTORS_PER_PART = 65536
# About this many queries are sent to every task at a time (8 MB of vectors with 128 components).
QUERIES_PER_BLOCK = 16384
# Queries of a block that are estimated together.
_TOGETHER = 128
# Half width of the error bounds in standard errors of the estimated inner product.
BOUND = 3.0
_SEED = 20


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared.

    Left out are rows with a null id and vectors that are null, empty, zero, or hold a null, NaN or
    infinite component.
    """
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<float>").alias("vector"))
    return rows.filter(F.col("id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))


def _rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng(_SEED).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1).astype(np.float64)


def build_index(vectors: DataFrame) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """Codes of all rows of :func:`usable_vectors` (bits, offset length, alignment) and the centres.

    The centre is the mean of all vectors of the same length.
    """
    means = vectors.groupBy(F.size("vector").alias("size")).agg(Summarizer.mean(array_to_vector("vector")).alias("mean"), F.count("*").alias("n"))
    means = means.collect()  # one row for each vector length
    centres = {r["size"]: r["mean"].toArray() for r in means}
    parts = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-sum(r["n"] for r in means) // VECTORS_PER_PART))
    schema = "id bigint, vector array<float>, size int, bits binary, length double, alignment double"

    def encode(batches):
        rotations = {n: _rotation(n) for n in centres}
        for batch in batches:
            table = pa.Table.from_batches([batch])
            sizes = table.column("size").to_numpy()
            for n in np.unique(sizes):
                part = table.filter(pa.array(sizes == n))
                offset = (_matrix(part.column("vector")) - centres[n]) @ rotations[n]
                length = np.linalg.norm(offset, axis=1)
                total = np.abs(offset).sum(axis=1)
                alignment = np.divide(total, length * np.sqrt(n), out=np.ones(len(total)), where=length > 0)
                bits = [row.tobytes() for row in np.packbits(offset > 0, axis=1)]
                made = [pa.array(bits, pa.binary()), pa.array(length), pa.array(alignment)]
                whole = part.combine_chunks()
                yield from pa.table([*whole.columns, *made], names=[*whole.column_names, "bits", "length", "alignment"]).to_batches()

    rows = vectors.select(F.col("id").cast("bigint"), "vector", F.size("vector").alias("size")).repartition(parts, "id")
    return rows.mapInArrow(encode, schema).select(*[c.split()[0] for c in schema.split(", ")]), centres


class _Asked:
    """Queries of one vector length, with the best neighbours that a task has found for them so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, centre: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.offset = (vectors - centre) @ _rotation(len(centre))
        self.reach = np.linalg.norm(self.offset, axis=1)
        self.found = [(np.empty(0, np.int64), np.empty(0))] * len(ids)

    def meet(self, index: pa.Table) -> None:
        """Compares every query with a batch of the index."""
        ids, x = index.column("id").to_numpy(), _matrix(index.column("vector"))
        n = x.shape[1]
        length, alignment = (index.column(c).to_numpy()[:, None] for c in ("length", "alignment"))
        packed = np.frombuffer(b"".join(index.column("bits").to_pylist()), np.uint8).reshape(len(ids), -1)
        signs = (np.unpackbits(packed, axis=1, count=n).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(n))
        error = BOUND * np.sqrt(np.maximum(0, 1 - alignment**2) / max(1, n - 1)) / alignment
        for start in range(0, len(self.ids), _TOGETHER):
            some = slice(start, start + _TOGETHER)
            squared = length**2 + self.reach[some] ** 2 - 2 * length * (signs @ self.offset[some].T.astype(np.float32) / alignment)
            lower = squared - 2 * length * self.reach[some] * error
            own = ids[:, None] == self.ids[some]
            squared[own] = lower[own] = np.inf
            for q, (estimates, bounds) in enumerate(zip(squared.T, lower.T), start):
                self._keep(q, ids, x, estimates, bounds)

    def _keep(self, q: int, ids: np.ndarray, x: np.ndarray, estimates: np.ndarray, bounds: np.ndarray) -> None:
        distance = lambda rows: np.sqrt(((x[rows] - self.vectors[q]) ** 2).sum(axis=1))
        known, best = self.found[q]
        limit = best[-1] if len(best) == self.k else np.inf
        if limit == np.inf and len(ids) > self.k:
            likely = np.argpartition(estimates, self.k - 1)[: self.k]
            if np.isfinite(estimates[likely]).all():
                limit = distance(likely).max()
        rows = np.flatnonzero((bounds <= limit**2 * (1 + 1e-5)) & (bounds < np.inf))
        if len(rows):
            known, best = np.concatenate([known, ids[rows]]), np.concatenate([best, distance(rows)])
            order = np.lexsort((known, best))[: self.k]
            self.found[q] = known[order], best[order]


def _search(codes: DataFrame, queries: pa.Table, centres: dict[int, np.ndarray], k: int) -> DataFrame:
    """The ``k`` best neighbours in each part of the index for a block of queries."""
    sizes = queries.column("size").to_numpy()
    blocks = {int(n): queries.filter(pa.array(sizes == n)) for n in np.unique(sizes)}
    vectors = {n: (part.column("id").to_numpy(), _matrix(part.column("vector")).astype(np.float32)) for n, part in blocks.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = {n: _Asked(ids, v.astype(np.float64), centres[n], k) for n, (ids, v) in vectors.items() if n in centres}
        for batch in batches:
            table = pa.Table.from_batches([batch])
            lengths = table.column("size").to_numpy()
            for n in np.unique(lengths):
                if n in asked:
                    asked[n].meet(table.filter(pa.array(lengths == n)))
        for one in asked.values():
            counts = [len(ids) for ids, _ in one.found]
            columns = [np.repeat(one.ids, counts), *map(np.concatenate, zip(*one.found))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "neighbour_id", "score"])

    return codes.mapInArrow(run, "query_id bigint, neighbour_id bigint, score double")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, by Euclidean distance.

    Returns query_id, rank (from 1), neighbour_id and score, the distance in double precision. Ties go
    to the smaller id. A query never finds rows of its own id, and only finds vectors of its own
    length; with fewer than ``k`` others it gets them all. Rows that can't be compared (see
    :func:`usable_vectors`) take no part, so an empty or unusable table gives no rows. Ids are whole numbers.
    """
    codes, centres = build_index(usable_vectors(vectors, id_column, vector_column))
    codes = staged(codes, "vector-index")
    asked = usable_vectors(queries, id_column, vector_column)
    asked = staged(asked.select(F.col("id").cast("bigint"), "vector", F.size("vector").alias("size")), "queries")
    blocks = max(1, -(-asked.count() // QUERIES_PER_BLOCK))
    block = F.pmod(F.xxhash64("id", F.lit(7)), F.lit(blocks))
    order = Window.partitionBy("query_id").orderBy("score", "neighbour_id")
    found = []
    for i in range(blocks):
        near = _search(codes, asked.filter(block == i).toArrow(), centres, k)
        found.append(staged(near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k), "neighbours"))
    return reduce(DataFrame.unionByName, found).select("query_id", "rank", "neighbour_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all others."""
    vectors = read(spark, tables_dir, "embeddings")
    near = nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
    return near.select("query_id", "rank", F.col("neighbour_id").alias("vec_id"), "score")
