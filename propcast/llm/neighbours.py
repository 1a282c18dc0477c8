"""Approximate nearest neighbours by multi-index hashing of learned binary codes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propcast.llm.search import pairings
from propcast.session import read_table

SAMPLE_ROWS = 10_000  # vectors that the codes are learned from
ROTATIONS = 4  # each gives a bit for every dimension
LEAST_CODES = 256  # distinct codes that a shard finds for a query at least,
SHARE = 20  # or one in so many of its codes if that is more
SHARD_ROWS = 8192
PART_QUERIES = 1 << 16  # queries that a shard answers at a time


def learned_codes(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projections whose signs are the bits of a code.

    Iterative quantization: rotate the centred vectors so that they lie close to the corners of a cube.
    """
    centre = sample.mean(0)
    vectors, rng, out = sample - centre, np.random.default_rng(1), []
    for _ in range(ROTATIONS):
        turn = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0]
        for _ in range(20):
            left, _, right = np.linalg.svd(vectors.T @ np.where(vectors @ turn > 0, 1.0, -1.0))
            turn = left @ right
        out.append(turn)
    return centre, np.concatenate(out, axis=1)


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(column), width))
    for i, vector in enumerate(column.to_numpy()):
        out[i, : len(vector)] = vector
    return out


class CodeIndex:
    """Codes whose bytes are indexed one by one.

    If two codes differ in r bits, then one of their m bytes differs in r // m bits at most. So all codes
    within a radius are among those that have a byte so close to the query's. With two flipped bits in a
    byte nearly every code is, and the rest of them is no longer worth leaving out.
    """

    def __init__(self, codes: np.ndarray) -> None:
        codes, self.rows = np.unique(codes, axis=0, return_inverse=True)
        self.rows, self.count, self.bytes = self.rows.ravel(), len(codes), codes.shape[1]
        self.words = whole_words(codes)
        self.order = np.argsort(codes, axis=0, kind="stable").T.ravel()
        times = np.stack([np.bincount(c, minlength=256) for c in codes.T])
        self.times, self.begins = times, (np.cumsum(times) - times.ravel()).reshape(times.shape)

    def probed(self, code: np.ndarray, flips: int) -> np.ndarray:
        """Codes with a byte that differs from the query's in so many bits at most."""
        if flips > 1:
            return np.arange(self.count)
        values = code[:, None] ^ np.array([0, *(1 << np.arange(8))][: 1 + 8 * flips], np.uint8)
        place = np.arange(self.bytes)[:, None], values
        times, begins = self.times[place].ravel(), self.begins[place].ravel()
        found = np.zeros(self.count, bool)
        found[self.order[np.repeat(begins - np.cumsum(times) + times, times) + np.arange(times.sum())]] = True
        return np.flatnonzero(found)

    def nearest(self, code: np.ndarray, least: int) -> np.ndarray:
        """Rows whose codes lie within the smallest radius that holds so many distinct codes."""
        least, word = min(least, self.count), whole_words(code[None])
        for flips in range(3):
            at = self.probed(code, flips)
            distance = np.bitwise_count(self.words[at] ^ word).sum(1, dtype=np.int64)
            if flips == 2 or (distance < self.bytes * (flips + 1)).sum() >= least:
                break
        near = np.zeros(self.count, bool)
        near[at[distance <= np.partition(distance, least - 1)[least - 1]]] = True
        return np.flatnonzero(near[self.rows])


def whole_words(codes: np.ndarray) -> np.ndarray:
    """Rows of bytes as rows of 64-bit words."""
    return np.ascontiguousarray(np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8)))).view(np.uint64)


def _search(centre: np.ndarray, turns: np.ndarray, k: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        if rows.num_rows:
            vectors, asked = (matrix(t["vector"], len(centre)) for t in (rows, queries))
            codes, own = (np.packbits((x - centre) @ turns > 0, axis=1) for x in (vectors, asked))
            index, ids = CodeIndex(codes), rows["id"].to_numpy()
            least = max(LEAST_CODES, index.count // SHARE)
            for query, vector, code in zip(queries["id"].to_numpy(), asked, own, strict=True):
                at = index.nearest(code, least)
                at = at[ids[at] != query]
                score = (vectors[at] * vector).sum(1)
                best = np.lexsort((ids[at], -score))[:k]
                for x, y in zip(out, (np.full(len(best), query), ids[at][best], score[best]), strict=True):
                    x.append(y)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, out), strict=True)))

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k vectors found with the largest inner product with each query, but for the query's own id.

    Both frames have vec_id and embedding. Returns query_id, rank from 1, vec_id and score, the inner
    product in double precision; of equal ones the smaller vec_id comes first. Vectors that are null,
    zero or hold null or non-finite components take no part, nor do rows without vec_id. Shorter vectors
    count as filled up with zeros. Other columns are ignored.

    Vectors are dealt into shards; each indexes its codes and answers all queries, part by part, with its best k.
    Nearness is judged by codes first, so a neighbour can be missed; scores are exact.
    """
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = lambda frame: frame.select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & ~F.exists("vector", odd) & F.exists("vector", lambda x: x != 0)
    )
    rows, asked = usable(vectors), usable(queries)
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()
    queries, longest = asked.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 1, longest or 1)
    centre, turns = learned_codes(matrix(sample["vector"], width) if count else np.zeros((1, width)))
    pairs = pairings(count // SHARD_ROWS + 1, queries // PART_QUERIES + 1)
    found = (
        pairs(rows, "id", "shard").cogroup(pairs(asked, "id", "part"))
        .applyInArrow(_search(centre, turns, k), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
