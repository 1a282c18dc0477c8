"""Hard negatives: vectors of another label that lie nearly as close to an anchor as one of its own label."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propcast.llm.search import pairings

SCALE = 256  # steps of a component of 1
STAGES = 6  # codes of a vector; each one codes what the ones before it left over
PLANES = 8  # bits of an anchor's component
SHARD_ROWS = 8192
PART_ANCHORS = 1 << 16  # anchors that a shard answers at a time
SEED = 3


def rotations(width: int) -> np.ndarray:
    """One random rotation for each code."""
    rng = np.random.default_rng(SEED)
    return np.stack([np.linalg.qr(rng.normal(size=(width, width)))[0] for _ in range(STAGES)])


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as columns of 64-bit words."""
    bits = np.packbits(bits, axis=1)
    return np.ascontiguousarray(np.ascontiguousarray(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8)))).view(np.uint64).T)


def ones(words: np.ndarray) -> np.ndarray:
    """The number of set bits in each column."""
    return sum(np.bitwise_count(word).astype(np.int32) for word in words)


class Codes:
    """Integer vectors with codes that tell between which bounds an inner product lies.

    A code is the signs of a rotated vector: a unit vector b along which the vector reaches by its
    alignment a. What is left over is coded again under another rotation. The inner product with q is
    then the sum of a times (b, q) over the codes, and a remainder, which by the Cauchy-Schwarz
    inequality is at most the product of the lengths of what is left over and of q without its part along b.
    """

    def __init__(self, vectors: np.ndarray, turns: np.ndarray) -> None:
        self.vectors, self.turns, self.codes = vectors, turns, []
        left, root = vectors.astype(np.float64), np.sqrt(vectors.shape[1])
        for turn in turns:
            rotated = left @ turn
            along = np.abs(rotated).sum(1) / root
            words = packed(rotated > 0)
            left = left - (along / root)[:, None] * (np.where(rotated > 0, 1.0, -1.0) @ turn.T)
            self.codes.append((words, ones(words), along, np.sqrt((left**2).sum(1))))

    def bounds(self, query: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """After each code, the least and the greatest that the inner product of each row with an anchor can be.

        (b, q) comes from counting bits, with the components of q rounded to one of 2 ** PLANES levels.
        """
        length, width, out = float(query @ query), len(query), []
        known, slack = np.zeros(len(self.vectors)), np.zeros(len(self.vectors))
        for turn, (words, set_bits, along, left) in zip(self.turns, self.codes, strict=True):
            rotated = query @ turn
            low = rotated.min()
            step = (rotated.max() - low) / ((1 << PLANES) - 1) or 1.0
            levels = np.rint((rotated - low) / step).astype(np.int64)
            planes = packed((levels >> np.arange(PLANES)[:, None] & 1).astype(bool))
            total = sum(ones(words & plane[:, None]) << i for i, plane in enumerate(planes.T))
            b = (low * (2 * set_bits - width) + step * (2 * total - levels.sum())) / np.sqrt(width)
            error = np.sqrt(width) * step / 2
            known, slack = known + along * b, slack + along * error
            across = np.sqrt(np.maximum(length - np.maximum(np.abs(b) - error, 0) ** 2, 0))
            reach = slack + left * across + 1e-6 * (1 + np.abs(known))
            out.append((known - reach, known + reach))
        return out

    def best(
        self, query: np.ndarray, bounds: list, rows: np.ndarray, ids: np.ndarray, k: int, least: float, most: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """The k rows with the largest inner product between two limits, smaller ids first where equal, and these products.

        After each code only rows stay whose bounds allow it: those that can lie between the limits, and
        reach as far as k others that surely do. The rest is scored.
        """
        for low, high in bounds:
            low, high = low[rows], high[rows]
            keep, sure = (high >= least) & (low <= most), low[(low >= least) & (high <= most)]
            if len(sure) >= k:
                keep &= high >= np.partition(sure, len(sure) - k)[len(sure) - k]
            rows = rows[keep]
        score = self.vectors[rows] @ query.astype(np.int64)
        inside = (score >= least) & (score <= most)
        rows, score = rows[inside], score[inside]
        order = np.lexsort((ids[rows], -score))[:k]
        return rows[order], score[order]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), np.int64)
    for i, vector in enumerate(column.to_numpy()):
        out[i, : len(vector)] = vector
    return out


def _by_shard(turns: np.ndarray, search: Callable, names: list[str]):
    """Let every anchor of a part search the rows of a shard."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [[] for _ in names]
        if rows.num_rows and anchors.num_rows:
            codes = Codes(_matrix(rows["vector"], turns.shape[1]), turns)
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            same = {x: np.flatnonzero(labels == x) for x in np.unique(labels).tolist()}
            none = np.zeros(0, np.int64)
            vectors = _matrix(anchors["vector"], turns.shape[1])
            for anchor, vector in zip(anchors.drop_columns(["vector"]).to_pylist(), vectors, strict=True):
                own = same.get(anchor["label"], none)
                for columns in search(codes, ids, labels, own, anchor, vector.astype(np.float64)):
                    for out, column in zip(found, columns, strict=True):
                        out.append(column)
        return pa.table({n: np.concatenate(x) if x else np.zeros(0, np.int64) for n, x in zip(names, found, strict=True)})

    return run


def _positives(k: int):
    def search(codes, ids, labels, own, anchor, vector):
        rows, score = codes.best(vector, codes.bounds(vector), own[ids[own] != anchor["id"]], ids, k, -np.inf, np.inf)
        yield np.full(len(rows), anchor["id"]), ids[rows], score

    return search


def _negatives(k: int, least: int, most: int):
    def search(codes, ids, labels, own, anchor, vector):
        others, bounds = np.flatnonzero(labels != anchor["label"]), codes.bounds(vector)
        for positive in anchor["positives"]:
            score = positive["score"]
            if score >= 0:
                rows, scores = codes.best(vector, bounds, others, ids, k, -(-least * score // 100), most * score // 100)
                yield (*(np.full(len(rows), x) for x in (anchor["id"], positive["id"], score)), ids[rows], scores)

    return search


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels that aren't too near.

    Both frames have vec_id, embedding and label, an integer. Components count as whole 256ths, rounded down, and
    nearness is the inner product, which is exact; of equal ones the smaller vec_id comes first. A negative has
    least to most percent of the positive's score, so positives with negative scores have none. Returns anchor_id,
    positive_id, rank from 1, negative_id, positive_score and negative_score. Rows with a null id or label, or with
    a null vector or null or non-finite components take no part. Shorter vectors count as filled up with zeros.

    Rows are dealt into shards. Each answers all anchors, part by part, first with positives and then, when these
    are merged, with negatives, so that no group grows with the table.
    """
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    def usable(frame: DataFrame) -> DataFrame:
        whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
        kept = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~F.exists("embedding", odd)
        return frame.where(kept).select(F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))

    def best(found: DataFrame, keys: list[str], other: str, score: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    rows, asked = usable(vectors), usable(anchors)
    (count, longest), (queries, width) = (x.agg(F.count("*"), F.max(F.size("vector"))).first() for x in (rows, asked))
    turns = rotations(max(1, longest or 0, width or 0))
    pairs = pairings(count // SHARD_ROWS + 1, queries // PART_ANCHORS + 1)
    shards = pairs(rows, "id", "shard")

    names = ["anchor_id", "positive_id", "positive_score"]
    near = shards.cogroup(pairs(asked, "id", "part")).applyInArrow(
        _by_shard(turns, _positives(positives), names), ", ".join(f"{n} long" for n in names)
    )
    near = best(near, ["anchor_id"], "positive_id", "positive_score", positives)
    each = near.groupBy("anchor_id").agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    asked = asked.join(each, F.col("id") == F.col("anchor_id")).drop("anchor_id")

    names += ["negative_id", "negative_score"]
    found = shards.cogroup(pairs(asked, "id", "part")).applyInArrow(
        _by_shard(turns, _negatives(negatives, least, most), names), ", ".join(f"{n} long" for n in names)
    )
    return best(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
