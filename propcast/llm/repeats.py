"""Removal of passages that an earlier document already has."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propcast.llm.words import Texts, hash_spans, runs_of, slices, word_spans
from propcast.session import read_table

SEED = 5  # words of the runs that are looked up before whole windows are
BLOCK_BYTES = 16 << 20  # text in a reference block
LAST = np.iinfo(np.int64).max


def _windows(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows that lie within one text: place, text, hash, and the smallest hash of the seeds in it."""
    starts, ends, first = word_spans(texts)
    words = hash_spans(texts.data, starts, ends)
    if len(words) < size:
        return (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    seed = min(SEED, size)
    least = runs_of(words, seed)
    width, reach = size - seed + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    at = np.flatnonzero(owner[: len(words) - size + 1] == owner[size - 1 :])
    return at, owner[at], runs_of(words, size)[at], least[at]


def _ids(table: pa.Table) -> np.ndarray:
    return table["doc_id"].fill_null(LAST).to_numpy()


def _ends_by_key(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key with its smallest doc, and once more with its largest if that is another."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    opens = np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
    closes = np.r_[keys[1:] != keys[:-1], True][: len(keys)]
    low, high = np.flatnonzero(opens), np.flatnonzero(closes)
    high = high[docs[high] != docs[low]]
    return np.r_[keys[low], keys[high]], np.r_[docs[low], docs[high]]


def _packed(block: int, buckets: int, keys: np.ndarray, docs: np.ndarray) -> pa.Table:
    """One row for each bucket of the index that some of the keys belong to. docs may be empty."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
    rows = [(b, order[x:y]) for b, (x, y) in enumerate(zip(cuts, cuts[1:], strict=False)) if y > x]
    return pa.table(
        {
            "bucket": pa.array([b for b, _ in rows], pa.int64()),
            "block": pa.array([block] * len(rows), pa.int64()),
            "keys": pa.array([keys[x].tobytes() for _, x in rows], pa.binary()),
            "docs": pa.array([docs[x].tobytes() if len(docs) else b"" for _, x in rows], pa.binary()),
        }
    )


PACKED = "bucket long, block long, keys binary, docs binary"


def _seeds(size: int, buckets: int):
    """The seeds of a block, twice if two of its documents have them."""

    def run(table: pa.Table) -> pa.Table:
        ids, found = _ids(table), [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for texts in slices(table["text"]):
            _, owner, _, least = _windows(texts, size)
            new = np.r_[True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])][: len(least)]
            found.append((least[new], ids[owner[new] + texts.first]))
        keys, _ = _ends_by_key(*(np.concatenate(x) for x in zip(*found, strict=True)))
        return _packed(table["block"][0].as_py(), buckets, keys, np.zeros(0, np.int64))

    return run


def _unpacked(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), dtype)


def _repeated(table: pa.Table) -> pa.Table:
    """For each block the keys of this bucket that more than one document has, and the first document that does."""
    keys, docs = _unpacked(table, "keys", np.uint64), _unpacked(table, "docs", np.int64)
    if not len(docs):
        docs = np.zeros(len(keys), np.int64)
    times = [len(x) // 8 for x in table["keys"].to_pylist()]
    order = np.lexsort((docs, keys))
    opens = np.r_[True, keys[order][1:] != keys[order][:-1]]
    group = np.cumsum(opens) - 1
    several, first = np.bincount(group) > 1, docs[order][opens]
    shared, least = np.empty(len(keys), bool), np.empty(len(keys), np.int64)
    shared[order], least[order] = several[group], first[group]
    cuts = np.r_[0, np.cumsum(times)].tolist()
    parts = [x + np.flatnonzero(shared[x:y]) for x, y in zip(cuts, cuts[1:], strict=False)]
    return pa.table(
        {
            "bucket": table["bucket"],
            "block": table["block"],
            "keys": pa.array([keys[x].tobytes() for x in parts], pa.binary()),
            "docs": pa.array([least[x].tobytes() for x in parts], pa.binary()),
        }
    )


class Index:
    """Look-up of many keys among few."""

    def __init__(self, table: pa.Table) -> None:
        self.keys, places = np.unique(_unpacked(table, "keys", np.uint64), return_index=True)
        self.docs = _unpacked(table, "docs", np.int64)[places]
        self.mask = np.uint64((1 << max(10, int(len(self.keys)).bit_length() + 3)) - 1)
        self.likely = np.zeros(int(self.mask) + 1, bool)
        self.likely[self.keys & self.mask] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the keys that are there, and the documents noted for them."""
        at = np.flatnonzero(self.likely[keys & self.mask])
        place = np.searchsorted(self.keys, keys[at])
        place[place == len(self.keys)] = 0
        there = self.keys[place] == keys[at] if len(self.keys) else np.zeros(0, bool)
        return at[there], self.docs[place[there]]


def _candidates(size: int, buckets: int):
    """The windows of a block whose seed another document has too."""

    def run(table: pa.Table, seeds: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _packed(0, buckets, np.zeros(0, np.uint64), np.zeros(0, np.int64))
        ids, index, found = _ids(table), Index(seeds), [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for texts in slices(table["text"]):
            _, owner, hashes, least = _windows(texts, size)
            at, _ = index.find(least)
            found.append((hashes[at], ids[owner[at] + texts.first]))
        keys, docs = _ends_by_key(*(np.concatenate(x) for x in zip(*found, strict=True)))
        return _packed(table["block"][0].as_py(), buckets, keys, docs)

    return run


def _cut(size: int):
    """The texts of a block without the factors that earlier documents have."""

    def run(table: pa.Table, known: pa.Table) -> pa.Table:
        ids, index = _ids(table), Index(known)
        total, gone, kept = [], [], []
        for texts in slices(table["text"]):
            at, owner, hashes, _ = _windows(texts, size)
            hit, first = index.find(hashes)
            hit = hit[first < ids[owner[hit] + texts.first]]
            starts, _, begins = word_spans(texts)
            edge = np.zeros(len(starts) + 1, np.int64)
            for a, b in factors(at[hit], size):
                edge[a] += 1
                edge[b] -= 1
            keep = np.cumsum(edge[:-1]) == 0
            data, cuts = texts.data.tobytes(), texts.offsets.tolist()
            for i, (a, b) in enumerate(zip(begins.tolist(), begins[1:].tolist(), strict=False)):
                words, mask = data[cuts[i] : cuts[i + 1]].split(), keep[a:b]
                left = int(mask.sum())
                kept.append(b" ".join(words if left == b - a else compress(words, mask.tolist())))
                total.append(b - a)
                gone.append(b - a - left)
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_words": pa.array(total, pa.int64()),
                "n_removed": pa.array(gone, pa.int64()),
                "text": pa.array(kept, pa.binary()).cast(pa.string()),
            }
        )

    return run


def factors(windows: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Greedy parse: the longest stretches of words all of whose windows are known, from ascending window places.

    Two stretches can overlap at their ends, where each window is known but not the one across both.
    """
    if not len(windows):
        return []
    breaks = np.flatnonzero(np.diff(windows) > 1)
    first, last = np.r_[windows[0], windows[breaks + 1]], np.r_[windows[breaks], windows[-1]]
    return list(zip(first.tolist(), (last + size).tolist(), strict=True))


def without_repeats(docs: DataFrame, size: int = 13) -> DataFrame:
    """Cut every passage of size words or more that also stands in a document with a smaller doc_id.

    Returns doc_id, n_words, n_removed and text, the kept words joined by one space, for every row.
    What is cut depends on the input alone, not on what other cuts leave. Null texts are empty. Rows
    with the same doc_id don't count as repeats of each other; rows without one come after all others.

    Documents are dealt into reference blocks, and all blocks share one index of word runs, itself cut
    into buckets. Each text is parsed into factors, the longest stretches that the index knows. To keep
    the index small, a block first asks which of its seeds (the smallest hash of SEED words in each
    window) others have, then sends whole windows for these only. A block sends a key at most twice,
    so passages that many documents share make no large groups. Keys are 64-bit hashes.
    """
    shuffles = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    length = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(shuffles, length // BLOCK_BYTES)
    dealt = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), "doc_id", "text")
    by_block = lambda frame: frame.groupBy("block")
    seeds = by_block(dealt).applyInArrow(_seeds(size, blocks), PACKED)
    seeds = seeds.groupBy("bucket").applyInArrow(_repeated, PACKED)
    windows = by_block(dealt).cogroup(by_block(seeds)).applyInArrow(_candidates(size, blocks), PACKED)
    windows = windows.groupBy("bucket").applyInArrow(_repeated, PACKED)
    return (
        by_block(dealt)
        .cogroup(by_block(windows))
        .applyInArrow(_cut(size), "doc_id long, n_words long, n_removed long, text string")
    )


def first_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document when passages of 13 words or more stay only where they stand first."""
    kept = without_repeats(read_table(spark, data_dir, "documents"), 13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
