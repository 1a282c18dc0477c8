"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propcast.llm.tokens import encoder, token_ids
from propcast.session import read_table, settled

GROUP_PIECES = 20_000  # pieces packed by one task; the waste of a group is a few sequences


def _cut_up(tokenizer: str, end: int, length: int):
    """Each document's pieces of at most length tokens; only its first may be shorter."""

    def run(batches):
        for batch in batches:
            row, piece, start, size, crc = [], [], [], [], []
            for i, ids in enumerate(token_ids(batch["text"], tokenizer, True, end)):
                data, first = ids.astype("<u4").tobytes(), (len(ids) - 1) % length + 1
                a, b = 0, first
                while a < len(ids):
                    row.append(i)
                    piece.append((a - first) // length + 1 if a else 0)
                    start.append(a)
                    size.append(b - a)
                    crc.append(zlib.crc32(data[4 * a : 4 * b]))
                    a, b = b, b + length
            columns = [batch["doc_id"].take(pa.array(row, pa.int64())), pa.array(piece, pa.int32())]
            columns += [pa.array(x, pa.int64()) for x in (start, size, crc)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])
        encoder.cache_clear()  # workers live on, and later stages need the memory

    return run


def sum_of_squares(sizes: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, from the largest to the smallest.

    An item goes where the sum, over all gaps, of the squared number of open bins with that gap
    becomes smallest. This keeps bins of all gaps at hand, so that nearly all get filled. A new bin is
    opened only if the item fits in none.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    count = np.zeros(capacity + 1)  # open bins by gap
    closed = np.full(capacity + 1, np.inf)  # 0 where there is a bin with that gap
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    used = 0
    for i in np.argsort(-np.asarray(sizes), kind="stable").tolist():
        size = sizes[i]
        gap = size + int(np.argmin(count[: capacity - size + 1] - count[size:] + closed[size:]))
        if by_gap[gap]:
            place = by_gap[gap].pop()
            count[gap] -= 1
            if not by_gap[gap]:
                closed[gap] = np.inf
        else:
            place, gap, used = used, capacity, used + 1
        bins[i], offsets[i] = place, capacity - gap
        left = gap - size
        if left:
            by_gap[left].append(place)
            count[left] += 1
            closed[left] = 0
    return bins, offsets


def _packed(length: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("doc_id", "piece", "ids_crc32")])
        bins, offsets = sum_of_squares(table["length"].to_pylist(), length)
        table = table.append_column("sequence_id", pa.array(bins + (table["group"][0].as_py() << 32)))
        return table.append_column("offset", pa.array(offsets)).drop_columns("group")

    return run


def packed_sequences(docs: DataFrame, tokenizer: str, end: int = 2, length: int = 1024) -> DataFrame:
    """Pack the token ids of all texts into sequences of at most length tokens.

    tokenizer is the file of a byte-level tokenizer; the id end closes each document. Null texts are
    empty. Returns a row for each piece: doc_id, piece, start (ids of the document before it), length,
    ids_crc32, sequence_id and offset, its place in the sequence, without gaps. Documents longer than a
    sequence are cut; others stay whole. Rows with equal or no doc_id are packed like any others.
    """
    pieces = settled(
        docs.select("doc_id", "text").mapInArrow(
            _cut_up(tokenizer, end, length), "doc_id long, piece int, start long, length long, ids_crc32 long"
        )
    )
    groups = pieces.count() // GROUP_PIECES + 1
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return (
        pieces.withColumn("group", group)
        .groupBy("group")
        .applyInArrow(
            _packed(length),
            "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
        )
    )


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 1024."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_sequences(read_table(spark, data_dir, "documents"), tokenizer)
