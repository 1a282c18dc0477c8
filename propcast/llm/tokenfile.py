"""Token files: ids of many documents, entropy-coded in blocks that can be read independently.

A token file is a folder of Parquet tables. ``code`` holds the length in bits of every id's code.
``blocks`` holds the blocks of each part in order: the documents' ids and token counts, the number of
the part's tokens before the block, the coded ids, and the bit at which every STEP-th id begins.
Parts follow each other in order of doc_id.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propcast.llm.tokens import token_ids
from propcast.session import fresh_dir, read_table

LONGEST = 16  # bits of the longest code
STEP = 256  # ids between two noted bit positions
BLOCK_TOKENS = 1 << 18  # ids after which a block ends; documents stay whole
PART_TOKENS = 1 << 24  # ids in a part, about
PACKED = {"format": "parquet", "compression": "zstd"}


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Lengths of an optimal prefix code of at most LONGEST bits; 0 for ids that don't occur.

    Package-merge: of the items and pairs of each level, the cheapest are paired for the next one,
    and an id's length is how often it is among those chosen at the end.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    weights = np.sort(counts[used])
    order = used[np.argsort(counts[used], kind="stable")]
    levels, pairs = [], np.zeros(0, np.int64)
    for _ in range(LONGEST):
        merged = np.r_[weights, pairs]
        place = np.argsort(merged, kind="stable")
        levels.append(place < len(weights))
        merged = merged[place]
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
    taken = 2 * len(used) - 2
    for single in reversed(levels):
        ids = int(single[:taken].sum())
        lengths[order[:ids]] += 1
        taken = 2 * (taken - ids)
    return lengths


def canonical(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order of their codes, and the code of each id, from lengths alone."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = 1 << (LONGEST - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), np.int64)
    codes[order] = (np.cumsum(steps) - steps) >> (LONGEST - lengths[order].astype(np.int64))
    return order, codes


def encoded(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, bytes]:
    """The codes of ids one after the other, and the bit position of every STEP-th."""
    size = lengths[ids].astype(np.int64)
    at = np.cumsum(size) - size
    total = int(size.sum())
    word, value = at >> 5, codes[ids] << (64 - size - (at & 31))
    value = value.view(np.uint64)
    out = np.zeros((total >> 5) + 2, np.uint64)
    opens = np.flatnonzero(np.r_[True, word[1:] != word[:-1]][: len(word)])
    if len(opens):
        out[word[opens]] += np.add.reduceat(value >> np.uint64(32), opens)
        out[word[opens] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), opens)
    return out.astype(">u4").tobytes(), at[::STEP].astype("<u4").tobytes()


def decoded(data: bytes, marks: bytes, count: int, order: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ids of a block. All stretches between noted positions are read side by side, from a table."""
    table = np.repeat(order, 1 << (LONGEST - lengths[order].astype(np.int64)))
    table = np.r_[table, np.zeros((1 << LONGEST) - len(table), table.dtype)]
    words = np.frombuffer(data, ">u4").astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    at = np.frombuffer(marks, "<u4").astype(np.int64)
    out = np.zeros((STEP, len(at)), np.int32)
    for i in range(min(STEP, count)):
        if i == count - (len(at) - 1) * STEP:
            at = at[:-1]  # the last stretch is over
        bits = pairs[at >> 5] >> (48 - (at & 31)).astype(np.uint64)
        ids = table[(bits & np.uint64(0xFFFF)).astype(np.int64)]
        out[i, : len(at)] = ids
        at = at + lengths[ids]
    return out.T.ravel()[:count]


def _tokenized(tokenizer: str, end: int):
    def run(batches):
        for batch in batches:
            ids = [x.astype("<u2").tobytes() for x in token_ids(batch["text"], tokenizer, False, end)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return run


def _counted(batches):
    counts = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for ids in batch["ids"]:
            counts += np.bincount(np.frombuffer(ids.as_py(), "<u2"), minlength=1 << 16)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"id": pa.array(used, pa.int32()), "times": pa.array(counts[used])})


def _blocks(lengths: np.ndarray):
    """Blocks of a part whose documents come in order."""

    def run(batches):
        _, codes = canonical(lengths)
        before = 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u2")
            data, marks = encoded(ids, lengths, codes)
            row = {"part": part, "before": before, "docs": docs, "counts": [len(x) // 2 for x in texts]}
            return pa.RecordBatch.from_pylist([row | {"data": data, "marks": marks}], schema=BLOCK)

        docs, texts, size, part = [], [], 0, None
        for batch in batches:
            for p, doc, ids in zip(*(batch[c].to_pylist() for c in ("part", "doc_id", "ids")), strict=True):
                if texts and (size >= BLOCK_TOKENS or p != part):
                    yield block()
                    before = before + size if p == part else 0
                    docs, texts, size = [], [], 0
                part = p
                docs.append(doc)
                texts.append(ids)
                size += len(ids) // 2
        if texts:
            yield block()

    return run


BLOCK = pa.schema(
    [
        ("part", pa.int32()),
        ("before", pa.int64()),
        ("docs", pa.list_(pa.int64())),
        ("counts", pa.list_(pa.int64())),
        ("data", pa.binary()),
        ("marks", pa.binary()),
    ]
)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int = 1) -> None:
    """Write the ids of all texts as a token file, in ascending order of doc_id.

    tokenizer is the file of a word tokenizer with up to 65,536 ids; the id end closes each document.
    Null texts have only that. Rows without doc_id come first, rows with equal ones in any order.
    """
    spark = docs.sparkSession
    raw = fresh_dir(spark, "tokens")
    docs.select("doc_id", "text").mapInArrow(_tokenized(tokenizer, end), "doc_id long, ids binary").write.save(
        raw, **PACKED
    )
    ids = spark.read.parquet(raw)
    times = ids.select("ids").mapInArrow(_counted, "id int, times long").groupBy("id").agg(F.sum("times")).collect()
    counts = np.zeros(1 << 16, np.int64)
    for row in times:  # one row for each id of the vocabulary at most
        counts[row[0]] = row[1]
    lengths = code_lengths(counts)
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").write.save(f"{path}/code", **PACKED)

    (
        ids.repartitionByRange(int(counts.sum()) // PART_TOKENS + 1, "doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(_blocks(lengths), "part int, before long, docs array<long>, counts array<long>, data binary, marks binary")
        .write.save(f"{path}/blocks", **PACKED | {"compression": "none"})
    )
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(raw)  # made above, and of no use any more
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _read(lengths: np.ndarray):
    def run(batches):
        order, _ = canonical(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                ids = decoded(row["data"], row["marks"], sum(row["counts"]), order, lengths)
                ends = np.cumsum(row["counts"])
                texts = [x.astype("<u4").tobytes() for x in np.split(ids, ends[:-1])]
                columns = [row["docs"], row["before"] + ends - row["counts"], texts]
                kinds = [pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "start", "ids"]
                )

    return run


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: doc_id, start (ids of all documents before it) and ids, 32-bit little-endian."""
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").first()[0], np.uint8)
    blocks = spark.read.parquet(f"{path}/blocks")
    size = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum(size).alias("size")).select(  # two numbers for each part
        "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first")
    )
    placed = blocks.join(F.broadcast(parts), "part").withColumn("before", F.col("before") + F.col("first"))
    return placed.drop("part", "first").mapInArrow(_read(lengths), "doc_id long, start long, ids binary")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as a token file, read it back and say where each document lies in it."""
    path = fresh_dir(spark, "tokenfile")
    write_tokens(
        read_table(spark, data_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
