"""Selection of good training text by importance resampling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propcast.llm.words import LOWER, Texts, hash_spans, mix, slices, word_spans
from propcast.session import read_table, settled

SIZE = 5  # bytes of an n-gram
BUCKETS = 1 << 18
LABELLED = 100_000  # labelled rows that the models of good and bad text are fitted on
SMOOTHING = 5, 3e-6  # occurrences that every model takes from the corpus: so many, and a share of its own
CLEAR = 1.5  # log ratio below which a bucket tells nothing by itself
NOISE = 0.1  # scale of the Gumbel noise; 1 samples in proportion to the weights


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of lower-cased text, and for each word whether it repeats the last one; and their texts."""
    data = LOWER[texts.data]
    grams = np.ndarray(len(data), "<u8", np.r_[data, np.zeros(8, np.uint8)], strides=(1,))
    buckets = (mix(grams & np.uint64((1 << 8 * SIZE) - 1)) % np.uint64(BUCKETS)).astype(np.int64)
    whole = np.ones(len(data), bool)
    for i in range(1, SIZE):
        ends = texts.offsets[1:] - i
        whole[ends[ends >= 0]] = False
    starts, ends, first = word_spans(Texts(data, texts.offsets, texts.first))
    words, owner = hash_spans(data, starts, ends), np.repeat(np.arange(len(texts)), np.diff(first))
    again = np.zeros(len(words), np.int64)
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    place = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    return np.r_[buckets[whole], again], np.r_[place[whole], owner]


def _counted(batches):
    """Occurrences of every bucket by kind of text: 0 for none, then 1 + 2 * quality + toxic."""
    counts = np.zeros((5, BUCKETS), np.int64)
    for batch in batches:
        kinds = batch["kind"].to_numpy(zero_copy_only=False)
        for texts in slices(batch["text"]):
            buckets, owner = _features(texts)
            kind = kinds[texts.first : texts.first + len(texts)][owner]
            counts += np.bincount(kind * BUCKETS + buckets, minlength=5 * BUCKETS).reshape(5, -1)
    used = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, counts[:, used])], ["bucket", *"abcde"])


def ratios(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log ratios of the model of good text to that of each kind of bad text, and of how common these are.

    counts has a row for unlabelled text and one for each kind; the last but one is good. Models lean on
    the corpus where they have seen little. Buckets without a clear ratio share the one of all such buckets.
    """
    corpus = (counts.sum(0) + 0.01) / (counts.sum() + 0.01 * counts.shape[1])
    good, bad = 3, [k for k in (1, 2, 4) if counts[k].sum()]
    if not counts[good].sum():
        return np.zeros((0, counts.shape[1])), np.zeros(0)
    total = {k: counts[k].sum() for k in (good, *bad)}
    extra = {k: SMOOTHING[0] + SMOOTHING[1] * n for k, n in total.items()}
    model = {k: np.log((counts[k] + extra[k]) / (n * corpus + extra[k])) for k, n in total.items()}
    out = []
    for k in bad:
        ratio = model[good] - model[k]
        vague = np.abs(ratio) < CLEAR
        share = [(counts[x][vague].sum() + 1) / (total[x] + 1) for x in (good, k)]
        ratio[vague] = np.log(share[0] / share[1])
        out.append(ratio)
    return np.array(out).reshape(len(bad), -1), np.array([np.log(total[good] / total[k]) for k in bad])


def _weigher(table: np.ndarray, common: np.ndarray):
    """The log weight of each text: the least of its ratios to the kinds of bad text."""

    def weigh(texts: pa.Array) -> pa.Array:
        weights = np.zeros(len(texts))
        for part in slices(texts) if len(common) else ():
            buckets, owner = _features(part)
            sums = [np.bincount(owner, row[buckets], len(part)) + c for row, c in zip(table, common, strict=True)]
            weights[part.first : part.first + len(part)] = np.min(sums, axis=0)
        return pa.array(weights)

    return F.arrow_udf(weigh, "double").asNondeterministic()  # so that it runs once a row


def kth_largest(frame: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column, by counting in ever narrower bins."""
    low, high = frame.agg(F.min(column), F.max(column)).first()
    while low is not None and low < high:
        width = (high - low) / 1000
        inside = frame.where(F.col(column).between(low, high))
        bins = inside.groupBy(F.least(F.floor((F.col(column) - low) / width), F.lit(999)).alias("bin"))
        rows = bins.agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for row in sorted(rows, reverse=True):
            if k <= row["n"]:
                break
            k -= row["n"]
        if (row["low"], row["high"]) == (low, high):
            break
        low, high = row["low"], row["high"]
    return low if low is not None else 0.0


def resampled(docs: DataFrame, labels: DataFrame, seed: int = 1) -> tuple[DataFrame, float]:
    """Weigh texts by how much likelier good text is to hold their n-grams than bad text, and choose a sample.

    labels has doc_id, quality and toxic (0 or 1); good text has quality and isn't toxic. Models are
    fitted on LABELLED labelled rows at most and on the n-grams of all texts. Returns the rows as row (the
    input's columns), log_weight and key, and the least key in the sample. Keys are weights with Gumbel
    noise, so the rows with the k largest keys are a sample by weight without replacement; k is the number
    of texts that are rather good than bad. Null and empty texts have the weight of their kind's share.
    Without labels all texts weigh the same and are in the sample.
    """
    kind = (1 + 2 * F.col("quality") + F.col("toxic")).cast("long")
    known = labels.where("quality IN (0, 1) AND toxic IN (0, 1)").select("doc_id", kind.alias("kind"))
    known = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id", F.lit(seed))).limit(LABELLED)
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id", "left")
    counted = texts.select("text", F.coalesce("kind", F.lit(0)).alias("kind")).mapInArrow(
        _counted, "bucket long, a long, b long, c long, d long, e long"
    )
    counts, found = np.zeros((5, BUCKETS), np.int64), counted.groupBy("bucket").agg(*map(F.sum, "abcde")).toArrow()
    counts[:, found[0].to_numpy()] = [found[i + 1].to_numpy() for i in range(5)]

    weigh = _weigher(*ratios(counts))
    weighed = docs.select(F.struct("*").alias("row"), weigh("text").alias("log_weight"))
    chance = (F.pmod(F.xxhash64("row.doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = weighed.withColumn("key", F.col("log_weight") - NOISE * F.log(-F.log(chance)))
    keys = settled(weighed.select("log_weight", "key"))
    size = keys.where("log_weight >= 0").count()
    return weighed, kth_largest(keys, "key", size) if size else float("inf")


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents chosen as good training text, with their log weights."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rows, least = resampled(docs, read_table(spark, data_dir, "labels"))
    return rows.where(F.col("key") >= least).select("row.doc_id", "log_weight")
