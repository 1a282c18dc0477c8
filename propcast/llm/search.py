"""Exact BM25 search with long queries over sharded inverted indexes."""

from __future__ import annotations

import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from propcast.llm.words import LOWER, Texts, count_up, hash_spans, slices, word_spans
from propcast.session import read_table, settled

K1, B = 1.2, 0.75
SHARD_BYTES = 4 << 20  # least text that is worth another shard
PART_TERMS = 1 << 22  # query terms that a shard answers at a time
BLOCK = 4096  # documents scored at a time
OFTEN = 32  # words in more than one of so many documents of a block are multiplied as a dense matrix
SUMS = 1 << 21  # scores and parts of them held at a time


def terms_of(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct lower-cased words of each text: text, hash, and count; and each text's number of words."""
    data = LOWER[texts.data]
    starts, ends, first = word_spans(Texts(data, texts.offsets, texts.first))
    words, sizes = hash_spans(data, starts, ends).view(np.int64), np.diff(first)
    owner = np.repeat(np.arange(len(texts)), sizes)
    order = np.lexsort((words, owner))
    words, owner = words[order], owner[order]
    opens = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])][: len(words)])
    return owner[opens], words[opens], np.diff(np.r_[opens, len(words)]), sizes


def _seen(batches):
    for batch in batches:
        found = [np.zeros(0, np.int64), *(terms_of(texts)[1] for texts in slices(batch["text"]))]
        terms, docs = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(docs)], ["term", "docs"])


def term_documents(docs: DataFrame) -> DataFrame:
    """(term, docs): in how many texts each lower-cased word, given by its hash, occurs."""
    return docs.select("text").mapInArrow(_seen, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))


def _postings(batches):
    for batch in batches:
        for texts in slices(batch["text"]):
            owner, terms, counts, _ = terms_of(texts)
            ids = batch["doc_id"].take(pa.array(owner + texts.first))
            yield pa.RecordBatch.from_arrays([ids, pa.array(terms), pa.array(counts)], ["query_id", "term", "times"])


def _lengths(batches):
    for batch in batches:
        sizes = [np.diff(word_spans(texts)[2]).sum() for texts in slices(batch["text"])]
        yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "words": pa.array([int(sum(sizes))], pa.int64())})


def shard_count(spark: SparkSession, text_bytes: int) -> int:
    """Two shards for each core, fewer for little text. Each answers all queries, so their number must not follow the size."""
    return int(min(2 * spark.sparkContext.defaultParallelism, text_bytes // SHARD_BYTES + 1))


def _stored(batches, files):
    """Write documents and queries to a temporary file each, which hold more than memory does."""
    writers = [None, None]
    for batch in batches:
        asked = pc.is_valid(batch["terms"])
        for side, rows in enumerate((batch.filter(pc.invert(asked)), batch.filter(asked))):
            if writers[side] is None:
                writers[side] = pa.ipc.new_stream(files[side], rows.schema, options=pa.ipc.IpcWriteOptions(compression="lz4"))
            writers[side].write_table(pa.Table.from_batches([rows]), BLOCK)
    for writer in writers:
        if writer is not None:
            writer.close()
    return writers[0] is not None


def _again(file):
    file.seek(0)
    return pa.ipc.open_stream(file)


def _parts(queries, most: int):
    """Queries with about ``most`` words together at a time."""
    held, words = [], 0
    for batch in queries:
        held.append(batch)
        words += pc.sum(pc.list_value_length(batch["terms"])).as_py() or 0
        if words >= most:
            yield pa.Table.from_batches(held)
            held, words = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _answers(mean: float, k: int, part_terms: int):
    """Answer all queries from one shard, some of them at a time, for each of which the shard's texts are read once."""

    def run(batches):
        with tempfile.TemporaryFile() as texts, tempfile.TemporaryFile() as queries:
            if _stored(batches, (texts, queries)):
                for asked in _parts(_again(queries), part_terms):
                    yield _best(asked, _again(texts), mean, k)

    return run


def _best(asked: pa.Table, blocks, mean: float, k: int) -> pa.RecordBatch:
    queries, weights = asked["doc_id"].to_numpy(), pc.list_flatten(asked["weights"]).to_numpy()
    wanted, own = np.unique(pc.list_flatten(asked["terms"]).to_numpy(), return_inverse=True)
    first = np.r_[0, np.cumsum(pc.list_value_length(asked["terms"]).to_numpy())].astype(np.int64)
    least, best = np.zeros(len(queries)), (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    for docs in blocks if len(wanted) else ():
        ids, sizes, found = docs["doc_id"].to_numpy(), [np.zeros(0, np.int64)], [np.zeros((3, 0), np.int64)]
        for texts in slices(docs["text"]):
            owner, terms, counts, words = terms_of(texts)
            place = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
            hit = wanted[place] == terms
            sizes.append(words)
            found.append(np.stack([place[hit], owner[hit] + texts.first, counts[hit]]))
        term, doc, times = np.concatenate(found, axis=1)
        if not len(term):
            continue
        impact = times * (K1 + 1) / (times + K1 * (1 - B + B * np.concatenate(sizes)[doc] / mean))
        held, term = np.unique(term, return_inverse=True)
        column = np.full(len(wanted), -1)
        column[held] = np.arange(len(held))
        near = column[own] >= 0  # only words that the block holds can add to a score
        begins = np.r_[0, np.cumsum(near)][first]
        out = [best]
        for q, d, score in _block(term, doc, impact, len(ids), column[own[near]], weights[near], begins, least, k):
            out.append((q, ids[d], score))
        query, doc_id, score = (np.concatenate(x) for x in zip(*out, strict=True))
        order = np.lexsort((doc_id, -score, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        best = tuple(x[order[rank < k]] for x in (query, doc_id, score))
        last = order[rank == k - 1]
        least[query[last]] = score[last]
    return pa.RecordBatch.from_arrays([pa.array(queries[best[0]]), *map(pa.array, best[1:])], ["query_id", "doc_id", "score"])


def _block(term, doc, impact, rows, own, weights, first, least, k):
    """Query, document and score of all that can be among the best k, for some queries at a time.

    Words that many documents hold are columns of a dense matrix, the others are added from their
    postings. These sums are rough, so the best are summed again in the order of their words:
    equal texts get equal scores. least has the k-th best score known so far for each query.
    """
    held = np.bincount(term, minlength=1)
    begins, by_term, by_doc = np.cumsum(held) - held, np.argsort(term, kind="stable"), np.searchsorted(doc, np.arange(rows + 1))
    common = np.flatnonzero(held * OFTEN > rows)
    column = np.full(len(held), -1)
    column[common] = np.arange(len(common))
    dense, often = np.zeros((len(common), rows), np.float32), column[term] >= 0
    dense[column[term[often]], doc[often]] = impact[often]
    rough = 1 - (len(common) + 16) * 2.0**-22  # sums of so many positive numbers are at least this near
    sums = np.r_[0, np.cumsum(np.where(column[own] < 0, held[own], 0))][first] + rows * np.arange(len(first))
    weight, start = np.zeros(len(held)), 0
    while start < len(least):
        end = max(start + 1, int(np.searchsorted(sums, sums[start] + SUMS, "right")) - 1)
        part, shape = slice(first[start], first[end]), (end - start, len(common))
        t, w, q = own[part], weights[part], np.repeat(np.arange(end - start), np.diff(first[start : end + 1]))
        often = column[t] >= 0
        scores = np.bincount(q[often] * shape[1] + column[t[often]], w[often], shape[0] * shape[1]).reshape(shape).astype(np.float32) @ dense
        t, w, q = t[~often], w[~often], q[~often]
        posting = by_term[np.repeat(begins[t], held[t]) + count_up(held[t])]
        cell = np.repeat(q * rows, held[t]) + doc[posting]
        scores = scores + np.bincount(cell, np.repeat(w, held[t]) * impact[posting], scores.size).reshape(scores.shape)
        if rows >= k:
            new = np.flatnonzero(least[start:end] == 0)
            least[start + new] = np.partition(scores[new], rows - k, axis=1)[:, rows - k] * rough
        q, d = np.nonzero(scores >= np.maximum(least[start:end, None] * rough, 1e-300))
        cuts = np.flatnonzero(np.r_[True, q[1:] != q[:-1], True][: len(q) + 1]) if len(q) else []
        for a, b in zip(cuts, cuts[1:], strict=False):
            words = slice(first[start + q[a]], first[start + q[a] + 1])
            np.add.at(weight, own[words], weights[words])
            size = by_doc[d[a:b] + 1] - by_doc[d[a:b]]
            posting = np.repeat(by_doc[d[a:b]], size) + count_up(size)
            score = np.bincount(np.repeat(np.arange(b - a), size), weight[term[posting]] * impact[posting], b - a)
            weight[own[words]] = 0
            yield q[a:b] + start, d[a:b], score
        start = end


def pairings(shards: int, parts: int):
    """Deal rows into shards and queries into parts, so that each shard meets each part in a group of bounded size."""
    counts = {"shard": shards, "part": parts}

    def run(frame: DataFrame, key: str, side: str) -> GroupedData:
        dealt = F.pmod(F.xxhash64(key), F.lit(counts[side])).alias(side)
        other = next(c for c in counts if c != side)
        every = F.explode(F.expr(f"sequence(0L, {counts[other] - 1}L)")).alias(other)
        return frame.select("*", dealt, every).groupBy("shard", "part")

    return run


def similar_by_words(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k documents with the largest BM25 score for each query text.

    Both frames have doc_id and text. A query is all distinct words of its whole text. Returns query_id,
    rank from 1, doc_id and score; of equal scores the smaller doc_id comes first. Documents without any
    of the words are no results, so an empty text finds nothing. Rows without doc_id take no part.

    Every document is moved once, to one of a fixed number of shards, and every query to all of them, so what is moved
    and returned grows with the tables, though the number of compared pairs grows with their product. Document
    frequencies and the mean length are those of all documents, so the merged result is exact.
    """
    docs, queries = (x.select("doc_id", "text").where("doc_id IS NOT NULL") for x in (docs, queries))
    rows, words = docs.mapInArrow(_lengths, "rows long, words long").agg(F.sum("rows"), F.sum("words")).first()
    length = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rarity = F.log(1 + (F.lit(rows or 0) - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    asked = queries.mapInArrow(_postings, "query_id long, term long, times long").join(term_documents(docs), "term")
    words_of = asked.withColumn("weight", rarity).groupBy("query_id").agg(F.collect_list(F.struct("term", "weight")).alias("x"))
    asked = words_of.select(F.col("query_id").alias("doc_id"), F.col("x.term").alias("terms"), F.col("x.weight").alias("weights"))
    shards = shard_count(docs.sparkSession, length)
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    dealt = docs.select("*", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard"))
    both = dealt.unionByName(asked.select("*", every), allowMissingColumns=True).repartitionById(shards, "shard").drop("shard")
    answers = _answers(max(1.0, (words or 0) / max(1, rows or 0)), k, PART_TERMS)
    found = both.mapInArrow(answers, "query_id long, doc_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", "score"
    )


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest in wording to every fiftieth one."""
    docs = read_table(spark, data_dir, "documents")
    return similar_by_words(docs, docs.where("doc_id % 50 = 0"))
