"""Personal data in texts: patterns, and words that give away whom a pattern belongs to."""

from __future__ import annotations

import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propcast.llm.jaccard import similar_texts
from propcast.llm.search import term_documents
from propcast.llm.words import LOWER, Texts, hash_spans, slices, word_spans
from propcast.session import read_table, settled

COPIES = 70  # percent of distinct words that copies of a text share
DISCLOSURE = 0.75  # share of the data's information that a word may reveal
FILTER = 1 << 20  # places of the filter that words pass before they are joined

KINDS = ("email", "ip", "card", "phone", "term")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARKS = np.zeros(256, bool)  # bytes without which no pattern matches
MARKS[[*range(0x30, 0x3A), 0x40]] = True


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is right for a card number."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Spans of e-mail addresses. Starting from each @ keeps the time in proportion to the text."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if domain and start < at:
            out.append((start, domain.end()))
            done = domain.end()
        at = text.find("@", max(at + 1, done))
    return out


def personal(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of all personal data that patterns find, by kind and start."""
    out = [(0, a, b) for a, b in emails(text)]
    for m in ADDRESS.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split(".")):
            out.append((1, *m.span()))
    for kind, pattern, least, most in ((2, CARD, 16, 19), (3, PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                out.append((kind, *m.span()))
    return out


def hashed(words: list[str]) -> np.ndarray:
    """The hashes that lower-cased words have in term_documents."""
    data = [w.encode() for w in words]
    ends = np.cumsum([len(d) for d in data])
    return hash_spans(LOWER[np.frombuffer(b"".join(data), np.uint8)], np.r_[0, ends[:-1]], ends).view(np.int64)


SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])


def _found(batches):
    for batch in batches:
        spans, data, held = ([[] for _ in range(batch.num_rows)] for _ in range(3))
        for texts in slices(batch["text"]):
            marks = np.searchsorted(texts.offsets, np.flatnonzero(MARKS[texts.data]), "right") - 1
            for i in (np.unique(marks) + texts.first).tolist():
                text = batch["text"][i].as_py()
                if found := personal(text):
                    spans[i] = [dict(zip(("kind", "start", "end"), s, strict=True)) for s in found]
                    data[i], held[i] = np.unique(hashed([text[a:b] for _, a, b in found])), text
        columns = [pa.array(spans, pa.list_(SPAN)), pa.array(data, pa.list_(pa.int64())), pa.array([x or None for x in held], pa.string())]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["key"], *columns], ["doc_id", "key", "spans", "data", "text"])


def _words(wanted: np.ndarray):
    """Words outside personal data, by hash, with their places in characters; only those whose hash falls on a True."""

    def run(batches):
        for batch in batches:
            for texts in slices(batch["text"]):
                data = LOWER[texts.data]
                starts, ends, first = word_spans(Texts(data, texts.offsets, texts.first))
                terms = hash_spans(data, starts, ends).view(np.int64)
                owner = np.repeat(np.arange(len(texts)), np.diff(first))
                chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
                starts, ends = (chars[x] - chars[texts.offsets[owner]] for x in (starts, ends))
                free = wanted[terms % len(wanted)]
                marks = np.searchsorted(texts.offsets, np.flatnonzero(MARKS[texts.data]), "right") - 1
                for i in np.intersect1d(marks, owner[free]).tolist():
                    if found := sorted((a, b) for _, a, b in personal(batch["text"][i + texts.first].as_py())):
                        opens, closes = np.array(found).T
                        own = slice(first[i], first[i + 1])
                        before = np.searchsorted(opens, ends[own])
                        free[own] &= np.r_[0, np.maximum.accumulate(closes)][before] <= starts[own]
                keys = batch["key"].take(pa.array(owner[free] + texts.first))
                columns = [keys, *(pa.array(x[free]) for x in (terms, starts, ends))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "term", "start", "end"])

    return run


PLACES = "key long, term long, start long, end long"


def revealing_terms(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """(data, term): words that give away personal data, from what stands together in whole texts.

    The chance of meeting the data in a text with the word is estimated from the other such texts, smoothed
    by one text with the data's overall chance: a text alone is no evidence, as every word in it would be
    equally telling. A word gives data away if this tells DISCLOSURE of the data's own information or more.
    Copies of a text count once.
    """
    seen = rows.select("key", F.explode("data").alias("data")).distinct()
    again = settled(seen.join(seen.groupBy("data").count().where("count > 1").select("data"), "data"))
    held = settled(rows.join(again.select("key").distinct(), "key", "left_semi").select("key", "text").dropDuplicates(["key"]))
    copies = similar_texts(held.withColumnRenamed("key", "doc_id"), 1, COPIES).select(F.col("doc_id").alias("key"), "component_id")
    pairs = again.join(copies, "key")
    alone = pairs.groupBy("data").agg(F.countDistinct("component_id").alias("times")).where("times > 1")
    pairs = settled(pairs.join(alone, "data"))
    terms = held.join(pairs.select("key").distinct(), "key", "left_semi").mapInArrow(_words(np.ones(1, bool)), PLACES).select("key", "term").distinct()
    both = pairs.join(terms, "key").groupBy("data", "term", "times").agg(F.countDistinct("component_id").alias("both"))
    total = F.lit(max(2, rows.count()))
    prior = F.col("times") / total
    chance = (F.col("both") - 1 + prior) / F.greatest("docs", "both")
    told = both.where("both > 1").join(term_documents(docs), "term").where(F.log(chance / prior) >= -DISCLOSURE * F.log(prior))
    return settled(told.select("data", "term"))


def personal_spans(docs: DataFrame) -> DataFrame:
    """Find personal data in all texts, and the words that give it away.

    Returns doc_id, key (a hash of doc_id and text) and spans for every row: kind (a place in KINDS), start
    and end in characters, by kind and start. Null and empty texts have none. Words that give data away
    (see revealing_terms) are found wherever they stand, also in texts without the data.
    """
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    kinds = "doc_id long, key long, spans array<struct<kind:int,start:long,end:long>>, data array<long>, text string"
    rows = settled(texts.mapInArrow(_found, kinds))
    told = revealing_terms(rows, docs).select("term").distinct()
    wanted = np.zeros(FILTER, bool)
    wanted[told.select(F.pmod("term", F.lit(len(wanted))).alias("at")).distinct().toArrow()["at"].to_numpy()] = True
    span = F.struct(F.lit(KINDS.index("term")).alias("kind"), "start", "end")
    more = texts.select("key", "text").mapInArrow(_words(wanted), PLACES).join(told, "term", "left_semi").groupBy("key").agg(
        F.sort_array(F.collect_set(span)).alias("more")
    )
    spans = F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.concat("spans", "more"))
    return rows.join(more, "key", "left").select("doc_id", "key", spans.alias("spans"))


def _written(spans: Column | str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = personal_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")
    base = _written(F.filter("spans", lambda s: s["kind"] < 4))
    return found.select("doc_id", *map(count, range(4)), F.sha2(base, 256).alias("base_sha256"), _written("spans").alias("spans"))


def _masked(batches):
    for batch in batches:
        texts = batch["text"].to_pylist()
        for i, spans in enumerate(batch["spans"].to_pylist()):
            done, parts = 0, []
            for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans or ()):
                if start >= done:
                    parts += [texts[i][done:start], f"[{KINDS[kind].upper()}]"]
                done = max(done, end)
            if parts:
                texts[i] = "".join(parts) + texts[i][done:]
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], ["row", "text"])


def masked(docs: DataFrame) -> DataFrame:
    """The same rows and columns with personal data, and words that give it away, replaced by their kind in brackets."""
    spans = personal_spans(docs).where(F.size("spans") > 0).select("key", "spans").dropDuplicates(["key"])
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), "text", F.xxhash64("doc_id", "text").alias("key"))
    kind = rows.schema["row"].dataType.simpleString()
    found = rows.join(spans, "key", "left").mapInArrow(_masked, f"row {kind}, text string")
    return found.select("row.*", "text").select(*docs.columns)
