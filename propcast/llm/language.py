"""Language identification with interpolated Kneser-Ney models of letters."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propcast.session import read_table

ORDER = 4  # letters in the longest run that is counted
BITS = 6  # of a letter's class
SLICE_CHARS = 1 << 20  # text worked on at a time, but for longer single texts
CALIBRATING = 8  # one in so many labelled texts isn't counted, but shows how sure a prediction is
LEVELS = 96  # of sureness
UNKNOWN = "und"


@cache
def letter_classes() -> np.ndarray:
    """A class for each UTF-16 unit: 0 for all that isn't a letter or mark, own ones for a to z, shared ones for the rest.

    So at most 2 ** (BITS * ORDER) runs can occur, about 17 million, whatever the texts hold.
    """
    units = np.arange(1 << 16)
    letter = np.array([unicodedata.category(chr(i))[0] in "LM" or 0xD800 <= i < 0xE000 for i in units])
    classes = np.where(letter, 27 + units % 37, 0)
    classes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return classes


def letter_runs(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For some texts at a time: position of the first, run of ORDER classes that ends at each letter, and where texts begin.

    Letters are lower-cased, and anything between two words counts as one space. A text begins with spaces.
    """
    classes, at = letter_classes(), 0
    while at < len(texts):
        to, size = at, 0
        while to < len(texts) and (to == at or size + len(texts[to]) <= SLICE_CHARS):
            size += len(texts[to])
            to += 1
        parts = [x.lower().encode("utf-16-le", "surrogatepass") for x in texts[at:to]]
        begins = np.r_[0, np.cumsum([len(x) // 2 for x in parts])]
        own = classes[np.frombuffer(b"".join(parts), np.uint16)]
        inside = own > 0
        keep, first = inside.copy(), begins[:-1][begins[:-1] < len(own)]
        keep[1:] |= inside[:-1]
        keep[first] = inside[first]
        begins, own = np.r_[0, np.cumsum(keep)][begins], own[keep]
        place = np.arange(len(own)) - np.repeat(begins[:-1], np.diff(begins))
        runs = own.copy()
        for back in range(1, ORDER):
            runs[back:] |= np.where(place[back:] >= back, own[:-back], 0) << BITS * back
        yield at, runs, begins
        at = to


def _counted(batches):
    """How often each run occurs in the texts of each language."""
    names: dict[str, int] = {}
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        own = np.array([names.setdefault(x, len(names)) for x in batch["lang"].to_pylist()], np.int64)
        for first, runs, begins in letter_runs(batch["text"].to_pylist()):
            which = np.repeat(own[first : first + len(begins) - 1], np.diff(begins))
            new, times = np.unique((which << BITS * ORDER) + runs, return_counts=True)
            keys, at = np.unique(np.concatenate([keys, new]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, times])).astype(np.int64)
    langs = np.array(list(names), object)[keys >> BITS * ORDER]
    runs = keys & (1 << BITS * ORDER) - 1
    yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(runs), pa.array(counts)], ["lang", "run", "times"])


class LetterModel:
    """How likely each letter is after the ORDER - 1 before it, in one language.

    For each length the runs seen are a sorted array beside their counts, as are their contexts. Shorter
    runs count by how many different letters come before them. Each count gives away a discount,
    and what is given away is dealt out by the model of the next shorter length.
    """

    def __init__(self, runs: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(runs)
        runs, counts, self.levels = runs[order], counts[order], []
        for length in range(ORDER, 0, -1):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, at = np.unique(runs >> BITS, return_inverse=True)
            total, kinds = np.bincount(at, counts), np.bincount(at)
            self.levels.append((runs, counts - discount, contexts, total, discount * kinds))
            runs, counts = np.unique(runs & (1 << BITS * (length - 1)) - 1, return_counts=True)

    def likelihood(self, runs: np.ndarray, level: int = 0) -> np.ndarray:
        """Probability of the last letter of each run after the others."""
        if level == ORDER:
            return np.full(len(runs), 1 / (1 << BITS))
        shorter = self.likelihood(runs & (1 << BITS * (ORDER - level - 1)) - 1, level + 1)
        seen, counts, contexts, total, given = self.levels[level]
        run, known = found(seen, runs)
        context, begun = found(contexts, runs >> BITS)
        own = np.where(known, counts[run], 0)
        return np.where(begun, (own + given[context] * shorter) / total[context], shorter)


def found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted keys in a sorted array, and whether they are there at all."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def entropies(models: list[LetterModel], texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bits a letter that each text takes under each model, and each text's number of letters and spaces."""
    bits, sizes = [np.zeros((0, len(models)))], [np.zeros(0, np.int64)]
    for _, runs, begins in letter_runs(texts):
        distinct, at = np.unique(runs, return_inverse=True)
        size, out = np.diff(begins), np.zeros((len(begins) - 1, len(models)))
        for i, model in enumerate(models):
            total = np.r_[0, np.cumsum(-np.log2(model.likelihood(distinct))[at])][begins]
            out[:, i] = np.diff(total) / np.maximum(size, 1)
        bits.append(out)
        sizes.append(size)
    return np.concatenate(bits), np.concatenate(sizes)


def _predicted(models: list[LetterModel], langs: list[str], keep: str):
    """The language with the lowest entropy, and by how many bits of the whole text it leads, as a level."""

    def run(batches):
        names = np.array(langs, object)
        for batch in batches:
            bits, sizes = entropies(models, batch["text"].to_pylist())
            best = bits.argmin(1)
            first, second = np.sort(np.pad(bits, ((0, 0), (0, 1)), constant_values=BITS * 4), axis=1)[:, :2].T
            level = np.minimum(4 * np.log2(1 + np.maximum(second - first, 0) * sizes), LEVELS - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch[keep], pa.array(names[best], pa.string()), pa.array(level)], [keep, "found", "level"])

    return run


def never_falling(right: np.ndarray, all_: np.ndarray) -> np.ndarray:
    """Shares of right predictions by level, made to grow with it: neighbours that don't are taken together."""
    groups: list[list[float]] = []
    for r, n in zip(right, all_, strict=True):
        groups.append([r, n, 1])
        while len(groups) > 1 and groups[-2][0] * groups[-1][1] >= groups[-1][0] * groups[-2][1]:
            r, n, width = groups.pop()
            groups[-1] = [groups[-1][0] + r, groups[-1][1] + n, groups[-1][2] + width]
    return np.concatenate([np.full(int(width), r / n) for r, n, width in groups])


def identified(docs: DataFrame, labelled: DataFrame, least: float = 0.5) -> DataFrame:
    """The language of every text in docs, learned from the texts in labelled.

    docs has doc_id and text, labelled has text and lang. Returns doc_id, lang, score and sure for every row.
    lang is the language under whose model the text takes the fewest bits a letter, the first by name of equal
    ones, or und for null texts and those without letters (score 0). score is the share of right answers among labelled
    texts that weren't counted and whose best language led by as much. Predictions with a score below least aren't sure.

    Every labelled text takes part: one in CALIBRATING by its hash gives the scores, all others are counted.
    Rows without lang or letters teach nothing; without any others, all texts are und. Further columns are ignored.
    """
    letters = F.col("text").rlike(r"\p{L}")
    labelled = labelled.where(F.col("lang").isNotNull() & letters).select("text", "lang")
    apart = F.pmod(F.xxhash64("text"), F.lit(CALIBRATING)) == 0
    counts = labelled.where(~apart).mapInArrow(_counted, "lang string, run long, times long")
    table = counts.groupBy("lang", "run").agg(F.sum("times").alias("times")).toArrow()
    own, runs, times = (table[c].to_numpy() for c in ("lang", "run", "times"))
    langs = sorted(set(own))
    if not langs:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("sure"))
    models = [LetterModel(runs[own == x], times[own == x]) for x in langs]

    trial = labelled.where(apart).mapInArrow(_predicted(models, langs, "lang"), "lang string, found string, level int")
    seen = trial.groupBy("level").agg(F.count_if(F.col("lang") == F.col("found")), F.count("*")).collect()
    right, all_ = np.full(LEVELS, 1e-3), np.full(LEVELS, 2e-3)
    for level, good, n in seen:
        right[level] += good
        all_[level] += n
    scores = F.array(*(F.lit(float(x)) for x in never_falling(right, all_)))

    text = F.when(letters, F.col("text")).otherwise("").alias("text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    out = docs.select("doc_id", text).mapInArrow(_marked(models, langs), f"doc_id {kind}, found string, level int")
    score = F.coalesce(F.get(scores, "level"), F.lit(0.0))
    return out.select("doc_id", F.coalesce("found", F.lit(UNKNOWN)).alias("lang"), score.alias("score"), (score >= least).alias("sure"))


def _marked(models: list[LetterModel], langs: list[str]):
    """Predictions that are null for empty texts."""
    predict = _predicted(models, langs, "doc_id")

    def run(batches):
        for batch in batches:
            empty = np.array([not x for x in batch["text"].to_pylist()], bool)
            for out in predict([batch]):
                columns = [pa.array(out[c].to_numpy(zero_copy_only=False), out.schema.field(c).type, mask=empty) for c in ("found", "level")]
                yield pa.RecordBatch.from_arrays([out["doc_id"], *columns], out.schema.names)

    return run


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; held_out marks the others."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = identified(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "sure")
