"""Similarity join of texts by the Jaccard index of their word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propcast.llm.words import count_up, mix, shingle_sets, slices
from propcast.operators.components import components
from propcast.session import read_table, settled

BAND_GROWTH = 1.25  # ratio of the largest to the smallest set size in a band
BLOCK_ROWS = 1000  # texts of a large family that are compared at a time with as many others
SKETCH_BITS = 1024
FEW_ROWS = 1_000_000  # most rows of ids that are sent to every task, so that the texts stay where they are
MISS = 1e-12  # accepted probability of not meeting a similar set


def band_limits(largest: int) -> np.ndarray:
    """Set sizes at which bands begin; the last two limits are above the largest set, and all are the same for any."""
    limits = [1, 2]
    while limits[-2] <= largest:
        limits.append(max(limits[-1] + 1, int(limits[-1] * BAND_GROWTH)))
    return np.array(limits)


def missing(filled: np.ndarray, parts: np.ndarray, differing: np.ndarray) -> np.ndarray:
    """Probability that so many random differences leave none of the filled parts as it is."""
    sure = filled > differing
    return np.where(sure, 0.0, (1 - np.exp(-differing / parts)) ** filled)


def part_counts(differing: np.ndarray) -> np.ndarray:
    """The fewest parts of which the given number of differences practically never hits all, with a few to spare."""
    out = []
    for k in differing.tolist():
        parts = np.arange(1, k + 2)
        out.append(int(parts[np.argmax(missing(parts, parts, np.int64(k)) <= MISS)]))
    return np.array(out) + 1 + np.array(out) // 20


def candidate_keys(values: np.ndarray, begins: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which any two sets with a Jaccard index of percent / 100 or more share one; and each key's set.

    Two such sets of s elements together differ in at most k = s * (100 - percent) / (100 + percent)
    elements. When the hash range is cut into more than k parts, both hold the same elements in one
    part at least, and with large sets far fewer parts do: a part's content is a key. Where too many
    parts of a set are empty for that, each empty part with each element that can be the smallest
    common one is a key too. Sets meet in bands of like size.
    """
    sizes = np.diff(begins)
    limits = band_limits(int(sizes.max(initial=0)))
    most = 2 * (limits[1:] - 1) * (100 - percent) // (100 + percent)
    counts = part_counts(most)
    band = np.searchsorted(limits, sizes, "right") - 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    near_next = 100 * sizes >= percent * limits[band + 1]
    prefix = sizes - -(-percent * sizes // 100) + 1
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for up in (0, 1):
        rows = ((sizes > 0) & (near_next if up else True))[owner]
        v, o = values[rows], owner[rows]
        if not len(v):
            continue
        at = np.minimum(band + up, len(counts) - 1)
        parts = counts[at]
        part = ((v >> np.uint64(32)) * parts[o].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        opens = np.flatnonzero(np.r_[True, (o[1:] != o[:-1]) | (part[1:] != part[:-1])])
        o, part = o[opens], part[opens]
        places = mix((at[o].astype(np.uint64) << np.uint64(40)) + part.astype(np.uint64))
        keys.append(mix(np.add.reduceat(mix(v), opens) ^ places))
        owners.append(o)
        filled = np.bincount(o, minlength=len(sizes))
        for i in np.flatnonzero((filled > 0) & (missing(filled, parts, most[at]) > MISS)).tolist():
            empty = np.setdiff1d(np.arange(parts[i]), part[np.searchsorted(o, i) : np.searchsorted(o, i, "right")])
            places = mix((at[i].astype(np.uint64) << np.uint64(40)) + empty.astype(np.uint64)) + np.uint64(1)
            smallest = values[begins[i] : begins[i] + prefix[i]]
            keys.append(mix(smallest[:, None] ^ mix(places)[None, :]).ravel())
            owners.append(np.full(len(keys[-1]), i))
    return np.concatenate(keys), np.concatenate(owners)


def sketches(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each set, one bit for each of SKETCH_BITS hash cells: whether the cell holds an odd number of its elements.

    An element that only one of two sets has changes one bit, so sketches never differ in more bits than sets in elements.
    """
    owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    cell, times = np.unique(owner * SKETCH_BITS + (mix(values) % np.uint64(SKETCH_BITS)).astype(np.int64), return_counts=True)
    cell = cell[times % 2 == 1]
    out = np.zeros((len(begins) - 1) * SKETCH_BITS // 64, np.uint64)
    np.bitwise_or.at(out, cell // 64, np.uint64(1) << (cell % 64).astype(np.uint64))
    return out.reshape(-1, SKETCH_BITS // 64)


def set_hashes(values: np.ndarray, begins: np.ndarray, salt: int = 0) -> np.ndarray:
    """One hash of each whole set."""
    sums = np.r_[np.uint64(0), np.cumsum(mix(values ^ np.uint64(salt)), dtype=np.uint64)][begins]
    return (sums[1:] - sums[:-1]).view(np.int64)


def _profile(n: int):
    """Per text: its id, set size and two hashes of its whole set (null for an empty one)."""

    def run(batches):
        for batch in batches:
            sizes, first, second = [], [], []
            for texts in slices(batch["text"]):
                values, begins = shingle_sets(texts, n)
                sizes.append(np.diff(begins))
                first.append(set_hashes(values, begins))
                second.append(set_hashes(values, begins, 0x5851F42D4C957F2D))
            if sizes:
                size = np.concatenate(sizes)
                hashes = [pa.array(np.concatenate(x), mask=size == 0) for x in (first, second)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(size), *hashes], ["doc_id", "n", "s", "t"])

    return run


def _keyed(n: int, percent: int, buckets: int):
    """Candidate keys with the least set of each in the batch, packed by bucket; the others as pairs with it.

    A set goes by its hash, so that copies of a text are one and don't meet each other in every bucket.
    """

    def run(batches):
        for batch in batches:
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
            for texts in slices(batch["text"]):
                values, begins = shingle_sets(texts, n)
                keys, owners = candidate_keys(values, begins, percent)
                found.append((keys, set_hashes(values, begins)[owners]))
            keys, docs = (np.concatenate(x) for x in zip(*found, strict=True))
            leads, follows = joined(*leaders(keys, docs))
            keys, docs, _ = least_by_key(keys, docs)
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = [(b, order[x:y]) for b, (x, y) in enumerate(zip(cuts, cuts[1:], strict=False)) if y > x]
            pairs = [np.stack([leads, follows]).tobytes()] + [b""] * max(0, len(rows) - 1)
            if rows:
                yield pa.RecordBatch.from_pydict(
                    {
                        "bucket": pa.array([b for b, _ in rows], pa.int32()),
                        "keys": [keys[x].tobytes() for _, x in rows],
                        "docs": [docs[x].tobytes() for _, x in rows],
                        "pairs": pairs,
                    }
                )

    return run


def least_by_key(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the smallest doc of each, and the keys' places in the sorted input."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    opens = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[opens], docs[opens], np.diff(np.r_[opens, len(keys)])


def leaders(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of the smallest doc with a key and another doc with that key."""
    _, least, times = least_by_key(keys, docs)
    docs, least = docs[np.lexsort((docs, keys))], np.repeat(least, times)
    return least[docs != least], docs[docs != least]


def joined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same connections with one pair for each doc but the smallest that it reaches, which is the pair's first."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    (x, y), root = ends.reshape(2, -1), np.arange(len(ids))
    while (root[x] != root[y]).any():
        low, high = np.minimum(root[x], root[y]), np.maximum(root[x], root[y])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    rest = np.flatnonzero(root != np.arange(len(ids)))
    return ids[root[rest]], ids[rest]


def _meet(table: pa.Table) -> pa.Table:
    """Each set that has a key of this bucket in common with others, and the least that it reaches so."""
    keys, docs = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("keys", np.uint64), ("docs", np.int64)))
    pairs = [np.frombuffer(x, np.int64).reshape(2, -1) for x in table["pairs"].to_pylist() if x]
    a, b = joined(*np.concatenate([np.stack(leaders(keys, docs)), *pairs], axis=1))
    return pa.table({"a": a, "b": b})


def _met(docs: DataFrame, n: int, percent: int, buckets: int) -> DataFrame:
    """Connections, by hash of the whole set, that join every two different sets with a candidate key in common."""
    keys = docs.select("text").mapInArrow(_keyed(n, percent, buckets), "bucket int, keys binary, docs binary, pairs binary")
    return keys.groupBy("bucket").applyInArrow(_meet, "a long, b long")


def _sketched(n: int, percent: int):
    """Per text: its id, set size, sketch and candidate keys."""

    def run(batches):
        for batch in batches:
            for texts in slices(batch["text"]):
                values, begins = shingle_sets(texts, n)
                keys, owners = candidate_keys(values, begins, percent)
                keys = keys[np.argsort(owners, kind="stable")].view(np.int64)
                ends = np.r_[0, np.cumsum(np.bincount(owners, minlength=len(texts)))]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(texts.first, len(texts)),
                        "n": np.diff(begins),
                        "sketch": pa.array([x.tobytes() for x in sketches(values, begins)], pa.binary()),
                        "keys": pa.LargeListArray.from_arrays(ends, keys).cast(pa.list_(pa.int64())),
                    }
                )

    return run


def close(sizes: np.ndarray, marks: np.ndarray, x: np.ndarray | int, y: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sketches of sets x and y differ in no more bits than linked sets of their sizes can."""
    bits = np.bitwise_count(marks[x] ^ marks[y]).sum(-1, dtype=np.int64)
    return (100 + percent) * bits <= (100 - percent) * (sizes[x] + sizes[y])


def _close_in_key(percent: int):
    """Connections of documents that have a key in common and sketches as close as those of linked sets."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("doc_id", "ascending")])
        keys, ids, sizes = (table[c].to_numpy() for c in ("key", "doc_id", "n"))
        marks = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
        cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
        root = np.repeat(cuts[:-1], np.diff(cuts))
        met = close(sizes, marks, root, np.arange(len(ids)), percent)
        a, b = [ids[root[met]]], [ids[met]]
        apart = np.add.reduceat(~met, cuts[:-1])
        for i in np.flatnonzero((apart > 0) & (np.diff(cuts) > 2)).tolist():
            rows = np.arange(cuts[i], cuts[i + 1])
            left, reached = rows[~met[rows]], rows[met[rows]][1:].tolist()
            while len(left):
                if not reached:
                    reached, left = [int(left[0])], left[1:]
                x = reached.pop()
                new = close(sizes, marks, x, left, percent)
                a.append(np.full(new.sum(), ids[x]))
                b.append(ids[left[new]])
                reached += left[new].tolist()
                left = left[~new]
        a, b = joined(np.concatenate(a), np.concatenate(b))
        return pa.table({"a": a, "b": b})

    return run


def _close_texts(docs: DataFrame, n: int, percent: int, groups: int) -> DataFrame:
    """Connections that join every two linked texts, directly or over others, and few that aren't nearly linked."""
    texts = settled(docs.mapInArrow(_sketched(n, percent), "doc_id long, n long, sketch binary, keys array<long>"))
    keys = texts.select("doc_id", F.explode("keys").alias("key"))
    shared = keys.withColumn("times", F.count("*").over(Window.partitionBy("key"))).where("times > 1").drop("times")
    rows = shared.join(texts.drop("keys"), "doc_id")
    return rows.groupBy(F.pmod(F.xxhash64("key"), F.lit(groups)).alias("group")).applyInArrow(_close_in_key(percent), "a long, b long")


def _sent(rows: DataFrame, count: int) -> DataFrame:
    return F.broadcast(rows) if count <= FEW_ROWS else rows


def _families(links: DataFrame) -> DataFrame:
    """Each node of a graph's components, as first, and its component, as family; for one that components returned."""
    return links.select("node", "root").union(links.select("root", "root").distinct()).toDF("first", "family")


def _sized(families: DataFrame) -> DataFrame:
    """Members of families that have more than one, with the size of the family."""
    return settled(families.join(families.groupBy("family").agg(F.count("*").alias("size")).where("size > 1"), "family"))


def _sets(n: int):
    def run(batches):
        for batch in batches:
            out = []
            for texts in slices(batch["text"]):
                values, begins = shingle_sets(texts, n)
                out += [values[x:y].tobytes() for x, y in zip(begins.tolist(), begins[1:].tolist(), strict=False)]
            if out:
                names = ["family", "block", "blocks", "doc_id"]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(out, pa.binary())], [*names, "set"])

    return run


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the position of the first set that it is linked with, directly or over others.

    A row of the product of the incidence matrix with its transpose is the number of elements that
    one set shares with each other one. Rows are made only for sets that can still reach new ones.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    postings = owner[np.argsort(column, kind="stable")]
    times = np.bincount(column, minlength=len(values))
    begins, own = np.cumsum(times) - times, np.r_[0, np.cumsum(sizes)]
    root, left = np.arange(len(sets)), np.ones(len(sets), bool)
    for seed in range(len(sets)):
        reached = [seed] if left[seed] else []
        left[seed] = False
        while reached and left.any():
            x = reached.pop()
            c = column[own[x] : own[x + 1]]
            shared = np.bincount(
                postings[np.repeat(begins[c], times[c]) + count_up(times[c])], minlength=len(sets)
            )
            new = np.flatnonzero(left & (100 * shared >= percent * (sizes[x] + sizes - shared)))
            root[new], left[new] = seed, False
            reached += new.tolist()
    return root


def _linked_in_blocks(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("family", "low", "high", "doc_id")])
        ids = table["doc_id"].to_numpy()
        place = np.stack([table[c].to_numpy() for c in ("family", "low", "high")])
        cuts = np.flatnonzero(np.r_[True, (place[:, 1:] != place[:, :-1]).any(0), True]).tolist()
        sets, a, b = table["set"], [], []
        for x, y in zip(cuts, cuts[1:], strict=False):
            root = linked([np.frombuffer(s, np.uint64) for s in sets.slice(x, y - x).to_pylist()], percent)
            a.append(ids[x:y])
            b.append(ids[x:y][root])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return run


def similar_texts(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose sets of n-word shingles have a Jaccard index of percent / 100 or more.

    Returns doc_id, n_shingles and component_id for every row: the smallest doc_id that its text
    reaches by such links, itself included. Words are lower-cased in A-Z. Null and empty texts have
    no shingles and no links. Rows without doc_id link nothing. Further columns are ignored.

    Equal sets count as one. Candidate keys (see candidate_keys) split the rest into families outside
    of which no link can lie. Chance keys chain texts that have little in common, more of them the more texts
    there are, so large families are split again: sketches tell which of the texts with a common key can be
    linked. Within a family the shared shingles are counted, exactly, by a sparse
    product of the document-by-shingle matrix. A large family is cut into blocks, and every two blocks
    meet in a group of their own.
    """
    docs = docs.select("doc_id", "text")
    profile = settled(docs.mapInArrow(_profile(n), "doc_id long, n long, s long, t long"))
    equal = settled(profile.where("s IS NOT NULL").groupBy("s", "t").agg(F.min("doc_id").alias("first")))
    shuffles = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = profile.agg(F.sum("n")).first()[0] or 0
    buckets = max(4 * shuffles, size // 2_000_000)

    docs = docs.where("doc_id IS NOT NULL")
    near = _families(components(_met(docs, n, percent, buckets))).withColumnRenamed("first", "s")

    families = _sized(equal.join(near, "s").select("first", "family"))
    chained = families.where(F.col("size") > BLOCK_ROWS)
    count = chained.count()
    if count:
        texts = docs.join(_sent(chained.select(F.col("first").alias("doc_id")), count), "doc_id")
        closer = _families(components(_close_texts(texts, n, percent, max(shuffles, count // BLOCK_ROWS))))
        families = families.where(F.col("size") <= BLOCK_ROWS).unionByName(_sized(closer))
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("long")
    members = settled(
        families.select(
            F.col("first").alias("doc_id"),
            "family",
            F.pmod(F.xxhash64("first"), blocks).alias("block"),
            blocks.alias("blocks"),
        )
    )
    count = members.count()
    groups = max(shuffles, count // BLOCK_ROWS)
    sets = docs.join(_sent(members, count), "doc_id").mapInArrow(
        _sets(n), "family long, block long, blocks long, doc_id long, set binary"
    )
    others = F.when(F.col("blocks") == 1, F.array("block")).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.col("block"))
    )
    links = (
        sets.withColumn("other", F.explode(others))
        .select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc_id", "set")
        .groupBy(F.pmod(F.xxhash64("family", "low", "high"), F.lit(groups)).alias("group"))
        .applyInArrow(_linked_in_blocks(percent), "a long, b long")
    )
    roots = components(links).toDF("first", "root")
    return (
        profile.join(equal, ["s", "t"], "left")
        .join(roots, "first", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("root", "first", "doc_id").alias("component_id"))
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose runs of four words are the same to 85 percent."""
    return similar_texts(read_table(spark, data_dir, "documents"), 4, 85)
