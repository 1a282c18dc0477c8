"""Mixing of text sources to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propcast.session import read_table, settled

BLOCKS = 4096  # blocks of documents that each source is dealt into
SHARD_WORDS = 4_000_000  # words in an output shard, about
WORD = r"[^\x20\x09-\x0D]+"


def _chance(*key: Column) -> Column:
    """A number from 0 to below 1 that depends on the key alone."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / F.lit(float(1 << 53))


def hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of the marked items are among those drawn, by inversion.

    The distribution is summed over ten standard deviations on both sides of its mean.
    """
    share = marked / F.greatest(total, F.lit(1))
    mean = drawn * share
    spread = 10 * F.sqrt(mean * (1 - share)) + 10
    low = F.greatest(F.lit(0), drawn + marked - total, F.floor(mean - spread)).cast("long")
    high = F.greatest(low, F.least(drawn, marked, F.ceil(mean + spread))).cast("long")
    step = lambda k: (marked - k) * (drawn - k) / ((k + 1) * F.greatest(total - marked - drawn + k + 1, F.lit(1)))
    one, none = F.lit(1.0), F.lit(0.0)
    whole = F.aggregate(
        F.sequence(low, high),
        F.struct(one.alias("p"), none.alias("sum")),
        lambda s, k: F.struct((s["p"] * step(k)).alias("p"), (s["sum"] + s["p"]).alias("sum")),
        lambda s: s["sum"],
    )
    return F.aggregate(
        F.sequence(low, high),
        F.struct(one.alias("p"), none.alias("sum"), low.alias("k"), (whole * chance).alias("goal")),
        lambda s, k: F.struct(
            (s["p"] * step(k)).alias("p"),
            (s["sum"] + s["p"]).alias("sum"),
            F.when(s["sum"] <= s["goal"], k).otherwise(s["k"]).alias("k"),
            s["goal"].alias("goal"),
        ),
        lambda s: s["k"],
    )


def _split(node: Column, quotas: Column, seed: int) -> Column:
    """Of each source's quota the part that goes to the left half of a node's shards."""
    total = F.aggregate(quotas, F.lit(0).cast("long"), lambda a, q: a + q)
    start = F.struct(total.alias("total"), F.floor(total / 2).alias("drawn"), F.array().cast("array<long>").alias("left"))

    def draw(s: Column, q: Column) -> Column:
        chance = _chance(F.lit(seed), node, F.size(s["left"]))
        taken = F.array(hypergeometric(s["total"], q, s["drawn"], chance))
        return F.transform(
            taken,
            lambda k: F.struct(
                (s["total"] - q).alias("total"), (s["drawn"] - k).alias("drawn"), F.concat(s["left"], F.array(k)).alias("left")
            ),
        )[0]

    return F.aggregate(quotas, start, draw, lambda s: s["left"])


def shard_ends(sources: DataFrame, depth: int, seed: int) -> DataFrame:
    """For each source (key, quota) the number of its blocks in the first 1, 2, ... of 2 ** depth shards.

    A tree halves the shards again and again. At each node the left half gets half of the blocks, drawn
    from all sources at once: the counts by source follow the multivariate hypergeometric distribution.
    """
    nodes = sources.agg(F.sort_array(F.collect_list(F.struct("key", "quota"))).alias("all")).select(
        F.col("all.key").alias("keys"), F.lit(0).alias("node"), F.col("all.quota").alias("quotas")
    )
    for level in range(depth):
        nodes = nodes.withColumn("left", _split(F.col("node") + (1 << level), F.col("quotas"), seed))
        right = F.zip_with("quotas", "left", lambda q, k: q - k)
        halves = F.array(
            F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("quotas")),
            F.struct((F.col("node") * 2 + 1).alias("node"), right.alias("quotas")),
        )
        nodes = nodes.select("keys", F.explode(halves).alias("half")).select("keys", "half.*")
    shares = nodes.select("node", F.explode(F.arrays_zip("keys", "quotas")).alias("x")).select("node", "x.*")
    so_far = F.sum("quotas").over(Window.partitionBy("keys").orderBy("node"))
    ends = shares.select(F.col("keys").alias("key"), so_far.alias("end"))
    return ends.groupBy("key").agg(F.sort_array(F.collect_list("end")).alias("ends"))  # they never fall


def source_targets(sources: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Add target to sources (key, place, source_size): shares by weight of the sum of all sizes.

    A target stops at most times the source's size, and the others share what is left by weight.
    There is one row for each source, so these windows may run in one task.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    sources = sources.withColumn("level", left / F.sum("weight").over(rest))
    free = F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.col("level"))
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = F.coalesce(F.first(free, ignorenulls=True).over(whole), F.lit(float("inf")))
    return sources.withColumn("target", F.least(F.col("cap").cast("double"), level * F.col("weight")))


def mixed(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 1) -> DataFrame:
    """Decide how many words a mix takes from each document.

    Sources in order of their names, the missing one last, have the given weights, again and again. The
    mix is as long as all documents together. Returns for every row: row (the input's columns), size,
    source_size, target, taken, and draws: the shard, the place in it and the words of each time the
    document is taken. Only a source's last document is taken in part, so a source's words add up to
    its target, rounded down. Null and empty texts have no words and are never drawn.

    Each source is dealt into blocks, and the blocks are permuted. A source that is to appear more than
    once starts over. Shards take consecutive blocks, as many as shard_ends says, and shuffle them.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"), block.alias("block"), size.alias("size"))
    blocks = settled(rows.where("size > 0").groupBy("key", "block").agg(F.sum("size").alias("words")))

    sources = blocks.groupBy("key").agg(F.sum("words").alias("source_size"), F.count("*").alias("blocks"))
    named = docs.select(key.alias("key")).distinct().join(sources, "key", "left").fillna(0)
    place = F.row_number().over(Window.orderBy(F.col("key") == "", "key")) - 1
    sources = source_targets(named.withColumn("place", place), weights, most)
    sources = settled(sources.select("key", "source_size", "blocks", "target", F.floor("target").alias("goal")))

    permuted = Window.partitionBy("key").orderBy(F.xxhash64("block", "key", F.lit(seed)), "block")
    ordered = blocks.join(sources, "key").select(
        "key",
        "block",
        "words",
        (F.row_number().over(permuted) - 1).alias("position"),
        (F.sum("words").over(permuted.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words")).alias("before"),
        "blocks",
        F.floor(F.col("goal") / F.col("source_size")).alias("rounds"),
        (F.col("goal") % F.col("source_size")).alias("rest"),
    )
    ordered = settled(ordered)
    quotas = ordered.groupBy("key").agg(
        F.sum(F.col("rounds") + (F.col("before") < F.col("rest")).cast("long")).alias("quota")
    )
    total = sources.agg(F.sum("goal")).first()[0] or 0
    depth = (int(total) // SHARD_WORDS).bit_length()
    turn = lambda i: i * F.col("blocks") + F.col("position")
    shards = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("rounds")), lambda i: F.size(F.filter("ends", lambda e: e <= turn(i)))
    )
    plan = ordered.join(shard_ends(quotas, depth, seed), "key").select(
        "key", "block", "before", "rounds", "rest", shards.alias("shards")
    )

    within = Window.partitionBy("key", "block").orderBy(F.xxhash64("row.doc_id", F.lit(seed + 1)), "row.doc_id", "size")
    earlier = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("before") - F.col("earlier")))
    draw = lambda i: F.struct(
        F.get("shards", i.cast("int")).alias("shard"),
        F.xxhash64("row.doc_id", i, F.lit(seed + 2)).alias("place"),
        F.when(i < F.col("rounds"), F.col("size")).otherwise(F.col("part")).alias("words"),
    )
    draws = F.filter(F.transform(F.sequence(F.lit(0).cast("long"), F.col("rounds")), draw), lambda d: d["words"] > 0)
    return (
        rows.join(sources.select("key", "source_size", "target"), "key")
        .join(plan, ["key", "block"], "left")
        .withColumn("earlier", earlier)
        .withColumn("part", F.coalesce(part, F.lit(0)).cast("long"))
        .select(
            "row",
            "size",
            "source_size",
            "target",
            F.coalesce(F.col("rounds") * F.col("size") + F.col("part"), F.lit(0)).cast("long").alias("taken"),
            F.coalesce(draws, F.array()).alias("draws"),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the standard mix of sources takes, and where in its shards they go."""
    rows = mixed(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return rows.select("row.doc_id", "size", "source_size", "target", "taken", "draws")
