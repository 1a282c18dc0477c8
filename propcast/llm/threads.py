"""Chat texts from trees of replies.

A formatted conversation is a run of turns ``<|im_start|>role\\ntext<|im_end|>\\n``. Inside roles and texts
each ``<|`` gets a backslash in its middle (``<\\|`` a second one, and so on), so no text can end its own
turn, and the original comes back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propcast.session import fresh_dir, settled

START, END, NEW_LINE = "<|im_start|>", "<|im_end|>", "<|n|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def in_order(conversations: DataFrame) -> DataFrame:
    """Conversations of conv_id, turn, role and text as trees in which each row answers the one before it.

    Rows of the same turn follow each other by role and text. Rows without conv_id are one conversation.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    rows = conversations.select("conv_id", "role", "text", place.cast("long").alias("message_id"))
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return rows.select(F.col("conv_id").alias("tree_id"), "message_id", parent.alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def _circle_roots(step: DataFrame, links: DataFrame, steps: int) -> DataFrame:
    """The smallest message of each circle of replies.

    step links messages to ancestors further up than any tree is high, so these lie on circles.
    """
    ring = step.select("tree", F.col("above").alias("message")).distinct().join(links, ["tree", "message"])
    ring = settled(ring.withColumn("least", F.least("message", "above")))
    for _ in range(steps):
        ahead = ring.select("tree", F.col("message").alias("above"), F.col("above").alias("top"), F.col("least").alias("other"))
        ring = settled(ring.join(ahead, ["tree", "above"]).select("tree", "message", F.col("top").alias("above"), F.least("least", "other").alias("least")))
    return ring.where("message = least").select("tree", "message")


def branches(messages: DataFrame) -> DataFrame:
    """Every path from a root to a leaf, as rows tree, leaf, message and up, the number of steps from the leaf.

    Self-joins find each message's ancestor 1, 2, 4, ... steps up. From the leaves the same tables,
    read backwards, give all ancestors. So a thread of n turns takes about log2(n) joins each way.
    Where replies go round in a circle, its smallest message counts as a root.
    """
    links = messages.select("tree", F.col("message_id").alias("message"), F.col("parent_id").alias("above"))
    return _paths(links, links.groupBy("tree").count().agg(F.max("count")).first()[0] or 0)


def _paths(links: DataFrame, most: int) -> DataFrame:
    """The branches of links from messages to those above them; no tree has more than so many messages."""
    parents = links.select("tree", F.col("above").alias("message")).distinct()
    paths = links.join(parents, ["tree", "message"], "left_anti").select(
        "tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("up")
    )
    ladder = [settled(links.where("above IS NOT NULL").join(links.select("tree", F.col("message").alias("above")), ["tree", "above"], "left_semi"))]
    while not ladder[-1].isEmpty():
        step = ladder[-1]
        if 1 << (len(ladder) - 1) >= most:
            roots = _circle_roots(step, links, len(ladder)).withColumn("root", F.lit(True))
            above = F.when(F.col("root").isNull(), F.col("above")).alias("above")
            return _paths(settled(links.join(roots, ["tree", "message"], "left").select("tree", "message", above)), most)
        further = step.select("tree", F.col("message").alias("above"), F.col("above").alias("top"))
        ladder.append(settled(step.join(further, ["tree", "above"]).select("tree", "message", F.col("top").alias("above"))))
    for i in reversed(range(len(ladder) - 1)):
        higher = paths.join(ladder[i], ["tree", "message"]).select(
            "tree", "leaf", F.col("above").alias("message"), (F.col("up") + (1 << i)).alias("up")
        )
        paths = settled(paths.union(higher))
    return paths


def formatted_threads(messages: DataFrame, keep: int = 1) -> DataFrame:
    """Format the best branches of each reply tree as one conversation each.

    messages has tree_id, message_id (unique in its tree), parent_id (null for a root), role, text and
    score. Branches are ranked by the sum of their scores, the smaller leaf id first where equal, and the
    first keep ones are formatted. Null texts, roles and scores count as empty and 0; rows without tree_id
    are one tree. Replies to a message that isn't there begin a branch of their own. Where replies go round in a
    circle, its smallest message counts as a root. Other columns are ignored.

    Returns tree_id, leaf, formatted and loss: start (from 0) and length, in characters, of each text of
    an assistant, the parts that a model is trained on.
    """
    tree = F.coalesce(F.col("tree_id").cast("string"), F.lit("")).alias("tree")
    rows = messages.select(tree, "tree_id", "message_id", "parent_id", "role", "text", "score")
    turn = F.concat(
        F.lit(START),
        F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(NEW_LINE)),
        F.lit("\n"),
        escaped(F.coalesce("text", F.lit(""))),
        F.lit(END + "\n"),
    )
    turns = branches(rows).join(
        rows.select("tree", "tree_id", F.col("message_id").alias("message"), "role", "score", turn.alias("turn")),
        ["tree", "message"],
    )
    paths = turns.groupBy("tree", "leaf").agg(
        F.first("tree_id").alias("tree_id"),
        F.sum(F.coalesce("score", F.lit(0.0))).alias("score"),
        F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("at"), "turn", "role"))).alias("turns"),
    )
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    chosen = paths.withColumn("rank", rank).where(F.col("rank") <= keep)
    ends = F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("at"), F.expr("array()").cast("array<struct<start:int,length:int>>").alias("loss")),
        lambda s, t: F.struct(
            (s["at"] + F.length(t["turn"])).alias("at"),
            F.when(
                t["role"] == "assistant",
                F.concat(
                    s["loss"],
                    F.array(
                        F.struct(
                            (s["at"] + len(START + "assistant\n")).alias("start"),
                            (F.length(t["turn"]) - len(START + "assistant\n" + END + "\n")).alias("length"),
                        )
                    ),
                ),
            )
            .otherwise(s["loss"])
            .alias("loss"),
        ),
        lambda s: s["loss"],
    )
    return chosen.select("tree_id", "leaf", F.array_join("turns.turn", "").alias("formatted"), ends.alias("loss"))


def turns_of(formatted: Column) -> Column:
    """The turns of a formatted conversation: role and text, as they were."""
    parts = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - len(END) - 2)
        return F.struct(unescaped(F.replace(role, F.lit(NEW_LINE), F.lit("\n"))).alias("role"), unescaped(text).alias("text"))

    return F.transform(parts, turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations of conv_id, turn, role and text, store them, and digest what can be read back."""
    path = fresh_dir(conversations.sparkSession, "threads")
    formatted_threads(in_order(conversations)).write.parquet(path)
    loss = F.transform("loss", lambda x: unescaped(F.substr("formatted", x["start"] + 1, x["length"])))
    stored = conversations.sparkSession.read.parquet(path)
    stored = stored.select("tree_id", "formatted", turns_of(F.col("formatted")).alias("turns"), F.array_join(loss, "").alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return stored.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
