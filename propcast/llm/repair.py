"""Repair of chats whose turns were lost, repeated or mislabelled.

A sound chat is an optional system turn followed by pairs of a user's and an assistant's turn. Each chat is
aligned with the role strings of that form: a turn is kept, given another role or deleted, and empty turns
are inserted. The cheapest edits give the repaired chat.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, UNFINISHED = 3, 2, 2, 1  # costs; a cut-off turn that stays costs UNFINISHED more
RUN = 6  # turns aligned at a time
LOST = "x"  # code of a turn that must go
ROLES = {"s": "system", "u": "user", "a": "assistant"}
REPAIRS = "conv_id {0}, cost long, audit string, turns array<struct<place:int,role:string>>"


def gap(turns: int, roles: int) -> int:
    """The least that the difference of two lengths costs."""
    return DELETE * (turns - roles) if turns > roles else INSERT * (roles - turns)


def aligned(turns: str, target: str, most: float) -> tuple[float, str]:
    """The cheapest edits that turn codes into a string of roles, as their initials; the first of equally cheap ones.

    The table of costs is filled from the end, so that the edits can be read off from the beginning. Cells
    through which no path costs as little as most are left out; if none does, the cost is infinite.
    """
    n, m = len(turns), len(target)
    below, edits = [float("inf")] * (m + 2), []
    for i in range(n, -1, -1):
        row, best = [float("inf")] * (m + 2), [""] * (m + 1)
        for j in range(m, -1, -1):
            if gap(i, j) + gap(n - i, m - j) > most:
                continue
            options = [(0, "")] if i == n and j == m else []
            if i < n:
                options.append((below[j] + DELETE, "D"))
            if j < m and target[j] != "s":
                options.append((row[j + 1] + INSERT, "I"))
            if i < n and j < m and turns[i] != LOST:
                stays = below[j + 1] + UNFINISHED * turns[i].isupper()
                if turns[i].lower() == target[j]:
                    options.append((stays, "K"))
                elif target[j] != "s":
                    options.append((stays + REROLE, "R"))
            row[j], best[j] = min(options, default=(float("inf"), ""))
        below = row
        edits.append(best)
    if below[0] == float("inf"):
        return below[0], ""
    edits.reverse()
    i, j, audit = 0, 0, []
    while edits[i][j]:
        audit.append(edits[i][j])
        i, j = i + (audit[-1] != "I"), j + (audit[-1] != "D")
    return below[0], "".join(audit)


@lru_cache(1 << 16)
def continued(turns: str, last: str) -> dict[str, tuple[float, str]]:
    """Cost and edits of the best repair of some turns after a role, for each role that it can end with.

    Roles take turns, so there is one string of each length, or two at the beginning, where a system turn
    may come first. Lengths near the number of turns come first; their costs narrow the tables of the others.
    """
    best: dict[str, tuple[float, str]] = {}
    pair = "au" if last == "u" else "ua"
    for length in sorted(range(5 * len(turns) // 2 + 3), key=lambda x: (gap(len(turns), x), x)):
        for lead in ("", "s") if not last and length else ("",):
            target = lead + (pair * length)[: length - len(lead)]
            end = target[-1:] or last
            most = best[end][0] if end in best else float("inf")
            if gap(len(turns), length) <= most:
                best[end] = min(best.get(end, (float("inf"), "")), aligned(turns, target, most))
    return best


def repaired(turns: str) -> tuple[int, str]:
    """Cost and edits of the best repair of a whole chat, run by run, so that work grows with its length."""
    reached = {"": (0, "")}
    for at in range(0, len(turns), RUN):
        further: dict[str, tuple[float, str]] = {}
        for last, (cost, audit) in reached.items():
            for end, (more, edits) in continued(turns[at : at + RUN], last).items():
                option = (cost + more, audit + edits)
                further[end] = min(further.get(end, option), option)
        reached = further
    ends = [reached[x] for x in ("", "a") if x in reached]
    return min(ends)


def recipe(turns: str, audit: str) -> list[dict]:
    """The turns of a repaired chat: place of the original (none for an inserted one), and role where it is new."""
    out, place, role = [], 0, "a"
    for edit in audit:
        place += edit != "I"
        if edit == "D":
            continue
        kept = edit == "K"
        role = "s" if kept and turns[place - 1].lower() == "s" else "a" if role == "u" else "u"
        out.append({"place": None if edit == "I" else place, "role": None if kept else ROLES[role]})
    return out


def _repairs(batches):
    for batch in batches:
        codes = batch["codes"].to_pylist()
        found = [repaired(x) for x in codes]
        yield pa.RecordBatch.from_arrays(
            [
                batch["conv_id"],
                pa.array([int(cost) for cost, _ in found], pa.int64()),
                pa.array([audit for _, audit in found], pa.string()),
                pa.array(
                    [recipe(x, audit) for x, (_, audit) in zip(codes, found, strict=True)],
                    pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())])),
                ),
            ],
            ["conv_id", "cost", "audit", "turns"],
        )


def examined(turns: DataFrame) -> DataFrame:
    """The turns of each chat in order, with place (from 1), fault, and whether the role can't follow the one before.

    Turns follow each other by turn (null first), role and text. Null roles and texts count as one space. The fault is
    blank (no text), duplicate (role and text as in an earlier turn), truncated (no full stop, exclamation or
    question mark at the end) or null, the first that holds.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    text, initial = F.rtrim("text", F.lit(SPACES)), F.left("role", F.lit(1))
    before = F.lag(initial).over(order)
    rows = rows.select(
        "*",
        F.row_number().over(order).alias("place"),
        (before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
    )
    fault = (
        F.when(text == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return rows.withColumn("fault", fault)


def chat_repairs(rows: DataFrame) -> DataFrame:
    """What is wrong with each chat of examined turns, and its cheapest repair.

    Returns conv_id, the numbers of missing turns (gaps), of blank, duplicate, truncated and illegal ones,
    cost, audit (the initials of Delete, Insert, Keep and Rerole in order; of equally cheap repairs the first
    by text) and turns, from which repaired_turns makes the repaired chat. A role counts by its initial.
    """
    initial = F.left("role", F.lit(1))
    code = F.when(F.col("fault").isin("blank", "duplicate"), LOST).otherwise(
        F.when(initial.isin(*ROLES), initial).otherwise("o")
    )
    code = F.when(F.col("fault") == "truncated", F.upper(code)).otherwise(code)
    chats = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == x).alias(x) for x in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.sort_array(F.collect_list(F.struct("place", code.alias("code"))))["code"], "").alias("codes"),
    )
    kind = rows.schema["conv_id"].dataType.simpleString()
    repairs = chats.select("conv_id", "codes").mapInArrow(_repairs, REPAIRS.format(kind))
    figures = chats.drop("codes").withColumnRenamed("conv_id", "_id")
    return repairs.join(figures, F.col("conv_id").eqNullSafe(F.col("_id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"
    )


def repaired_turns(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired chats, one row a turn: conv_id, turn (from 0), role and text. Inserted turns are empty."""
    steps = repairs.select(F.col("conv_id").alias("_id"), F.posexplode("turns").alias("_turn", "_step"))
    own = rows.select("conv_id", "place", "role", "text")
    found = steps.join(own, F.col("_id").eqNullSafe(F.col("conv_id")) & (F.col("_step.place") == F.col("place")), "left")
    return found.select(
        F.col("_id").alias("conv_id"),
        F.col("_turn").alias("turn"),
        F.coalesce("_step.role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def repair_report(turns: DataFrame, chats: DataFrame) -> DataFrame:
    """The faults and repair of every chat in chats, with a digest of its repaired turns.

    turns has conv_id, turn, role and text, chats has conv_id. Chats without turns have zeros, an empty audit
    and the digest of an empty text. Turns of other chats are left out, as are further columns.
    """
    rows = examined(turns)
    repairs = chat_repairs(rows)
    lines = repaired_turns(rows, repairs).select("conv_id", F.struct("turn", F.concat_ws(":", "role", "text").alias("line")).alias("x"))
    texts = lines.groupBy(F.col("conv_id").alias("_text")).agg(F.array_join(F.sort_array(F.collect_list("x"))["line"], "\n").alias("text"))
    figures = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (
        chats.select("conv_id").distinct()
        .join(repairs.withColumnRenamed("conv_id", "_chat"), F.col("conv_id").eqNullSafe(F.col("_chat")), "left")
        .join(texts, F.col("conv_id").eqNullSafe(F.col("_text")), "left")
        .select(
            "conv_id",
            *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in figures),
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.sha2(F.coalesce("text", F.lit("")), 256).alias("repaired_sha256"),
        )
    )
