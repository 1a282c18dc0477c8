"""Exact quantiles per group without sorting or storing the rows.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in memory, which fails when one group holds a large share of the rows. Here a
first pass counts each group and takes a sketch of its values, which tells
between which two values each quantile lies. A second pass counts what is below
these brackets and, value by value, what is inside, a small part of the rows. Both
are aggregations that combine on the map side, so no group is ever held in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import settled

ACCURACY = 10_000  # the sketch is off by at most one in so many ranks


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """One row per group with at least one non-NULL value: the group keys and
    one column per entry of ``probs`` (name -> probability), each the
    linearly interpolated quantile at position p × (n − 1) counted from 0."""
    rows = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    margin = 2 / ACCURACY
    while True:
        found = settled(_in_brackets(rows, keys, probs, margin))
        if margin >= 1 or found.filter(reduce(lambda a, b: a | b, (F.col(n).isNull() for n in probs))).isEmpty():
            return found
        margin *= 50  # a bracket missed its quantile


def _in_brackets(rows: DataFrame, keys: list[str], probs: dict[str, float], margin: float) -> DataFrame:
    """The quantiles, NULL where one isn't between the values at ``margin`` to either side of its place."""
    ends = [min(max(p + side, 0.0), 1.0) for p in probs.values() for side in (-margin, margin)]
    groups = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", ends, ACCURACY).alias("_ends"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    )
    few = F.col("_n") * margin < 2  # neighbouring ranks are further apart than the margin
    brackets = F.array(
        *(
            F.struct(
                F.lit(name).alias("q"),
                (F.lit(float(p)) * (F.col("_n") - 1)).alias("h"),
                F.when(few | (p <= margin), F.col("_min")).otherwise(F.col("_ends")[2 * i]).alias("low"),
                F.when(few | (p >= 1 - margin), F.col("_max")).otherwise(F.col("_ends")[2 * i + 1]).alias("high"),
            )
            for i, (name, p) in enumerate(probs.items())
        )
    )
    groups = groups.select(*(F.col(k).alias(f"_{k}") for k in keys), brackets.alias("_b"))
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys), F.lit(True))
    due = F.filter("_b", lambda b: F.col("_v") <= b["high"])
    seen = rows.join(groups, same).select(*keys, "_v", F.explode(due).alias("_b"))
    inside = F.when(F.col("_v") >= F.col("_b.low"), F.col("_v"))
    counts = seen.groupBy(*keys, F.col("_b.q").alias("_q"), F.col("_b.h").alias("_h"), inside.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))

    upto = F.sum("_c").over(Window.partitionBy(*keys, "_q").orderBy(F.asc_nulls_first("_v")))
    first = lambda rank: F.min(F.when(F.col("_upto") > rank, F.col("_v")))
    missed = F.max(F.when(F.col("_v").isNull(), F.col("_upto")).otherwise(0)) > F.floor("_h")
    lower, upper, part = first(F.floor("_h")), first(F.ceil("_h")), F.col("_h") - F.floor("_h")
    each = counts.withColumn("_upto", upto).groupBy(*keys, "_q", "_h").agg(
        F.when(~missed, lower + part * (upper - lower)).alias("_value")
    )
    return each.groupBy(*keys).agg(*(F.max(F.when(F.col("_q") == n, F.col("_value"))).alias(n) for n in probs))


def counted_medians(df: DataFrame, keys: list[str], value: str, out: str, times: str | None = None) -> DataFrame:
    """The exact median of each group, for values that repeat much or groups that are small.

    Rows count ``times`` times. Equal values are counted before they meet in a window, which is all that a
    group's task has to sort. Groups with very many different values are better served by ``exact_quantiles``.
    """
    counts = df.groupBy(*keys, value).agg(F.sum(times or F.lit(1)).alias("_c"))
    group = Window.partitionBy(*keys)
    counts = counts.withColumn("_upto", F.sum("_c").over(group.orderBy(value))).withColumn("_n", F.sum("_c").over(group))
    at = lambda rank: F.min(F.when(F.col("_upto") > rank, F.col(value)))
    middle = (at(F.floor((F.col("_n") - 1) / 2)) + at(F.floor(F.col("_n") / 2))) / 2
    return counts.groupBy(*keys).agg(middle.alias(out))
