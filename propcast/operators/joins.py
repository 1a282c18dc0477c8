"""Joins whose left side may hold very many rows of one key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16
SAMPLE = 64  # one in so many rows is looked at to find hot keys
MOST_HOT = 200  # keys that are dealt out at most,
HOT_LEAST = 20  # if more than so many of the sampled rows have them
FEW_ROWS = 100_000  # most rows of a table that is sent to every task


def hot_keys(rows: DataFrame, key: Column) -> list[int]:
    """The values of a 64-bit key that very many rows have, judged by a sample; at most MOST_HOT of them."""
    sample = rows.filter(F.pmod(F.xxhash64(*rows.columns, F.lit(1)), F.lit(SAMPLE)) == 0).select(key.alias("_key"))
    counts = sample.groupBy("_key").count().filter(F.col("count") > HOT_LEAST)
    found = counts.orderBy(F.desc("count")).limit(MOST_HOT).collect()
    return [x["_key"] for x in found if x["_key"] is not None]


def lookup_join(rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left", salts: int = SALTS) -> DataFrame:
    """Join rows with a table that has few rows for each key.

    Rows of a hot key are dealt over ``salts`` join keys by a hash of their values, and the table's rows of these keys
    are repeated for each. Rows without a key can't match; in a left join they are dealt over all tasks.
    Pass whole rows, not only their keys: rows with equal values stay together.
    """
    own, known = F.xxhash64(*rows.columns), F.lit(True)
    for key in keys:
        known = known & F.col(key).isNotNull()
    hashed = F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))
    hot = hashed.isin(hot_keys(rows, F.when(known, hashed)))
    dealt = rows.withColumn("_salt", F.when(~known, own).when(hot, F.pmod(own, F.lit(salts))).otherwise(0))
    every = F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))
    repeated = table.withColumn("_salt", F.explode(F.when(hot, every).otherwise(F.array(F.lit(0).cast("long")))))
    return dealt.join(repeated, [*keys, "_salt"], how).drop("_salt")


def names_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join with a table that mostly has few rows. It is counted first; if it has few, ``rows`` stay where they are."""
    if table.count() <= FEW_ROWS:
        return rows.join(F.broadcast(table), list(keys), "left")
    return lookup_join(rows, table, keys)
