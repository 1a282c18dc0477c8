"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import settled


def _towards_least(edges: DataFrame) -> DataFrame:
    """Link what each node a reaches (b, all below a or all on either side of it) to the least of these."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node but the roots; a component's root is its smallest node.

    edges has two columns of one type that can be ordered. Each pass links the larger neighbours of every node to its
    smallest one, then the smaller neighbours likewise, until only stars are left. The number of
    passes grows with the logarithm of the size of a component. Edges with a null and loops are ignored.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).isNull() | F.col(b).isNull())
    edges = settled(edges.where(~F.col(edges.columns[2]) & (F.col("a") > F.col("b"))).select("a", "b").distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.toDF("node", "root")
        before = now
        either = edges.union(edges.select("b", "a"))
        large = _towards_least(either).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _towards_least(large)
        edges = settled(
            small.select("b", "m").where("b > m").union(small.select("a", "m")).toDF("a", "b").distinct()
        )
