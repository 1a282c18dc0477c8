"""Standard spellings of names that are typed in many ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import collapse_ws, fold_marks
from ..session import settled
from .joins import lookup_join, names_join


def name_key(text: str) -> Column:
    """What all spellings of a name have in common: no marks, no capitals, single spaces."""
    return collapse_ws(F.lower(fold_marks(text)))


def standard_spellings(rows: DataFrame, column: str, out: str) -> DataFrame:
    """Each stored text of a column that isn't blank, and the most frequent text of the same name.

    Of equally frequent ones the least is taken. Texts are counted before they are
    simplified, so that each is simplified once.
    """
    texts = settled(rows.groupBy(column).count()).withColumn("_key", name_key(column)).filter("_key != ''")
    best = F.min(F.struct(-F.col("count"), F.col(column).alias("text"))).over(Window.partitionBy("_key"))
    return texts.select(column, best["text"].alias(out))


def usual_names(rows: DataFrame, column: str, spellings: DataFrame, out: str) -> DataFrame:
    """The standard spelling that most rows of each listing have; the least one if several do."""
    name = spellings.columns[1]
    counts = rows.groupBy("property_id", column).count().join(spellings, column)
    counts = counts.groupBy("property_id", name).agg(F.sum("count").alias("n"))
    return counts.groupBy("property_id").agg(F.min(F.struct(-F.col("n"), F.col(name).alias("text")))["text"].alias(out))


def conform_listings(feed: DataFrame) -> DataFrame:
    """All rows and columns of the feed, with ``district`` and ``standard_type``, one spelling for each name.

    They are read from location and property_type. Where these are NULL or blank, the name that most rows
    of the same listing have is taken, NULL if none has any. Only rows with such a gap are moved to look it up.
    """
    rows, usual = feed, {}
    for column, out in (("location", "district"), ("property_type", "standard_type")):
        spellings = settled(standard_spellings(feed, column, out))
        rows = names_join(rows, spellings, [column])
        usual[out] = usual_names(feed, column, spellings, "_usual")
    named = F.col("district").isNotNull() & F.col("standard_type").isNotNull()
    gaps = rows.filter(~named)
    for out, names in usual.items():
        gaps = lookup_join(gaps, names, ["property_id"]).withColumn(out, F.coalesce(out, "_usual")).drop("_usual")
    rows = rows.filter(named).unionByName(gaps)
    return rows.select(*feed.columns, "district", "standard_type")
