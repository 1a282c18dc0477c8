"""Tables read from the first usable of several locations, and tables
written whole."""

from __future__ import annotations

import time
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession


class NoUsableSource(RuntimeError):
    """None of the candidate locations could be read or held rows."""


def try_read(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None when it is missing or unreadable."""
    try:
        df = spark.read.format(fmt).load(path)
        df.schema
    except (PySparkException, Py4JJavaError):
        return None
    return df


def first_nonempty(spark: SparkSession, candidates: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """The first candidate that can be read and holds at least one row.

    Candidates are tried in order and later ones are not touched once one
    qualifies. Emptiness is tested with a one-row probe, not a count. When
    none qualifies, ``NoUsableSource`` is raised; no data is made up.
    """
    tried = []
    for path in candidates:
        df = try_read(spark, path, fmt)
        if df is None:
            tried.append(f"{path}: unreadable")
            continue
        try:
            empty = df.isEmpty()
        except (PySparkException, Py4JJavaError) as exc:  # a file that lists but cannot be decoded
            tried.append(f"{path}: {type(exc).__name__}")
            continue
        if empty:
            tried.append(f"{path}: empty")
            continue
        return df
    raise NoUsableSource("no candidate table holds rows: " + "; ".join(tried))


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace the whole content of the table at ``path``; read it with ``read_overwritten``.

    Each write makes a folder of its own, which becomes the table with the marker
    that Spark leaves there when all rows are written. Readers see the old table until then, also if the
    write fails, and ``df`` may come from the table itself. Old folders stay.
    """
    df.write.parquet(f"{path.rstrip('/')}/version={time.time_ns():020d}")


def read_overwritten(spark: SparkSession, path: str) -> DataFrame:
    """The last content that was wholly written to the table at ``path``."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    markers = hadoop.Path(f"{path.rstrip('/')}/version=*/_SUCCESS")
    found = markers.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(markers)
    if not found:
        raise NoUsableSource(f"{path}: never written")
    return spark.read.parquet(max(x.getPath().getParent().toString() for x in found))


def read_table_merged(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(path)
