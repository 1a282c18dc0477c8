"""Session helpers: table paths and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    This is ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and Spark runs in local mode, a fresh folder under
    the system temporary directory is created and registered as the
    checkpoint folder. On a cluster an unset value is an error, because a
    machine-local folder is not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="propcast-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root, named by ``parts``."""
    return "/".join([shared_root(spark), *parts])


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return work_dir(spark, "runs", f"{kind}-{uuid.uuid4().hex[:12]}")


def settled(frame: DataFrame) -> DataFrame:
    """The rows of a frame, computed once and kept in the shared checkpoint folder."""
    spark = frame.sparkSession
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return frame.checkpoint()


def data_key(data_dir: str) -> str:
    """Short stable key of a data folder, used to name stored models."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))
