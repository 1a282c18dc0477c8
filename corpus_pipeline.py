"""From raw documents to packed training sequences.

Each stage reads what the one before it has written. All but the last keep the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propcast.llm.jaccard import similar_texts
from propcast.llm.mixing import WORD, mixed
from propcast.llm.packing import packed_sequences
from propcast.llm.private import masked
from propcast.llm.quality import resampled
from propcast.session import fresh_dir, read_table


def select_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the sample of good text holds."""
    rows, least = resampled(docs, read_table(spark, data_dir, "labels"))
    return rows.where(F.col("key") >= least).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first row of each group of similar texts, in the order of the table. Texts without words stay.

    Rows are numbered and stored for that, so that several rows of one doc_id are told apart.
    """
    folder = fresh_dir(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = similar_texts(rows.select(F.col("_row").alias("doc_id"), "text"))
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return masked(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents, so that sources have their weights. The last one of a source may be cut."""
    rows = mixed(docs).select("row", "size", F.explode("draws").alias("draw"))
    cut = F.array_join(F.slice(F.regexp_extract_all("row.text", F.lit(WORD), F.lit(0)), 1, F.col("draw.words").cast("int")), " ")
    text = F.when(F.col("draw.words") == F.col("size"), F.col("row.text")).otherwise(cut)
    taken = rows.select("row.*", text.alias("_text")).drop("text").withColumnRenamed("_text", "text")
    return taken.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 1024."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("select good text", select_good_text),
    ("drop near copies", drop_near_copies),
    ("mask personal data", mask_personal_data),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = read_table(spark, data_dir, "documents"), fresh_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
