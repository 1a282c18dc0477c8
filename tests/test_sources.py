"""The first usable table of several places, and joins on keys with very many rows."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from propcast.operators.joins import lookup_join
from propcast.sources import tables


def test_unreadable_and_empty_tables_are_passed_over(spark, tmp_path):
    (tmp_path / "broken.parquet").write_text("corrupted on purpose for the test")
    spark.range(0).write.parquet(f"{tmp_path}/empty")
    spark.range(3).write.parquet(f"{tmp_path}/full")
    unusable = [f"{tmp_path}/missing", f"{tmp_path}/broken.parquet", f"{tmp_path}/empty"]
    assert tables.first_nonempty(spark, [*unusable, f"{tmp_path}/full"]).count() == 3
    with pytest.raises(tables.NoUsableSource):
        tables.first_nonempty(spark, unusable)


def test_lookup_join_deals_hot_and_missing_keys_over_tasks(spark):
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in plain}
    key = F.when(F.col("id") % 3 == 0, None).when(F.col("id") % 3 == 1, "hot").otherwise(F.col("id").cast("string"))
    rows = spark.range(12_000).withColumn("key", key)
    table = spark.createDataFrame([("hot", 1), ("5", 2), (None, 3)], "key string, value int")
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        joined = lookup_join(rows, table, ["key"])
        sizes = [r[0] for r in joined.groupBy(F.spark_partition_id()).count().select("count").collect()]
        values = {r.value: r["count"] for r in joined.groupBy("value").count().collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert values == {None: 7999, 1: 4000, 2: 1}
    assert max(sizes) < 2 * 12_000 / 8


def test_a_failed_overwrite_leaves_the_old_table(spark, tmp_path):
    path = f"{tmp_path}/table"
    with pytest.raises(tables.NoUsableSource):
        tables.read_overwritten(spark, path)
    tables.overwrite_table(spark.range(5), path)
    broken = F.when(F.col("id") == 99, F.raise_error(F.lit("broken on purpose"))).otherwise(F.col("id"))
    with pytest.raises(PySparkException):
        tables.overwrite_table(spark.range(0, 100, 1, 4).select(broken.cast("long").alias("id")), path)
    assert tables.read_overwritten(spark, path).count() == 5
    tables.overwrite_table(tables.read_overwritten(spark, path).withColumn("more", F.lit(1)), path)
    assert tables.read_overwritten(spark, path).agg(F.sum("more")).first()[0] == 5
