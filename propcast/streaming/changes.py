"""Streams that keep figures up to date: weekly prices, current listings and price alerts.

Totals and current rows live in the state of their stream. Each micro-batch adds the rows that it
changed to a table, under its own number, so a batch that runs again replaces what it wrote. Readers
take the last row of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import listings, reports
from ..schemas import FEED_ROW
from ..sources.files import listing_file_stream
from .listings import DEFAULT_INTERVAL, batch_table, trigger_of

LATENESS = "30 days"
ROW_COLUMNS = [f.name for f in FEED_ROW.fields]


def _start_changes(changes: DataFrame, table: str, checkpoint: str, interval: str | None, mode: str = "update") -> StreamingQuery:
    """Write what each micro-batch changes to its own part of ``table``."""
    return (
        changes.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_of(interval))
        .foreachBatch(lambda b, i: b.write.mode("overwrite").parquet(batch_table(table, b, i)))
        .start()
    )


def last_changes(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The last published row of each key."""
    rows = spark.read.parquet(table)
    values = [c for c in rows.columns if c not in (*keys, "query_id", "batch_id")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_last")).select(*keys, "_last.*")


def weekly_prices(rows: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Listing count and mean price of valid rows by location and week of the listing time.

    On a stream, a row counts if its listing time is at most ``lateness`` before the latest one in earlier
    micro-batches. Weeks that end before that are let go; rows that come later still are left out.
    """
    timed = listings.valid_listings(rows).withColumn("listed", listings.listed_at()).filter("listed IS NOT NULL")
    week = F.window("listed", "7 days", startTime="4 days")  # 1970-01-05 was a Monday
    totals = timed.withWatermark("listed", lateness).groupBy("location", week.alias("week")).agg(
        F.count(F.lit(1)).alias("listing_count"), F.avg("price_millions").alias("avg_price")
    )
    days = F.floor(F.unix_micros("week.start") / 86_400_000_000).cast("int")
    return totals.select("location", F.date_from_unix_date(days).alias("week"), "listing_count", "avg_price")


def start_weekly_prices(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    lateness: str = LATENESS,
    interval: str | None = DEFAULT_INTERVAL,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep weekly prices of landed listing files in ``table``; read it with ``read_weekly_prices``."""
    changes = weekly_prices(listing_file_stream(spark, source, max_files_per_trigger), lateness)
    return _start_changes(changes, table, checkpoint, interval)


def read_weekly_prices(spark: SparkSession, table: str) -> DataFrame:
    return last_changes(spark, table, ["location", "week"])


def current_listings(rows: DataFrame) -> DataFrame:
    """The newest publication of each listing among the valid rows, all its columns unchanged.

    Newest is the latest listing time (rows without one come before all others), then the latest arrival,
    then the greatest row.
    """
    order = F.struct(listings.listed_at().alias("listed"), F.col("arrived_at").alias("landed"), *ROW_COLUMNS)
    return listings.valid_listings(rows).groupBy(F.col("property_id").alias("_id")).agg(F.max(order).alias("_row")).select(
        *(f"_row.{c}" for c in ROW_COLUMNS)
    )


def start_current_listings(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the current row of each listing in ``table``; read it with ``read_current_listings``.

    The landed files hold whole feed rows.
    """
    changes = current_listings(listing_file_stream(spark, source, max_files_per_trigger, FEED_ROW))
    return _start_changes(changes, table, checkpoint, interval)


def read_current_listings(spark: SparkSession, table: str) -> DataFrame:
    return last_changes(spark, table, ["property_id"]).select(*ROW_COLUMNS)


def store_price_ranges(feed: DataFrame, path: str) -> None:
    """Store the usual price range of each location: the fences of its box plot."""
    stats = reports.price_box_stats(listings.analytics_rows(feed))
    reach = 1.5 * F.col("iqr")
    stats.select("location", (F.col("q1") - reach).alias("lower_fence"), (F.col("q3") + reach).alias("upper_fence")).write.parquet(path)


def price_alerts(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """The valid rows whose price lies outside the range of their location. A price on a fence is inside."""
    price = F.col("price_millions")
    beyond = lambda fence: F.abs(price - F.col(fence)) > 1e-9 * F.abs(F.col(fence))
    alert = F.when((price < F.col("lower_fence")) & beyond("lower_fence"), "low").when(
        (price > F.col("upper_fence")) & beyond("upper_fence"), "high"
    )
    return (
        listings.valid_listings(rows).join(ranges, "location")
        .select("property_id", "location", "property_type", "price_millions", "lower_fence", "upper_fence", alert.alias("alert"))
        .filter("alert IS NOT NULL")
    )


def start_price_alerts(
    spark: SparkSession,
    source: str,
    ranges: str,
    table: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Add an alert to ``table`` for each landed row whose price lies outside the stored ``ranges``."""
    alerts = price_alerts(listing_file_stream(spark, source, max_files_per_trigger), spark.read.parquet(ranges))
    return _start_changes(alerts, table, checkpoint, interval, "append")
