"""Figures month by month: price indices and the record of price models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import is_number
from .listings import accuracy_pct, listed_at, valid_listings
from .names import conform_listings
from .quantiles import counted_medians

DAY = 86_400_000_000  # microseconds


def _day(time: str) -> Column:
    return F.floor(F.unix_micros(time) / DAY).cast("int")


def like_for_like_prices(feed: DataFrame) -> DataFrame:
    """Monthly price index of each district that compares every listing with itself.

    A listing counts if it had a price in the same district in the month before; its price of a month is the
    median. Prices that more than double or halve are taken for errors. ``change`` is the geometric mean of the
    changes, and ``price_index`` starts at 100 and follows it; without any it stays as it was.
    """
    timed = valid_listings(conform_listings(feed)).filter(listed_at().isNotNull() & F.col("district").isNotNull())
    month = F.trunc(F.to_date(F.substring("listing_timestamp", 1, 10)), "month")
    prices = counted_medians(timed.withColumn("month", month), ["district", "month", "property_id"], "price_millions", "price")

    earlier = Window.partitionBy("district", "property_id").orderBy("month")
    last = F.when(F.lag("month").over(earlier) == F.add_months("month", -1), F.lag("price").over(earlier))
    ratio = F.when(F.greatest("price", "_last") <= 2 * F.least("price", "_last"), F.col("price") / F.col("_last"))
    months = prices.withColumn("_last", last).withColumn("_ratio", F.when(F.col("_last").isNotNull(), ratio))
    months = months.groupBy("district", "month").agg(F.count("_ratio").alias("n_matched"), F.avg(F.ln("_ratio")).alias("_log"))
    so_far = F.sum(F.coalesce("_log", F.lit(0.0))).over(Window.partitionBy("district").orderBy("month"))
    return months.select("district", "month", "n_matched", F.exp("_log").alias("change"), (100 * F.exp(so_far)).alias("price_index"))


def estimates_in_force(publications: DataFrame, estimates: DataFrame) -> DataFrame:
    """Each publication with the last estimate of every model version that existed when it arrived.

    ``publications`` has property_id and arrived_at. Those that no version had an estimate for are left out.
    Of estimates of the same time the greatest counts; an estimate of the very time of arrival existed.

    Listings are looked at day by day, each day beginning with the last estimate of earlier days. So one listing
    with very many publications and estimates is dealt over as many tasks as it has days.
    """
    keys = ["property_id", "model_version"]
    usable = estimates.filter(is_number("predicted_price")).groupBy(*keys, "scored_at").agg(F.max("predicted_price").alias("predicted_price"))
    usable = usable.withColumn("_day", _day("scored_at"))
    rows = publications.withColumn("_day", _day("arrived_at"))

    daily = usable.groupBy(*keys, "_day").agg(F.max_by("predicted_price", "scored_at").alias("_last"))
    asked = rows.select("property_id", "_day").distinct().join(usable.select(*keys).distinct(), "property_id")
    days = asked.withColumn("_asked", F.lit(True)).join(daily, [*keys, "_day"], "full")
    before = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.last("_last", ignorenulls=True).over(before)).filter("_asked")

    judged = rows.join(days.select(*keys, "_day", "_before"), ["property_id", "_day"]).withColumn("_time", F.col("arrived_at"))
    known = usable.withColumnRenamed("scored_at", "_time")
    by_time = Window.partitionBy(*keys, "_day").orderBy("_time", F.col("arrived_at").isNotNull())
    latest = F.last("predicted_price", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    out = judged.unionByName(known, allowMissingColumns=True).withColumn("predicted_price", F.coalesce(latest, "_before"))
    return out.filter("arrived_at IS NOT NULL AND predicted_price IS NOT NULL").select(
        *publications.columns, "model_version", "predicted_price"
    )


def backtest_estimates(feed: DataFrame, estimates: DataFrame) -> DataFrame:
    """Mean and median accuracy of each model version by month of arrival, judged only by what it knew then."""
    seen = valid_listings(feed).groupBy("property_id", "arrived_at", "price_millions").agg(F.count(F.lit(1)).alias("n"))
    month = F.trunc(F.date_from_unix_date(_day("arrived_at")), "month").alias("month")
    judged = estimates_in_force(seen, estimates).select("model_version", month, accuracy_pct().alias("accuracy"), "n")
    keys = ["model_version", "month"]
    counts = judged.groupBy(*keys, "accuracy").agg(F.sum("n").alias("n"))
    means = counts.groupBy(*keys).agg(
        F.sum("n").alias("n_rows"), (F.sum(F.col("accuracy") * F.col("n")) / F.sum("n")).alias("mean_accuracy")
    )
    return means.join(counted_medians(counts, keys, "accuracy", "median_accuracy", "n"), keys)
