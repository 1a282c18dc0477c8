"""Market reports over listing and analytics rows.

Grouped text keys are used exactly as stored. Reports that follow chart
semantics (district summaries, distributions, box plots) leave NULL keys out;
the segment tables keep NULL as a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import bands
from ..functions.text import is_number
from . import listings
from .joins import lookup_join


def segment_price_totals(enriched: DataFrame) -> DataFrame:
    """Count, mean price and mean rounded unit price per location and type,
    unordered; a stream keeps these as running state."""
    return enriched.groupBy("location", "property_type").agg(
        F.count(F.lit(1)).alias("count"),
        F.round(F.avg("price_millions"), 2).alias("avg_price"),
        F.round(F.avg("price_per_sqm"), 0).alias("avg_price_per_sqm"),
    )


def segment_prices(enriched: DataFrame) -> DataFrame:
    """Count, mean price and mean rounded unit price per location and type."""
    return segment_price_totals(enriched).orderBy(
        F.asc_nulls_first("location"), F.asc_nulls_first("property_type")
    )


def summary_stats(analytics: DataFrame) -> DataFrame:
    """Unrounded count and means per location and type, for storage."""
    return analytics.groupBy("location", "property_type").agg(
        F.count(F.lit(1)).alias("property_count"),
        F.avg("price_millions").alias("avg_price"),
        F.avg("area_sqm").alias("avg_area"),
        F.avg("price_per_sqm").alias("avg_price_per_sqm"),
    )


def segment_summary(analytics: DataFrame) -> DataFrame:
    """Rounded means and luxury count per location and type, report order."""
    return (
        analytics.groupBy("location", "property_type")
        .agg(
            F.count(F.lit(1)).alias("property_count"),
            F.round(F.avg("price_millions"), 2).alias("avg_price"),
            F.round(F.avg("area_sqm"), 1).alias("avg_area"),
            F.round(F.avg("price_per_sqm"), 0).alias("avg_price_per_sqm"),
            F.count_if(F.col("is_luxury")).alias("luxury_count"),
        )
        .orderBy(
            F.asc_nulls_first("location"), F.desc_nulls_last("avg_price"), F.asc_nulls_first("property_type")
        )
    )


def ordered_report(summary: DataFrame) -> DataFrame:
    """The segment summary with explicit report positions.

    The window has no partition key, so it runs in one task; its input is one
    row per (location, type) segment, which the number of districts and types
    bounds, not the number of listings.
    """
    order = Window.orderBy(
        F.asc_nulls_first("location"), F.desc_nulls_last("avg_price"), F.asc_nulls_first("property_type")
    )
    cols = [c for c in summary.columns]
    return summary.select(F.row_number().over(order).cast("int").alias("position"), *cols).orderBy("position")


def record_count(feed: DataFrame) -> DataFrame:
    return feed.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(listings.is_valid_listing()).alias("n_valid"),
        F.count_distinct("property_id").alias("n_listings"),
    )


def market_kpis(analytics: DataFrame, priced: DataFrame | None = None) -> DataFrame:
    """Headline figures with the exact interpolated median price.

    ``priced`` may hold the same listings without model columns, so that the
    median is taken before the join with the estimates.
    """
    from .quantiles import exact_quantiles

    base = analytics.agg(
        F.count(F.lit(1)).alias("total_properties"),
        F.avg("price_millions").alias("avg_price"),
        F.avg("area_sqm").alias("avg_area"),
        F.count_if(F.col("is_luxury")).alias("luxury_count"),
        F.avg("prediction_accuracy").alias("avg_accuracy"),
    )
    prices = (analytics if priced is None else priced).select(F.lit(0).alias("_all"), "price_millions")
    median = exact_quantiles(prices, ["_all"], "price_millions", {"median_price": 0.5})
    joined = base.withColumn("_all", F.lit(0)).join(median.select("_all", "median_price"), "_all", "left")
    return joined.select(
        "total_properties",
        "avg_price",
        "median_price",
        "avg_area",
        "luxury_count",
        F.when(
            F.col("total_properties") > 0, 100.0 * F.col("luxury_count") / F.col("total_properties")
        ).alias("luxury_pct"),
        "avg_accuracy",
    )


def market_overview(analytics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """One row of rounded market figures with an approximate median."""
    return analytics.agg(
        F.count(F.lit(1)).alias("total_properties"),
        F.round(F.avg("price_millions"), 2).alias("avg_price"),
        F.round(F.percentile_approx("price_millions", 0.5, accuracy), 2).alias("median_price"),
        F.round(F.min("price_millions"), 2).alias("min_price"),
        F.round(F.max("price_millions"), 2).alias("max_price"),
        F.round(F.avg("area_sqm"), 1).alias("avg_area"),
        F.count_distinct("location").alias("districts_covered"),
        F.count_if(F.col("is_luxury")).alias("luxury_properties"),
        F.round(F.avg("prediction_accuracy"), 1).alias("avg_model_accuracy"),
    )


def location_summary(analytics: DataFrame) -> DataFrame:
    """Per district: priced listings, mean and exact median price, mean area
    and unit price, rounded to 2 places, most expensive first."""
    from .quantiles import exact_quantiles

    rows = analytics.filter(F.col("location").isNotNull())
    agg = rows.groupBy("location").agg(
        F.count("price_millions").alias("property_count"),
        F.avg("price_millions").alias("avg_price"),
        F.avg("area_sqm").alias("avg_area"),
        F.avg("price_per_sqm").alias("avg_price_per_sqm"),
    )
    med = exact_quantiles(rows, ["location"], "price_millions", {"median_price": 0.5})
    out = agg.join(med, ["location"], "left").select(
        "location",
        "property_count",
        F.round("avg_price", 2).alias("avg_price"),
        F.round("median_price", 2).alias("median_price"),
        F.round("avg_area", 2).alias("avg_area"),
        F.round("avg_price_per_sqm", 2).alias("avg_price_per_sqm"),
    )
    return out.orderBy(F.desc_nulls_last("avg_price"), F.asc("location"))


def type_distribution(analytics: DataFrame) -> DataFrame:
    """Rows per property type and each type's share, largest first. The share
    window runs over one row per type."""
    counts = analytics.filter(F.col("property_type").isNotNull()).groupBy("property_type").agg(
        F.count(F.lit(1)).alias("count")
    )
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(
        "property_type", "count", (100.0 * F.col("count") / total).alias("share_pct")
    ).orderBy(F.desc("count"), F.asc("property_type"))


def accuracy_by_location(analytics: DataFrame) -> DataFrame:
    rows = analytics.filter(F.col("location").isNotNull())
    return (
        rows.groupBy("location")
        .agg(
            F.round(F.avg("prediction_accuracy"), 2).alias("avg_accuracy"),
            F.round(F.stddev_samp("prediction_accuracy"), 2).alias("accuracy_stddev"),
            F.count("property_id").alias("sample_size"),
        )
        .orderBy(F.desc_nulls_last("avg_accuracy"), F.asc("location"))
    )


def category_counts(analytics: DataFrame) -> DataFrame:
    keys = ["location", "property_type", "price_category"]
    rows = analytics.filter(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull() & F.col(keys[2]).isNotNull())
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def category_rollup(analytics: DataFrame) -> DataFrame:
    """Subtotals at each level of location > type > price category, with a
    grand total; level is the number of keys set."""
    keys = ["location", "property_type", "price_category"]
    rows = analytics.filter(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull() & F.col(keys[2]).isNotNull())
    out = rows.rollup(*keys).agg(F.count(F.lit(1)).alias("count"), F.grouping_id().alias("_gid"))
    level = F.lit(3) - F.bit_count(F.col("_gid"))
    return out.select(level.cast("int").alias("level"), *keys, "count")


def daily_trends(analytics: DataFrame) -> DataFrame:
    rows = analytics.filter(F.col("listing_date").isNotNull())
    return (
        rows.groupBy(F.to_date("listing_date").alias("listing_date"))
        .agg(F.count("property_id").alias("listing_count"), F.avg("price_millions").alias("avg_price"))
        .orderBy("listing_date")
    )


def histogram(values: DataFrame, column: str, bins: int = 15) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the least to the greatest
    value, the last bin closed; empty bins included; no rows without values.

    The range is one aggregate over the column; the two scalars are then
    literals of the binning query, so no join is needed.
    """
    v = values.select(F.col(column).alias("v")).filter(is_number("v"))
    lo, hi = v.agg(F.min("v"), F.max("v")).first()
    spark = values.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, bin_low double, bin_high double, count bigint")
    width = (hi - lo) / bins
    if width > 0:
        raw = F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1
        idx = F.least(F.greatest(raw, F.lit(1)), F.lit(bins))
    else:
        idx = F.lit(1)
    counts = v.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_low"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_high"),
    )
    if width > 0:
        edges = edges.withColumn(
            "bin_high", F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.col("bin_high"))
        )
    return (
        edges.join(counts, "bin", "left")
        .select("bin", "bin_low", "bin_high", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
        .orderBy("bin")
    )


def box_stats(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Quartiles (linear interpolation), whiskers at the furthest values within
    1.5 × IQR of the quartiles, and the outlier count per group."""
    from .quantiles import exact_quantiles

    data = rows.select(*keys, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    q = exact_quantiles(data, keys, "_v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    joined = data.join(q, keys, "inner")
    fences = joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("_v") >= lo, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= hi, F.col("_v"))).alias("upper_whisker"),
        F.count_if((F.col("_v") < lo) | (F.col("_v") > hi)).alias("n_outliers"),
    )
    return fences.join(q, keys, "inner").select(
        *keys, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "n_outliers"
    )


def price_box_stats(analytics: DataFrame) -> DataFrame:
    return box_stats(analytics.filter(F.col("location").isNotNull()), ["location"], "price_millions")


def unit_price_box_stats(analytics: DataFrame) -> DataFrame:
    rows = analytics.filter(F.col("property_type").isNotNull() & F.col("area_category").isNotNull())
    return box_stats(rows, ["property_type", "area_category"], "price_per_sqm")


def price_box_stats_approx(analytics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per district from a bounded-memory sketch."""
    rows = analytics.filter(F.col("location").isNotNull() & F.col("price_millions").isNotNull())
    q = F.percentile_approx("price_millions", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    return rows.groupBy("location").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "location", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )


def prediction_range(analytics: DataFrame) -> DataFrame:
    return analytics.agg(
        F.least(F.min("price_millions"), F.min("predicted_price")).alias("range_min"),
        F.greatest(F.max("price_millions"), F.max("predicted_price")).alias("range_max"),
    )


def best_value_top_k(enriched: DataFrame, k: int = 20, min_area: float = 50.0) -> DataFrame:
    """The k listings over ``min_area`` m² with the lowest unit price. Each
    task keeps only its own k best rows before the final merge."""
    keys = ["price_per_sqm", "property_id", "location", "property_type", "price_millions", "area_sqm"]
    order = [F.asc_nulls_last(c) for c in keys]
    top = enriched.filter(F.col("area_sqm") > min_area).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "property_id",
        "location",
        "property_type",
        "price_millions",
        "area_sqm",
        "price_per_sqm",
        bands.value_rating("price_per_sqm").alias("value_rating"),
    ).orderBy("rank")


def preview(rows: DataFrame, n: int = 10) -> DataFrame:
    return rows.limit(n)


def regression_rmse(valid: DataFrame, estimates: DataFrame) -> DataFrame:
    """RMSE of each stored model version against the listed prices."""
    best = listings.latest_estimates(estimates, model_version=None)
    paired = lookup_join(valid, best, ["property_id"], "inner")
    agg = paired.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col("price_millions") - F.col("predicted_price"), 2))).alias("rmse"),
    )
    versions = estimates.select("model_version").distinct()
    return versions.join(agg, "model_version", "left").select(
        "model_version", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "rmse"
    )


def accuracy_report(scored: DataFrame) -> DataFrame:
    """Number of listings, mean and sample standard deviation of accuracy per district."""
    rows = scored.filter(F.col("location").isNotNull())
    return rows.groupBy("location").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("prediction_accuracy").alias("avg_accuracy"),
        F.stddev_samp("prediction_accuracy").alias("accuracy_stddev"),
    )


