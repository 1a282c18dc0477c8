"""Listing and market-report jobs over the listing feed and stored estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import bands
from ..functions.geo import distance_to_center as add_center_distance
from ..operators import homes, listings, names, reports, trends
from ..session import read_table
from ..streaming.changes import current_listings


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_feed")


def _analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.analytics_table(_feed(spark, data_dir), read_table(spark, data_dir, "price_estimates"))


def _listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.analytics_rows(_feed(spark, data_dir))


def enrich_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.enrich_listings(_feed(spark, data_dir))


def valid_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.valid_listings(_feed(spark, data_dir))


def rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.rejected_listings(_feed(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.late_arrivals(_feed(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.price_history(_feed(spark, data_dir))


def conform_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row with one standard spelling of its district and type."""
    return names.conform_listings(_feed(spark, data_dir))


def like_for_like_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """How did prices of the same listings change from month to month?"""
    return trends.like_for_like_prices(_feed(spark, data_dir))


def backtest_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good was each price model, month by month, on what it knew then?"""
    return trends.backtest_estimates(_feed(spark, data_dir), read_table(spark, data_dir, "price_estimates"))


def same_home_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which current listings advertise the same home?"""
    return homes.same_home_listings(current_listings(_feed(spark, data_dir)))


def segment_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_prices(enrich_listings(spark, data_dir))


def price_per_sqm(spark: SparkSession, data_dir: str) -> DataFrame:
    unit = listings.unit_price()
    return _feed(spark, data_dir).select(
        "property_id",
        "price_millions",
        "area_sqm",
        unit.alias("price_per_sqm"),
        F.round(unit, 0).alias("price_per_sqm_rounded"),
    )


def area_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed(spark, data_dir).select(
        "property_id",
        "area_sqm",
        bands.area_category("area_sqm", "stream").alias("area_category"),
        bands.area_category("area_sqm", "dashboard").alias("area_category_dashboard"),
    )


def price_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed(spark, data_dir).select(
        "property_id",
        "price_millions",
        bands.price_category("price_millions", "stream").alias("price_category"),
        bands.price_category("price_millions", "dashboard").alias("price_category_dashboard"),
    )


def luxury_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed(spark, data_dir).select(
        "property_id", "price_millions", bands.luxury_flag("price_millions").alias("is_luxury")
    )


def value_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_listings(spark, data_dir).select(
        "property_id", "price_per_sqm", bands.value_rating("price_per_sqm").alias("value_rating")
    )


def processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.processing_time(_feed(spark, data_dir).select("property_id", "listing_timestamp"))


def listing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.listing_dates(_feed(spark, data_dir).select("property_id", "listing_timestamp"))


def distance_to_center(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _feed(spark, data_dir).select("property_id", "latitude", "longitude")
    return add_center_distance(rows, out="distance_km")


def report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.report_columns(enrich_listings(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview(report_columns(spark, data_dir), 10)


def optional_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.optional_columns(_feed(spark, data_dir))


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = listings.valid_listings(_feed(spark, data_dir))
    scored = listings.with_estimates(valid, read_table(spark, data_dir, "price_estimates"))
    return scored.select("property_id", "price_millions", "predicted_price", "prediction_accuracy")


def analytics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _analytics(spark, data_dir)


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.record_count(_feed(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_summary(_listing_rows(spark, data_dir))


def ordered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ordered_report(segment_summary(spark, data_dir))


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.market_kpis(_analytics(spark, data_dir), _listing_rows(spark, data_dir))


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.market_overview(_analytics(spark, data_dir))


def location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.location_summary(_listing_rows(spark, data_dir))


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.type_distribution(_listing_rows(spark, data_dir))


def accuracy_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.accuracy_by_location(_analytics(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_counts(_listing_rows(spark, data_dir))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_rollup(_listing_rows(spark, data_dir))


def daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_trends(_listing_rows(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.histogram(_listing_rows(spark, data_dir), "price_millions")


def accuracy_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.histogram(_analytics(spark, data_dir), "prediction_accuracy")


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_box_stats(_listing_rows(spark, data_dir))


def unit_price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unit_price_box_stats(_listing_rows(spark, data_dir))


def price_box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_box_stats_approx(_listing_rows(spark, data_dir))


def prediction_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.prediction_range(_analytics(spark, data_dir))


def best_value_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.best_value_top_k(enrich_listings(spark, data_dir), k=20)


def regression_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = listings.valid_listings(_feed(spark, data_dir))
    return reports.regression_rmse(valid, read_table(spark, data_dir, "price_estimates"))


# DuckDB SQL stating what some of the reports above return, over the tables
# registered as views under their own names. Used to test the jobs.

VALID_LISTING_SQL = (
    "price_millions IS NOT NULL AND NOT isnan(price_millions) AND price_millions > 0"
    " AND area_sqm IS NOT NULL AND NOT isnan(area_sqm) AND area_sqm > 0"
)

SEGMENT_PRICES_SQL = f"""
SELECT location, property_type, count(*) AS count,
       round(avg(price_millions), 2) AS avg_price,
       round(avg(round(price_millions * 1e6 / area_sqm, 0)), 0) AS avg_price_per_sqm
FROM listing_feed WHERE {VALID_LISTING_SQL}
GROUP BY location, property_type
ORDER BY location NULLS FIRST, property_type NULLS FIRST
"""

RECORD_COUNT_SQL = f"""
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE {VALID_LISTING_SQL}) AS n_valid,
       count(DISTINCT property_id) AS n_listings
FROM listing_feed
"""

TYPE_DISTRIBUTION_SQL = f"""
SELECT property_type, count(*) AS count, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM listing_feed WHERE {VALID_LISTING_SQL} AND property_type IS NOT NULL
GROUP BY property_type ORDER BY count DESC, property_type
"""

CATEGORY_COUNTS_SQL = f"""
SELECT location, property_type,
       CASE WHEN price_millions < 3 THEN 'Budget' WHEN price_millions < 8 THEN 'Mid-range'
            ELSE 'Premium' END AS price_category,
       count(*) AS count
FROM listing_feed
WHERE {VALID_LISTING_SQL} AND location IS NOT NULL AND property_type IS NOT NULL
GROUP BY 1, 2, 3
"""

DAILY_TRENDS_SQL = f"""
WITH dated AS (
  SELECT property_id, price_millions,
         CASE WHEN regexp_matches(listing_timestamp, '(?s)^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T].*)?$')
              THEN TRY_CAST(substr(listing_timestamp, 1, 10) AS DATE) END AS listing_date
  FROM listing_feed WHERE {VALID_LISTING_SQL}
)
SELECT listing_date, count(property_id) AS listing_count, avg(price_millions) AS avg_price
FROM dated WHERE listing_date IS NOT NULL
GROUP BY listing_date ORDER BY listing_date
"""

LOCATION_SUMMARY_SQL = f"""
SELECT location, count(price_millions) AS property_count,
       round(avg(price_millions), 2) AS avg_price,
       round(quantile_cont(price_millions, 0.5), 2) AS median_price,
       round(avg(area_sqm), 2) AS avg_area,
       round(avg(round(price_millions * 1e6 / area_sqm, 0)), 2) AS avg_price_per_sqm
FROM listing_feed WHERE {VALID_LISTING_SQL} AND location IS NOT NULL
GROUP BY location ORDER BY avg_price DESC NULLS LAST, location
"""

PRICE_BOX_STATS_SQL = f"""
WITH rows AS (
  SELECT location, price_millions AS v FROM listing_feed
  WHERE {VALID_LISTING_SQL} AND location IS NOT NULL
), q AS (
  SELECT location, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM rows GROUP BY location
)
SELECT q.location, count(*) AS n, q1, median, q3, q3 - q1 AS iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM rows JOIN q USING (location)
GROUP BY q.location, q1, median, q3
"""

REGRESSION_RMSE_SQL = f"""
WITH usable AS (
  SELECT property_id, model_version, predicted_price,
         row_number() OVER (PARTITION BY property_id, model_version
                            ORDER BY scored_at DESC, predicted_price DESC) AS rn
  FROM price_estimates WHERE predicted_price IS NOT NULL AND NOT isnan(predicted_price)
), best AS (SELECT * FROM usable WHERE rn = 1),
paired AS (
  SELECT b.model_version, f.price_millions, b.predicted_price
  FROM listing_feed f JOIN best b USING (property_id) WHERE {VALID_LISTING_SQL}
), agg AS (
  SELECT model_version, count(*) AS n,
         sqrt(avg(power(price_millions - predicted_price, 2))) AS rmse
  FROM paired GROUP BY model_version
)
SELECT v.model_version, coalesce(agg.n, 0) AS n, agg.rmse
FROM (SELECT DISTINCT model_version FROM price_estimates) v LEFT JOIN agg USING (model_version)
"""
