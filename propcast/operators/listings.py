"""Listing records: validity, unit price, bands, dates, estimates, analytics rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import bands
from ..functions.geo import distance_to_center
from ..functions.text import is_number
from ..schemas import ANALYTICS, LISTING_FIELDS
from .joins import lookup_join

LISTING_COLUMNS = [f.name for f in LISTING_FIELDS.fields]
DEFAULT_MODEL_VERSION = "rf-2024.3"


def price_ok(price: str = "price_millions") -> Column:
    return is_number(price) & (F.col(price) > 0)


def area_ok(area: str = "area_sqm") -> Column:
    return is_number(area) & (F.col(area) > 0)


def is_valid_listing(price: str = "price_millions", area: str = "area_sqm") -> Column:
    """Price and area both present, not NaN and positive."""
    return price_ok(price) & area_ok(area)


def valid_listings(df: DataFrame) -> DataFrame:
    """Rows with a usable price and area, columns unchanged."""
    return df.filter(is_valid_listing())


def rejected_listings(df: DataFrame) -> DataFrame:
    """Rows that fail validity, with ``reason``: 'price' when the price
    fails, else 'area'. Together with ``valid_listings`` this is the input."""
    return df.filter(~F.coalesce(is_valid_listing(), F.lit(False))).withColumn(
        "reason", F.when(~F.coalesce(price_ok(), F.lit(False)), "price").otherwise("area")
    )


def unit_price(price: str = "price_millions", area: str = "area_sqm") -> Column:
    """VND per m²; NULL when an input is NULL or NaN or the area is 0."""
    p, a = F.col(price), F.col(area)
    return F.when(is_number(price) & is_number(area), F.try_divide(p * 1e6, a))


def processing_time(df: DataFrame, clock: dt.datetime | None = None, out: str = "processed_timestamp") -> DataFrame:
    """Stamp rows with the batch's processing time, or with a fixed clock.

    ``current_timestamp`` is evaluated once per query (once per micro-batch
    in a stream), so every row of a batch carries the same value.
    """
    stamp = F.current_timestamp() if clock is None else F.lit(clock).cast("timestamp")
    return df.withColumn(out, stamp)


def enrich_listings(df: DataFrame, clock: dt.datetime | None = None, preset: str = "stream") -> DataFrame:
    """The eight listing fields of valid rows, plus rounded unit price, size
    and price bands and the processing time. Serves batch and stream."""
    out = valid_listings(df.select(*LISTING_COLUMNS))
    out = out.select(
        *LISTING_COLUMNS,
        F.round(F.col("price_millions") * 1e6 / F.col("area_sqm"), 0).alias("price_per_sqm"),
        bands.area_category("area_sqm", preset).alias("area_category"),
        bands.price_category("price_millions", preset).alias("price_category"),
    )
    return processing_time(out, clock)


REPORT_COLUMNS = [
    "property_id",
    "location",
    "property_type",
    "area_sqm",
    "price_millions",
    "price_per_sqm",
    "area_category",
    "price_category",
]
MONITOR_COLUMNS = ["property_id", "location", "property_type", "price_millions", "area_sqm", "price_per_sqm"]


def report_columns(enriched: DataFrame) -> DataFrame:
    return enriched.select(*REPORT_COLUMNS)


def monitor_columns(enriched: DataFrame) -> DataFrame:
    return enriched.select(*MONITOR_COLUMNS)


# Listing time text: a leading yyyy-MM-dd date, then the end, a space or 'T'.
DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$"
FULL_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def listing_date(c: str = "listing_timestamp") -> Column:
    text = F.col(c)
    return F.when(
        text.rlike("(?s)" + DATE_PREFIX), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    )


def listing_ts(c: str = "listing_timestamp") -> Column:
    text = F.col(c)
    return F.when(text.rlike(FULL_TIMESTAMP), F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)))


def listing_dates(df: DataFrame, c: str = "listing_timestamp") -> DataFrame:
    """Date, timestamp and canonical text of the listing time."""
    return (
        df.withColumn("listing_date", listing_date(c))
        .withColumn("listing_ts", listing_ts(c))
        .withColumn("listing_ts_text", F.date_format("listing_ts", TIMESTAMP_FORMAT))
    )


def latest_estimates(estimates: DataFrame, model_version: str | None = DEFAULT_MODEL_VERSION) -> DataFrame:
    """One usable estimate per (property_id, model_version): the latest by
    scored_at, ties by the greater price. NULL and NaN estimates never win.

    These are aggregations, not a window, so a listing scored very often is
    combined map-side instead of landing whole in one task. Reducing each time
    to one price first lets both of them hash instead of sort.
    """
    est = estimates.filter(is_number("predicted_price"))
    if model_version is not None:
        est = est.filter(F.col("model_version") == model_version)
    keys = ["property_id", "model_version"]
    greatest = est.groupBy(*keys, "scored_at").agg(F.max("predicted_price").alias("predicted_price"))
    time = F.coalesce(F.unix_micros("scored_at"), F.lit(-(1 << 63)))
    return greatest.groupBy(*keys).agg(F.max_by("predicted_price", time).alias("predicted_price"))


def accuracy_pct(price: str = "price_millions", predicted: str = "predicted_price") -> Column:
    """100 − |price − predicted| / price × 100, to 1 decimal; not clamped."""
    p, q = F.col(price), F.col(predicted)
    return F.round(100.0 - F.try_divide(F.abs(p - q), p) * 100.0, 1)


def with_estimates(
    valid: DataFrame, estimates: DataFrame, model_version: str = DEFAULT_MODEL_VERSION
) -> DataFrame:
    """Attach the stored estimate of one model version and its accuracy."""
    best = latest_estimates(estimates, model_version).drop("model_version")
    return lookup_join(valid, best, ["property_id"]).withColumn("prediction_accuracy", accuracy_pct())


def analytics_table(
    feed: DataFrame,
    estimates: DataFrame,
    model_version: str = DEFAULT_MODEL_VERSION,
    clock: dt.datetime | None = None,
) -> DataFrame:
    """The seventeen analytics columns for every valid feed row."""
    rows = with_estimates(analytics_rows(feed), estimates, model_version)
    rows = distance_to_center(rows)
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in ANALYTICS.fields])


def analytics_rows(feed: DataFrame) -> DataFrame:
    """The analytics columns that come from the feed alone, for every valid
    row. Reports that use no model estimate or distance read these and skip
    the join with the estimates, which is a shuffle of the whole feed."""
    rows = valid_listings(feed)
    return rows.select(
        *LISTING_COLUMNS,
        "bedrooms",
        "bathrooms",
        F.round(F.col("price_millions") * 1e6 / F.col("area_sqm"), 0).alias("price_per_sqm"),
        bands.area_category("area_sqm").alias("area_category"),
        bands.price_category("price_millions").alias("price_category"),
        F.date_format(listing_date(), "yyyy-MM-dd").alias("listing_date"),
        bands.luxury_flag("price_millions").alias("is_luxury"),
    )


def optional_columns(df: DataFrame) -> DataFrame:
    """Conform to the analytics schema: absent columns become typed NULLs,
    columns outside the schema are dropped."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in ANALYTICS.fields
        ]
    )


def listed_at(c: str = "listing_timestamp") -> Column:
    """The listing time of whole timestamps in the two usual forms, read as UTC; NULL for other text."""
    stamp = F.col(c)
    usual = stamp.rlike(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}Z)\z")
    text = F.concat(F.substring(stamp, 1, 10), F.lit("T"), F.substring(stamp, 12, 8), F.lit("Z"))
    return F.try_to_timestamp(F.when(usual, text))


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Per location and week (its Monday), how many rows landed more than a day after their listing time.

    Rows without a listing time are left out. Groups without late rows too.
    """
    stamp = F.col("listing_timestamp")
    rows = feed.select("location", "arrived_at", listed_at().alias("listed"), stamp).filter("listed IS NOT NULL")
    delay = (F.unix_micros("arrived_at") - F.unix_micros("listed")) / 3.6e9
    week = F.trunc(F.to_date(F.substring(stamp, 1, 10)), "week")
    return (
        rows.groupBy("location", week.alias("week"))
        .agg(
            F.count_if(delay > 24).alias("late_rows"),
            F.count(F.lit(1)).alias("total_rows"),
            F.max(delay).alias("max_delay_hours"),
        )
        .filter("late_rows > 0")
    )


def price_history(feed: DataFrame) -> DataFrame:
    """What each listing cost from when to when, and by how many percent each change was.

    Repeats and publications of the same time are reduced to one price first, the greatest, so that only
    one row for each landing of a listing reaches the window. The current price has no valid_to.
    """
    seen = valid_listings(feed).groupBy("property_id", "arrived_at").agg(F.max("price_millions").alias("price_millions"))
    order = Window.partitionBy("property_id").orderBy("arrived_at")
    price, before = F.col("price_millions"), F.col("_before")
    periods = seen.withColumn("_before", F.lag("price_millions").over(order)).filter(before.isNull() | (before != price))
    return periods.select(
        "property_id",
        "price_millions",
        F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(order).alias("valid_to"),
        (100 * (price - before) / before).alias("change_pct"),
    )
