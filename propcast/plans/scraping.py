"""Jobs over scraped data: pages, raw listings, gazetteer and POIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import prices
from ..operators import cleaning, features, messages, pages, spatial
from ..session import fresh_dir, read_table
from ..sources import topics

FEATURE_TOPIC = "listing-features"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_listings")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages")


def normalize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).select("url", "location", cleaning.normalize_address("location").alias("address_norm"))


def price_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).select("url", "price", prices.price_digits("price").alias("price_digits"))


def price_from_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).select("url", "price", prices.price_from_words("price").alias("price_words_vnd"))


def price_vnd(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).select("url", "price", prices.price_vnd("price").alias("price_vnd"))


def price_millions_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).select(
        "url", "price", prices.price_millions_strict("price").alias("price_millions")
    )


def clean_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).select("url", "square", cleaning.clean_area("square").alias("square_m2"))


def impute_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).select(
        "url",
        "bedroom",
        "restroom",
        cleaning.impute_rooms("bedroom").alias("bedroom_n"),
        cleaning.impute_rooms("restroom").alias("restroom_n"),
    )


def clean_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_coordinates(_raw(spark, data_dir).select("url", "lat", "lon"))


def geocode_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    out = spatial.geocode_missing(_raw(spark, data_dir), read_table(spark, data_dir, "gazetteer"))
    return out.select("url", "location", "latitude", "longitude", "geocoded")


def listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.listing_features(
        _raw(spark, data_dir), read_table(spark, data_dir, "gazetteer"), read_table(spark, data_dir, "pois")
    )


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.encode_messages(listing_features(spark, data_dir))


def feature_records_as_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.records_as_listings(listing_features(spark, data_dir))


def radius_join(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "listing_feed")
    return spatial.radius_join(spatial.distinct_locations(feed), read_table(spark, data_dir, "pois"), 5.0)


def amenity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "listing_feed")
    return spatial.single_amenity_stats(
        feed, read_table(spark, data_dir, "pois"), ("amenity", "hospital"), 3.0, "amenity"
    )


def supermarket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "listing_feed")
    return spatial.single_amenity_stats(
        feed, read_table(spark, data_dir, "pois"), ("shop", "supermarket"), 5.0, "supermarket"
    )


def amenity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "listing_feed").select("property_id", "latitude", "longitude")
    return spatial.with_amenities(feed, read_table(spark, data_dir, "pois"))


def valid_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.valid_pages(_pages(spark, data_dir))


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.listing_links(_pages(spark, data_dir))


def first_n_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.first_n_links(_pages(spark, data_dir), 5)


def page_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_text_fields(pages.detail_pages(_pages(spark, data_dir)))


def page_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_attributes(pages.detail_pages(_pages(spark, data_dir)))


def page_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_coordinates(pages.detail_pages(_pages(spark, data_dir)))


def extract_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.extract_raw_listings(pages.detail_pages(_pages(spark, data_dir)))


def links_to_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pages(spark, data_dir)
    return pages.links_to_pages(pages.listing_links(p), pages.detail_pages(p))


def page_feature_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feature record of every resolved link to a new topic folder
    and return the records that its messages hold."""
    records = features.page_records(
        _pages(spark, data_dir), read_table(spark, data_dir, "gazetteer"), read_table(spark, data_dir, "pois")
    )
    servers = f"{topics.FOLDER_PREFIX}{fresh_dir(spark, 'page-features')}"
    topics.publish(messages.encode_rows(records), servers, FEATURE_TOPIC)
    return messages.decode_rows(topics.read_topic(spark, servers, FEATURE_TOPIC), records.schema)


def comparable_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which rentals are cheap or dear for their neighbourhood?"""
    raw = pages.latest_details(_pages(spark, data_dir))
    return features.comparable_rents(raw, read_table(spark, data_dir, "gazetteer"))


def links_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.links_to_fetch(_pages(spark, data_dir))


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.rejected_messages(read_table(spark, data_dir, "feature_messages"))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_messages(read_table(spark, data_dir, "feature_messages"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    good, _ = messages.assemble_features(decode_messages(spark, data_dir))
    return good
