"""Schemas shared by the jobs."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eight fields a landed listing file carries, read under a fixed schema.
LISTING_FIELDS = StructType(
    [
        StructField("property_id", StringType()),
        StructField("price_millions", DoubleType()),
        StructField("area_sqm", DoubleType()),
        StructField("property_type", StringType()),
        StructField("location", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("listing_timestamp", StringType()),
    ]
)

# A whole row of the listing feed: the fields above, room counts, and where and when the row landed.
FEED_ROW = StructType(
    [
        *LISTING_FIELDS.fields,
        StructField("bedrooms", IntegerType()),
        StructField("bathrooms", IntegerType()),
        StructField("source_file", StringType()),
        StructField("arrived_at", TimestampType()),
    ]
)

# Columns that enrichment adds to the eight listing fields.
ENRICHED_EXTRA = StructType(
    [
        StructField("price_per_sqm", DoubleType()),
        StructField("area_category", StringType()),
        StructField("price_category", StringType()),
        StructField("processed_timestamp", TimestampType()),
    ]
)

# The seventeen-column table that the market reports read.
ANALYTICS = StructType(
    [
        StructField("property_id", StringType()),
        StructField("price_millions", DoubleType()),
        StructField("area_sqm", DoubleType()),
        StructField("property_type", StringType()),
        StructField("location", StringType()),
        StructField("bedrooms", IntegerType()),
        StructField("bathrooms", IntegerType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("price_per_sqm", DoubleType()),
        StructField("area_category", StringType()),
        StructField("price_category", StringType()),
        StructField("predicted_price", DoubleType()),
        StructField("prediction_accuracy", DoubleType()),
        StructField("listing_date", StringType()),
        StructField("is_luxury", BooleanType()),
        StructField("distance_to_center", DoubleType()),
    ]
)

# Raw listing fields as scraped from a detail page.
RAW_LISTING = StructType(
    [
        StructField("bedroom", StringType()),
        StructField("restroom", StringType()),
        StructField("location", StringType()),
        StructField("price", StringType()),
        StructField("square", StringType()),
        StructField("content", StringType()),
        StructField("date", StringType()),
        StructField("url", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
    ]
)

# Feature message on the wire: 14 JSON fields. The price field holds whole VND.
WIRE_PRICE = "price (million VND)"
WIRE_AREA = "square (m2)"
WIRE_FEATURES = StructType(
    [
        StructField(WIRE_PRICE, DoubleType()),
        StructField(WIRE_AREA, DoubleType()),
        StructField("bedroom", DoubleType()),
        StructField("restroom", DoubleType()),
        StructField("distance_to_center", DoubleType()),
        StructField("hospital_count", IntegerType()),
        StructField("hospital_avg_distance", DoubleType()),
        StructField("school_count", IntegerType()),
        StructField("school_avg_distance", DoubleType()),
        StructField("super_market_count", IntegerType()),
        StructField("super_market_avg_distance", DoubleType()),
        StructField("location", StringType()),
        StructField("date", StringType()),
        StructField("url", StringType()),
    ]
)

# Feature record inside the engine: prices in millions of VND, plus coordinates.
FEATURE_RECORD = StructType(
    [
        StructField("price_million_vnd", DoubleType()),
        StructField("square_m2", DoubleType()),
        StructField("bedroom", DoubleType()),
        StructField("restroom", DoubleType()),
        StructField("distance_to_center", DoubleType()),
        StructField("hospital_count", IntegerType()),
        StructField("hospital_avg_distance", DoubleType()),
        StructField("school_count", IntegerType()),
        StructField("school_avg_distance", DoubleType()),
        StructField("super_market_count", IntegerType()),
        StructField("super_market_avg_distance", DoubleType()),
        StructField("location", StringType()),
        StructField("date", StringType()),
        StructField("url", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
    ]
)

# A message topic as a stream source delivers it.
TOPIC_MESSAGE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# The classifier's eleven numeric inputs, in the model's order (not the wire order).
CLASSIFIER_FEATURES = [
    "price",
    "restroom",
    "bedroom",
    "area",
    "distance_to_center",
    "hospital_count",
    "school_count",
    "hospital_avg_distance",
    "school_avg_distance",
    "super_market_count",
    "super_market_avg_distance",
]
