"""propcast: Spark jobs for Vietnamese property-listing data.

The package turns fetched listing pages, scraped listing fields, landed
listing files and feature messages into clean typed records, location
features, random-forest price and segment models, and market reports.
Every job is a DataFrame transformation planned by Spark SQL; streams use
Structured Streaming and models use Spark MLlib.

Layout:
    functions/  column expressions (text, prices, geodesics, HTML, bands)
    operators/  DataFrame -> DataFrame jobs built from those expressions
    sources/    table, file and topic readers and writers
    streaming/  Structured Streaming queries over the same operators
    plans/      ready-made jobs that read a folder of tables by name
"""

__version__ = "0.1.0"
