"""Jobs that land, load and publish listing tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import listings, reports
from ..schemas import LISTING_FIELDS
from ..session import data_key, fresh_dir, read_table, table_path, work_dir
from ..sources import files, tables

ANALYTICS_VIEW = "analytics"


def land_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed's listing rows as JSON-lines files in two appends (rows
    that arrived in the first half of the year, then the rest) and read the
    folder back under the eight-field schema."""
    folder = fresh_dir(spark, "landing")
    rows = read_table(spark, data_dir, "listing_feed")
    first_half = F.month("arrived_at") <= 6
    cols = [f.name for f in LISTING_FIELDS.fields]
    files.land_json_lines(rows.filter(first_half).select(*cols), folder)
    files.land_json_lines(rows.filter(~first_half).select(*cols), folder)
    return files.read_listing_files(spark, folder)


def first_nonempty_source(spark: SparkSession, candidates: Sequence[str]) -> DataFrame:
    """The listing table at the first candidate location that holds rows."""
    return tables.first_nonempty(spark, candidates)


def publish_dashboard(
    spark: SparkSession,
    candidates: Sequence[str],
    estimates: DataFrame,
    detail_path: str,
    summary_path: str,
) -> DataFrame:
    """Rebuild the analytics detail table and the per-location, per-type
    summary table from the first usable listing table.

    The analytics rows are also registered as the SQL view ``analytics``.
    Both tables are replaced whole, so running again gives the same tables.
    Nothing is written when no candidate holds rows.
    """
    feed = tables.first_nonempty(spark, candidates)
    analytics = listings.analytics_table(feed, estimates)
    tables.overwrite_table(analytics, detail_path)
    detail = tables.read_overwritten(spark, detail_path)
    detail.createOrReplaceTempView(ANALYTICS_VIEW)
    tables.overwrite_table(reports.summary_stats(detail), summary_path)
    return tables.read_overwritten(spark, summary_path)


def summary_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's tables and read the stored summary back."""
    return market_dashboard_publish(spark, data_dir)


def market_dashboard_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "dashboard", data_key(data_dir))
    return publish_dashboard(
        spark,
        [table_path(data_dir, "listing_feed")],
        read_table(spark, data_dir, "price_estimates"),
        f"{root}/analytics_detail",
        f"{root}/segment_summary",
    )
