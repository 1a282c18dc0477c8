"""DuckDB SQL stating what some jobs return, gathered by query name.

The SQL itself lives beside each job's code; this module only collects it.
Each statement reads the tables registered as views under their own names.
"""

from __future__ import annotations

from . import market


def all_sql() -> dict[str, str]:
    return {
        "segment_prices": market.SEGMENT_PRICES_SQL,
        "record_count": market.RECORD_COUNT_SQL,
        "type_distribution": market.TYPE_DISTRIBUTION_SQL,
        "category_counts": market.CATEGORY_COUNTS_SQL,
        "daily_trends": market.DAILY_TRENDS_SQL,
        "location_summary": market.LOCATION_SUMMARY_SQL,
        "price_box_stats": market.PRICE_BOX_STATS_SQL,
        "regression_rmse": market.REGRESSION_RMSE_SQL,
    }
