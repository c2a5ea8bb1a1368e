"""Change detection between successive downloads of the same window."""

from pyspark.sql import DataFrame

from wattgale.functions.columns import named_aggregates
from wattgale.operators import conform
from wattgale.operators.ledger import current_records

_CHANGE_COUNT_EXPRS = {
    "added": "count_if(old_intensity IS NULL)",
    "removed": "count_if(new_intensity IS NULL)",
    "changed": "count_if(old_intensity IS NOT NULL AND new_intensity IS NOT NULL AND NOT is_same)",
    "unchanged": "count_if(is_same)",
}


def get_last_two_downloads(downloads: DataFrame) -> DataFrame:
    """Return the latest and previous download of each regional window that was fetched at least twice."""
    ranked = downloads.filter("source = 'regional'").selectExpr(
        "*",
        "row_number() OVER (PARTITION BY grid_id, window_start ORDER BY fetched_at DESC, download_id DESC) AS recency",
    )
    by_window = ranked.filter("recency <= 2").groupBy("grid_id", "window_start")
    return by_window.agg(
        *named_aggregates(
            download_id="min_by(download_id, recency)",
            previous_id="max_by(download_id, recency)",
            download_end="min_by(window_end, recency)",
            previous_end="max_by(window_end, recency)",
        )
    ).filter("download_id <> previous_id")


def count_revision_changes(
    download_pairs: DataFrame, regional_feed: DataFrame
) -> DataFrame:
    """Count added, removed, changed and unchanged intensity readings for each pair from `get_last_two_downloads`.

    Both downloads are conformed in the same aggregation, in a single pass over the feed.
    """
    downloads = download_pairs.selectExpr(
        "grid_id",
        "'regional' AS source",
        "window_start",
        "stack(2, true, download_id, download_end, false, previous_id, previous_end)"
        " AS (is_new, download_id, window_end)",
    )
    valid_records = conform.filter_valid_regional(
        current_records(regional_feed, downloads, "regional", carry=["is_new"])
    )
    readings = valid_records.groupBy(*conform.REGION_PERIOD_KEY, "window_start").agg(
        *named_aggregates(
            new_intensity="max(intensity.forecast) FILTER (WHERE is_new)",
            old_intensity="max(intensity.forecast) FILTER (WHERE NOT is_new)",
            new_label="max(intensity.index) FILTER (WHERE is_new)",
            old_label="max(intensity.index) FILTER (WHERE NOT is_new)",
        )
    )
    compared = readings.selectExpr(
        "*", "new_intensity = old_intensity AND new_label <=> old_label AS is_same"
    )
    counts = compared.groupBy("grid_id", "window_start").agg(
        *named_aggregates(**_CHANGE_COUNT_EXPRS)
    )
    with_counts = download_pairs.drop("download_end", "previous_end").join(
        counts, ["grid_id", "window_start"], "left"
    )
    return with_counts.fillna(0, list(_CHANGE_COUNT_EXPRS))
