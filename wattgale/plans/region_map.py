"""Publish the region map used by the dashboards."""

from pyspark.sql import DataFrame

from wattgale.operators import spatial
from wattgale.sources.publishing import ReleaseStore, write_json
from wattgale.sources.storage import materialise


def publish_map(rings: DataFrame, releases: ReleaseStore) -> DataFrame:
    """Simplify the outlines, publish them per region as the `outlines` dataset, and return the retained vertices."""
    vertices = spatial.with_map_position(
        materialise(spatial.simplify_outlines(rings), "outlines")
    )
    with releases.next_version() as release_dir:
        write_json(spatial.build_map_records(vertices), f"{release_dir}/outlines")
    return vertices
