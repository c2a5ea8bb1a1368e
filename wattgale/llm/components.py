"""Connected components: in memory for small graphs and distributed for large ones."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from wattgale.llm.frames import materialise_step


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component. Node ids are zero-based."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Each edge must point from a `node` to a smaller `parent`. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star, which takes a logarithmic number of iterations even for a long chain.
    Neighbours are aggregated rather than collected into lists, and every iteration is materialised to shared storage.
    """
    edges = materialise_step(edges.select("node", "parent").distinct(), "edges")
    while True:
        endpoints = edges.selectExpr(
            "stack(2, node, 1, parent, 0) AS (node, parents)"
        ).groupBy("node")
        if (
            endpoints.agg(F.sum("parents").alias("up"), count("*").alias("all"))
            .filter("up > 0 AND all > 1")
            .isEmpty()
        ):
            return edges.withColumnRenamed("parent", "root")
        grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
        edges = edges.join(grandparents, "parent", "left").select(
            "node", coalesce("least", "parent").alias("parent")
        )
        edges = materialise_step(edges, "edges")
        child = when(col("parent") == col("least"), col("node")).otherwise(
            col("parent")
        )
        edges = edges.join(_min_parent_per_node(edges), "node").select(
            child.alias("node"), col("least").alias("parent")
        )
        edges = materialise_step(edges.distinct(), "edges")


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    """Return each node's smallest parent, materialised because AQE splits skewed keys only in plain shuffle joins."""
    return materialise_step(
        edges.groupBy("node").agg(F.min("parent").alias("least")), "parents"
    )
