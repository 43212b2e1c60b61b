"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from caseloom.operators.joins import salted_join
from caseloom.session import materialize


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into a task-local union-find forest, in place.

    ``roots[k]`` remains the smallest node in the component containing ``k``.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each edge points from a ``node`` to a smaller ``parent``. Each iteration attaches a node's
    parents to the smallest of them, then redirects every edge to its parent's smallest parent
    (pointer jumping). This halves path lengths, so the iteration count is logarithmic in the path
    length. Each iteration is materialized, and the joins are salted so that no single task has to
    hold all the parents or children of a node.
    """
    edges_df = materialize(edges_df.select("node", "parent").distinct())
    while True:
        min_parent_df = edges_df.groupBy("node").agg(F.min("parent").alias("least"))
        ancestors_df = salted_join(
            min_parent_df, min_parent_df.toDF("least", "grandparent"), "least", "node"
        )
        grouped_edges = salted_join(
            edges_df, ancestors_df, "node", "parent", "inner"
        ).groupBy(
            expr("IF(parent = least, node, parent) AS node"),
            coalesce("grandparent", "least").alias("parent"),
        )
        updated_df = grouped_edges.agg(
            expr("bool_or(parent != least OR grandparent IS NOT NULL) AS moved")
        )
        materialized_df = materialize(updated_df)
        edges_df = materialized_df.drop("moved")
        if materialized_df.filter("moved").isEmpty():
            return edges_df.toDF("node", "root")
