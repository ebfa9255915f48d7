"""Distributed connected components over an edge list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from corpusml.llm.arrays import to_numpy
from corpusml.llm.groups import join_aggregate, map_groups
from corpusml.llm.tasks import Columns, map_partitions
from corpusml.sources.storage import materialize_summary

EDGE_SCHEMA = "id bigint, parent bigint"


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(id, component_id)`` for each id connected to a smaller id through ``(id, parent)`` edges.

    ``component_id`` is the smallest id in the component. Uses the alternating large-star/small-star
    algorithm, which converges in a polylogarithmic number of iterations. Each task also contracts its
    edges locally, so shallow components take one or two iterations. Every iteration is checkpointed.
    """
    edges = _small_star_step(input_edges.select("id", "parent"))
    while not _is_star_forest(edges):
        edges = _small_star_step(_large_star_step(edges))
    return edges.distinct().withColumnRenamed("parent", "component_id")


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair of rows (union-find). ``roots`` maps each row to the first row in its set."""
    roots = roots.copy()
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_edges(edges: pa.RecordBatch) -> Columns:
    """Return one edge from each non-root id to the smallest id connected to it within the batch."""
    ids, endpoints = np.unique(
        np.stack([to_numpy(edges["id"]), to_numpy(edges["parent"])]),
        return_inverse=True,
    )
    parents = ids[union_sets(np.arange(len(ids)), *endpoints)]
    return ids[ids != parents], parents[ids != parents]


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Merge the parents of each id. Edges are also contracted map-side to avoid skew from high-degree nodes."""
    contracted_edges = map_partitions(
        edges, lambda batches: map(_contract_edges, batches), EDGE_SCHEMA
    )
    return materialize_summary(
        map_groups(contracted_edges, ["id"], _contract_edges, EDGE_SCHEMA)
    )


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    min_parents = edges.groupBy("id").agg(F.min("parent")).toDF("parent", "above")
    joined_edges = join_aggregate(edges, min_parents, "parent", "left")
    return joined_edges.select("id", coalesce("above", "parent").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every id has exactly one parent and every parent is a root."""
    parents_by_id = edges.union(edges.select("parent", "parent")).groupBy("id")
    return (
        not parents_by_id.agg((F.min("parent") < F.max("parent")).alias("is_open"))
        .where("is_open")
        .count()
    )
