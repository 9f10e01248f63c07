"""Connected components of a similarity graph, computed without materialising every linked pair.

Exact duplicates are collapsed into one representative before any comparison. A task that compares two blocks of
representatives emits one summary row per representative: its link count and the smallest id reachable within that
tile. These summaries yield the same components as the full edge list.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.joins import join_to_totals
from tillroll.workspace import stage

LINKS_SCHEMA = "id long, links long, reaches long"


def select_representatives(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the smallest ``id`` and number of ``copies`` per ``digest``. Null digests are skipped and never link."""
    with_digest = df.filter(F.col("digest").isNotNull())
    return with_digest.groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), *extra_aggs
    )


def get_tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left and right sides, and a mask of the pairs to compare.

    A diagonal tile has the same block on both sides, so each pair is compared once, with the smaller id on the left.
    """
    ids, on_left, on_right = (
        tile[name].to_numpy() for name in ("id", "on_left", "on_right")
    )
    left = np.flatnonzero(on_left)
    right = np.flatnonzero(on_right)
    return left, right, (ids[left, None] < ids[right]) | ~on_right[left, None]


def summarise_links(tile: pa.Table, first: np.ndarray, second: np.ndarray) -> pa.Table:
    """Summarise the links between tile rows ``first[i]`` and ``second[i]`` as a ``LINKS_SCHEMA`` table."""
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(first, copies[second], len(ids)) + np.bincount(
        second, copies[first], len(ids)
    )
    root = np.arange(len(ids))
    while len(first):
        np.minimum.at(root, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(root, root[root]):
            root = root[root]
        unmerged = root[first] != root[second]
        first = root[first[unmerged]]
        second = root[second[unmerged]]
    min_ids = ids.copy()
    np.minimum.at(min_ids, root, ids)
    return pa.table(
        {"id": ids, "links": link_counts.astype(np.int64), "reaches": min_ids[root]}
    ).filter(link_counts > 0)


def with_components(
    df: DataFrame, representatives: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to every row, using its representative and the per-tile summaries."""
    summaries = stage(summaries)
    components = connected_components(summaries.select("id", "reaches"))
    by_digest = (
        representatives.select("digest", "id", "copies")
        .join(summaries.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(components, "id", "left")
        .select(
            "digest",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .filter(F.col("n_links") > 0)
    )
    return join_to_totals(df, by_digest, "digest", "left").withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": F.coalesce("component_id", "id"),
        }
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` (the smallest reachable id) for every vertex connected to a smaller one.

    In each iteration, every vertex takes its smallest neighbour as its parent. The parent edge is redirected to the
    grandparent, and every other edge to the parents of its endpoints (Liu and Tarjan, 2019), so a chain converges in a
    logarithmic number of iterations. The edge count never grows, and no task collects a vertex's adjacency list.
    """
    endpoints = [F.col(name) for name in pairs.columns]
    edges = pairs.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    ).filter("high != low")
    while True:
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        joined = join_to_totals(edges, parents, "high")
        joined = join_to_totals(
            joined, parents.toDF("low", "low_parent"), "low", "left"
        )
        src = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
            F.col("parent")
        )
        dst = F.coalesce("low_parent", "low")
        updated_edges = joined.filter(src != dst).select(
            F.greatest(src, dst).alias("high"),
            F.least(src, dst).alias("low"),
            ((src != F.col("high")) | (dst != F.col("low"))).alias("moved"),
        )
        edges = stage(
            updated_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.select(
                F.col("high").alias("id"), F.col("low").alias("component_id")
            )
