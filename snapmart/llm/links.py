"""Compute link counts and connected components from buckets of similar items, without materialising all pairs.

Each similarity join defines its own bucketing and comparison. This module holds the shared steps:

- Exact duplicates are collapsed into one *node* with a `weight`.
- A large bucket is hash-partitioned into blocks, and each pair of blocks is a *tile* processed by one task.
- A pair that shares several buckets is counted only in the first.
- A tile emits one row per linked node: its link count and the smallest node in its local component.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from snapmart.llm import ragged
from snapmart.llm.runtime import ship_package
from snapmart.operators.graph import connected_components
from snapmart.operators.joins import salted_join
from snapmart.sources.scratch import ScratchDirectory

TILE_KEYS = ("bucket", "low", "high")

# Takes a tile and the row indices of its left and right blocks, and returns a boolean matrix of similar pairs.
Comparison = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]

_MAX_MATRIX_CELLS = 1 << 21


def collapse_duplicates(
    items_df: DataFrame, scratch: ScratchDirectory
) -> tuple[DataFrame, DataFrame]:
    """Collapse items with equal `content` into one node, identified by their smallest `id`.

    Returns the members (`id`, `content`) and the nodes (`node`, `weight`, and the other columns
    of an arbitrary member). Items with null content have no node. Null ids are dropped, and a
    duplicate id keeps its maximum content value.
    """
    members_df = scratch.save(
        items_df.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max("content").alias("content"))
    )
    groups_df = members_df.groupBy("content").agg(
        F.min("id").alias("node"), count("*").alias("weight")
    )
    return members_df, scratch.save(
        items_df.drop("id").dropDuplicates(["content"]).join(groups_df, "content")
    )


def assign_to_tiles(node_buckets_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Expand rows of `node`, `bucket` and `blocks` (the bucket's block count) into one row per node and tile.

    Each row has the tile key, the node's `block`, its `earlier` buckets and its columns from `nodes_df`.
    """
    bucket_lists_df = node_buckets_df.groupBy("node").agg(
        sort_array(collect_list(struct("bucket", "blocks"))).alias("places")
    )
    tiled_df = (
        bucket_lists_df.join(nodes_df, "node")
        .select("*", posexplode("places").alias("passed", "place"))
        .withColumn("block", pmod(xxhash64("node"), "place.blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("place.blocks") - 1)))
    )
    return tiled_df.select(
        "place.bucket",
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
        "block",
        F.slice("places.bucket", 1, col("passed")).alias("earlier"),
        *nodes_df.columns,
    )


def compute_intersection_sizes(
    offsets: np.ndarray, values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each set in `left` with every other set in `right`.

    Multiplies incidence matrices over the values that occur more than once, in chunks to bound memory use.
    """
    order = np.argsort(values)
    is_run_start = ragged.run_start_mask(values[order])
    is_repeated = ~(is_run_start & np.roll(is_run_start, -1))
    row_indices = ragged.element_row_indices(np.diff(offsets))[order[is_repeated]]
    col_indices = np.cumsum(is_run_start[is_repeated]) - 1
    num_sets = len(offsets) - 1
    num_cols = col_indices[-1] + 1 if len(col_indices) else 0
    counts = np.zeros((len(left), len(right)), np.int32)
    chunk_size = max(1, _MAX_MATRIX_CELLS // num_sets)
    for start in range(0, num_cols, chunk_size):
        chunk = slice(*np.searchsorted(col_indices, [start, start + chunk_size]))
        incidence = np.zeros((num_sets, min(chunk_size, num_cols - start)), np.float32)
        incidence[row_indices[chunk], col_indices[chunk] - start] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int32)
    return counts


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _find_new_similar_pairs(
    tile: pa.RecordBatch, compare: Comparison
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices, and a mask of the similar pairs that share no earlier bucket."""
    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    is_new_pair = (
        compute_intersection_sizes(*ragged.from_lists(tile["earlier"]), left, right)
        == 0
    )
    if low == high:
        is_new_pair = np.triu(is_new_pair, 1)
    return (
        left,
        right,
        is_new_pair & compare(tile, left, right) if is_new_pair.any() else is_new_pair,
    )


def filter_candidates(tiled_df: DataFrame, compare: Comparison) -> DataFrame:
    """Keep rows that a cheap comparison matches within their tile, so only those need their full data joined."""

    def filter_tile(rows: pa.Table) -> pa.Table:
        left, right, is_candidate = _find_new_similar_pairs(
            rows.combine_chunks().to_batches()[0], compare
        )
        return rows.take(
            np.union1d(left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)])
        )

    ship_package(tiled_df.sparkSession)
    return tiled_df.groupBy(*TILE_KEYS).applyInArrow(filter_tile, tiled_df.schema)


def compare_in_tiles(tiled_df: DataFrame, compare: Comparison) -> DataFrame:
    """For each tile and linked `node`, return its weighted `links` count and smallest connected node as `neighbour`."""

    def summarise_tile(rows: pa.Table) -> pa.Table:
        tile = rows.sort_by("node").combine_chunks().to_batches()[0]
        nodes = tile["node"].to_numpy()
        weights = tile["weight"].to_numpy()
        left, right, adjacency = _find_new_similar_pairs(tile, compare)
        link_counts = np.zeros(len(nodes), np.int64)
        link_counts[left] += adjacency @ weights[right]
        link_counts[right] += weights[left] @ adjacency
        src, dst = np.nonzero(adjacency)
        roots = _find_component_roots(len(nodes), left[src], right[dst])
        return pa.table(
            {"node": nodes, "links": link_counts, "neighbour": nodes[roots]}
        ).filter(link_counts > 0)

    ship_package(tiled_df.sparkSession)
    return tiled_df.groupBy(*TILE_KEYS).applyInArrow(
        summarise_tile, "node long, links long, neighbour long"
    )


def assign_duplicate_clusters(
    members_df: DataFrame,
    nodes_df: DataFrame,
    summaries_df: DataFrame,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return each member's `id`, its `n_links` to other members, and the smallest id in its cluster as `class_id`."""
    roots_df = connected_components(summaries_df)
    clusters_df = salted_join(
        roots_df,
        roots_df.groupBy("root").agg(F.min("node").alias("class_id")),
        ["root"],
    )
    # Each member is also linked to its exact duplicates in the same node.
    exact_links_df = nodes_df.select(
        "node",
        "content",
        (col("weight") - 1).alias("links"),
        col("node").alias("class_id"),
    )
    combined_df = exact_links_df.unionByName(
        summaries_df, allowMissingColumns=True
    ).unionByName(clusters_df, allowMissingColumns=True)
    totals_df = combined_df.groupBy("node").agg(
        F.max("content").alias("content"),
        F.sum("links").alias("links"),
        F.min("class_id").alias("class_id"),
    )
    return salted_join(
        members_df, scratch.save(totals_df.filter("links > 0")), ["content"], "left"
    ).select(
        "id",
        coalesce("links", lit(0)).alias("n_links"),
        coalesce("class_id", "id").alias("class_id"),
    )
