"""Iterative graph algorithms over edge lists.

Each iteration checkpoints to the shared scratch directory. This keeps query plans short, gives the next
iteration accurate sizes for join planning, and limits recomputation after executor loss to one iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from snapmart.operators.joins import salted_join
from snapmart.sources.scratch import ScratchDirectory, materialise

_PASSES_BY_ID = 2


def _symmetrise_edges(edges_df: DataFrame) -> DataFrame:
    forward_edge = struct("node", "neighbour")
    reverse_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    no_self_loops_df = edges_df.filter(col("node") != col("neighbour"))
    return no_self_loops_df.select(inline(array(forward_edge, reverse_edge))).distinct()


def _component_representative(iteration: int) -> Column:
    """Select the minimum of a node and its neighbours, by id in early iterations and by seeded hash afterwards."""
    if iteration < _PASSES_BY_ID:
        return F.min(least("node", "neighbour"))
    seed = lit(iteration)
    node_rank, neighbour_rank = (
        struct(xxhash64(seed, name), col(name).alias("id"))
        for name in ("node", "neighbour")
    )
    return F.min(least(node_rank, neighbour_rank))["id"]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` that has a `neighbour` other than itself with the `root` of its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the smallest hash. The graph shrinks by a constant factor per iteration, so even a
    chain of n nodes takes about log n iterations. The first iterations rank by id instead, which
    immediately collapses stars centred on their smallest node, the usual shape of duplicate clusters.
    """
    with ScratchDirectory(edges_df.sparkSession) as scratch:
        return materialise(_contract_graph(edges_df, scratch))


def _contract_graph(input_edges_df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    edges_df = scratch.save(_symmetrise_edges(input_edges_df))
    mappings = []
    while not edges_df.isEmpty():
        mapping_df = edges_df.groupBy("node").agg(
            _component_representative(len(mappings)).alias("root")
        )
        mappings.append(mapping_df)
        source_mapped_df = salted_join(edges_df, mapping_df, ["node"]).select(
            col("neighbour").alias("node"),
            col("root").alias("neighbour"),
            col("node").alias("origin"),
        )
        contracted_df = salted_join(source_mapped_df, mapping_df, ["node"]).select(
            col("root").alias("node"), "neighbour"
        )
        edges_df = scratch.save(
            contracted_df.filter(col("node") != col("neighbour")).distinct()
        )

    if not mappings:
        return edges_df.toDF("node", "root")
    roots_df = mappings.pop()
    for mapping_df in reversed(mappings):
        resolved_df = salted_join(
            mapping_df, roots_df.toDF("root", "final_root"), ["root"], "left"
        )
        roots_df = resolved_df.select(
            "node", coalesce("final_root", "root").alias("root")
        )
    return roots_df


def group_by_shared_values(df: DataFrame, member_col: str, value_col: str) -> DataFrame:
    """Group members that are transitively connected by shared non-null values.

    Returns one row per member with `group_id` (the group's smallest member), `group_size` and
    `group_values` (its distinct value count). Members that share a value are linked only to the
    smallest of them, so a value with n members produces n edges rather than n squared.
    """
    scratch = ScratchDirectory(df.sparkSession)
    pairs_df = scratch.save(
        df.select(col(member_col).alias("node"), value_col).distinct()
    )
    non_null_df = pairs_df.filter(col(value_col).isNotNull())
    anchors_df = non_null_df.groupBy(value_col).agg(F.min("node").alias("neighbour"))
    roots_df = connected_components(salted_join(non_null_df, anchors_df, [value_col]))

    anchor_flags_df = anchors_df.select(
        col("neighbour").alias("node"), lit(1).alias("anchored")
    )
    nodes_df = pairs_df.select("node", lit(0).alias("anchored")).union(anchor_flags_df)
    labelled_df = scratch.save(
        nodes_df.groupBy("node")
        .agg(F.sum("anchored").alias("anchored"))
        .join(roots_df, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    groups_df = labelled_df.groupBy("root").agg(
        F.min("node").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("anchored").alias("group_values"),
    )
    return salted_join(
        labelled_df.select(col("node").alias(member_col), "root"), groups_df, ["root"]
    ).drop("root")
