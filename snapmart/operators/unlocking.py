"""Compute the earliest step at which each item becomes available in an AND/OR dependency graph.

Nodes and items are both vertices. A node becomes available one step after *all* items it requires,
and an item becomes available as soon as *any* node provides it. The algorithm has three phases:

1. A vertex with a single predecessor derives its step from it. Pointer jumping links every such
   vertex to the head of its chain, in a number of iterations logarithmic in the chain's length.
2. The edges between heads are written once. Each iteration then advances only the frontier, the
   heads whose step has just been found or has decreased, by one edge.
3. Every vertex adds its distance to the step of its head.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from snapmart.operators.joins import salted_join
from snapmart.sources.scratch import ScratchDirectory, materialise


def _build_edges(links: DataFrame) -> DataFrame:
    node = struct(lit(False).alias("is_item"), col("node").alias("id"))
    item = struct(lit(True).alias("is_item"), col("item").alias("id"))
    return links.select(
        when(col("gives"), node).otherwise(item).alias("source"),
        when(col("gives"), item).otherwise(node).alias("vertex"),
        (~col("gives")).cast("int").alias("length"),
    )


def _find_chain_heads(vertices: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return each `vertex` with its chain `head` and `distance`, omitting chains rooted in a closed cycle."""
    has_single_predecessor = col("predecessors") == 1
    pointers = scratch.save(
        vertices.select(
            "vertex",
            when(has_single_predecessor, col("source"))
            .otherwise(col("vertex"))
            .alias("head"),
            when(has_single_predecessor, col("length")).otherwise(0).alias("distance"),
            (~has_single_predecessor).alias("arrived"),
        )
    )
    unresolved_count = pointers.filter("NOT arrived").count()
    previous_count = None
    while unresolved_count and unresolved_count != previous_count:
        # A pointer's target was either resolved in an earlier iteration or advanced in the last one.
        unresolved = pointers.filter("NOT arrived")
        targets = scratch.read_all(pointers.schema).filter("arrived").union(unresolved)
        jumped = salted_join(
            unresolved.drop("arrived"),
            targets.toDF("head", "beyond", "further", "arrived"),
            ["head"],
        )
        pointers = scratch.save(
            jumped.select(
                "vertex",
                col("beyond").alias("head"),
                expr("distance + further AS distance"),
                "arrived",
            )
        )
        unresolved_count, previous_count = (
            pointers.filter("NOT arrived").count(),
            unresolved_count,
        )
    return scratch.read_all(pointers.schema).filter("arrived").drop("arrived")


def _relax_steps(new_messages: DataFrame, previous_messages: DataFrame) -> DataFrame:
    """Return the `head` and `step` of each vertex whose step is first set or lowered by the new messages."""
    affected_messages = salted_join(
        previous_messages,
        new_messages.select("vertex").distinct(),
        ["vertex"],
        "left_semi",
    )
    messages = new_messages.unionByName(
        affected_messages.withColumn("former", col("step")), allowMissingColumns=True
    )
    per_edge = messages.groupBy("vertex", "predecessors", "source").agg(
        F.min("step").alias("step"), F.min("former").alias("former")
    )
    step_aggs = (
        when(col("vertex.is_item"), F.min(name))
        .when(count(name) == col("predecessors"), F.max(name))
        .alias(name)
        for name in ("step", "former")
    )
    per_vertex = per_edge.groupBy("vertex", "predecessors").agg(*step_aggs)
    return per_vertex.filter("NOT step <=> former").select(
        col("vertex").alias("head"), "step"
    )


def _propagate_head_steps(
    initial_frontier: DataFrame, edges: DataFrame, frontier_scratch: ScratchDirectory
) -> DataFrame:
    """Propagate each frontier's steps along its edges until convergence. Steps only ever decrease."""
    frontier = frontier_scratch.save(initial_frontier)
    with ScratchDirectory(initial_frontier.sparkSession) as message_scratch:
        previous_messages = None
        while not frontier.isEmpty():
            frontier_edges = salted_join(edges, frontier, ["head"])
            new_messages = message_scratch.save(
                frontier_edges.select(
                    "vertex", "predecessors", "source", expr("step + length AS step")
                )
            )
            frontier = frontier_scratch.save(
                _relax_steps(
                    new_messages,
                    (
                        new_messages.limit(0)
                        if previous_messages is None
                        else previous_messages
                    ),
                )
            )
            previous_messages = message_scratch.read_all(new_messages.schema)
    return (
        frontier_scratch.read_all(frontier.schema)
        .groupBy("head")
        .agg(F.min("step").alias("step"))
    )


def compute_earliest_steps(links: DataFrame) -> DataFrame:
    """Compute the earliest `step` at which each `item` is available.

    `links` has distinct rows of `node`, `item` and `gives` (true if the node provides the item,
    false if it requires it). A node becomes available one step after its last required item, or at
    step 1 if it requires none, and one available node is enough to provide an item. Items that no
    node provides, or that are blocked directly or transitively by a cycle, are not returned.
    """
    spark = links.sparkSession
    with ScratchDirectory(spark) as graph_scratch, ScratchDirectory(
        spark
    ) as pointer_scratch, ScratchDirectory(spark) as frontier_scratch:
        edges = graph_scratch.save(_build_edges(links))
        endpoints = edges.unionByName(
            edges.select(col("source").alias("vertex")), allowMissingColumns=True
        )
        incoming_aggs = count("source").alias("predecessors"), *(
            F.max(name).alias(name) for name in ("source", "length")
        )
        vertices = graph_scratch.save(endpoints.groupBy("vertex").agg(*incoming_aggs))
        heads = _find_chain_heads(vertices, pointer_scratch)

        fan_in_vertices = vertices.filter("predecessors > 1").select(
            "vertex", "predecessors"
        )
        fan_in_edges = graph_scratch.save(
            salted_join(edges, fan_in_vertices, ["vertex"])
        )
        head_edges = salted_join(
            fan_in_edges, heads.withColumnRenamed("vertex", "source"), ["source"]
        )
        contracted_edges = graph_scratch.save(
            head_edges.withColumn("length", expr("length + distance")).drop("distance")
        )

        root_nodes = vertices.filter("predecessors = 0 AND NOT vertex.is_item")
        steps = _propagate_head_steps(
            root_nodes.selectExpr("vertex AS head", "1 AS step"),
            contracted_edges,
            frontier_scratch,
        )
        items = salted_join(heads.filter("vertex.is_item"), steps, ["head"])
        return materialise(
            items.select(
                col("vertex.id").alias("item"), expr("step + distance AS step")
            )
        )
