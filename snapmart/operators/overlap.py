"""Aggregations over a many-to-many join that avoid row explosion on hot keys.

A key that is frequent on both sides makes the join quadratic, however well it is salted. Few keys
are that frequent, though, so there are few distinct sets of them across entities. Hot keys are
therefore aggregated once per distinct set, and only the remaining keys are joined row by row.
The results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from snapmart.functions.fingerprint import fingerprint
from snapmart.operators.joins import salted_join
from snapmart.sources.scratch import materialise

# An item found in more candidates than this is never joined to all of them once per query.
RARE_ITEM_MAX_FREQUENCY = 16

# A node with more links than this is never joined to all of them once per group.
LOW_DEGREE_THRESHOLD = 256


def _find_frequent_keys(df: DataFrame, key: str, threshold: int) -> DataFrame:
    return df.groupBy(key).count().filter(col("count") > threshold).select(key)


def _deduplicate_sets(
    pairs: DataFrame, key: str, element_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the `set_id` of each key's set of elements, and the elements of each distinct set."""
    sets = pairs.groupBy(key).agg(
        sort_array(collect_list(element_col)).alias("elements")
    )
    sets = materialise(sets.withColumn("set_id", fingerprint("elements")))
    return (
        sets.drop("elements"),
        sets.select("set_id", explode("elements").alias(element_col)).distinct(),
    )


def _select_top_match(
    overlaps: DataFrame, query_col: str, candidate_col: str
) -> DataFrame:
    """Select the candidate with the most rows per query, breaking ties by the smallest candidate."""
    counts = overlaps.groupBy(query_col, candidate_col).count()
    return counts.groupBy(query_col).agg(
        F.min(struct(-col("count"), candidate_col))[candidate_col].alias(candidate_col)
    )


def match_by_max_overlap(
    query_items: DataFrame,
    candidate_items: DataFrame,
    query_col: str,
    candidate_col: str,
    item_col: str,
    max_rare_frequency: int = RARE_ITEM_MAX_FREQUENCY,
) -> DataFrame:
    """Match each query to the candidate that shares the most items, breaking ties by the smallest candidate.

    Both inputs must contain distinct pairs, and a query's items must fit into one array. A candidate
    that shares no rare item with a query can only score on frequent items, so the search is limited
    to candidates that share a rare item, plus the top match for the query's set of frequent items.
    """
    candidate_items = materialise(candidate_items)
    frequent_items = _find_frequent_keys(candidate_items, item_col, max_rare_frequency)
    if frequent_items.isEmpty():
        return _select_top_match(
            salted_join(query_items, candidate_items, [item_col]),
            query_col,
            candidate_col,
        )

    query_items = materialise(query_items)
    rare_overlaps = salted_join(
        query_items,
        salted_join(candidate_items, frequent_items, [item_col], "left_anti"),
        [item_col],
    )
    frequent_query_items = salted_join(
        query_items, frequent_items, [item_col], "left_semi"
    )
    query_sets, set_items = _deduplicate_sets(frequent_query_items, query_col, item_col)
    best_per_set = _select_top_match(
        salted_join(candidate_items, set_items, [item_col]), "set_id", candidate_col
    )
    candidate_pairs = (
        salted_join(query_sets, best_per_set, ["set_id"])
        .select(query_col, candidate_col)
        .union(rare_overlaps.select(query_col, candidate_col))
        .distinct()
    )
    lookup_items = materialise(candidate_pairs.join(frequent_query_items, query_col))
    frequent_overlaps = salted_join(
        lookup_items, candidate_items, [candidate_col, item_col], "left_semi"
    )
    return _select_top_match(
        rare_overlaps.unionByName(frequent_overlaps), query_col, candidate_col
    )


def _aggregate_item_states(links: DataFrame, key: str) -> DataFrame:
    is_required = bool_or(~col("gives"))
    is_provided = bool_or("gives")
    return links.groupBy(key, "item").agg(
        is_required.alias("needed"), is_provided.alias("given")
    )


def _is_unmet() -> Column:
    return col("needed") & ~col("given")


def _summarise_requirements(item_states: DataFrame, key: str) -> DataFrame:
    return item_states.groupBy(key).agg(
        count_if("needed").alias("needed"),
        count_if(_is_unmet()).alias("unmet"),
        F.min(when(_is_unmet(), col("item"))).alias("first_unmet"),
    )


def _select_relevant_shared_items(
    group_states: DataFrame,
    shared_states: DataFrame,
    group_sets: DataFrame,
    group_col: str,
) -> DataFrame:
    """Return, per group, the shared states of its own items and of its set's smallest unmet items.

    It selects one more unmet item than the group itself provides, so the smallest item that
    remains unmet is always included.
    """
    provided_counts = group_sets.join(
        group_states.filter("given").groupBy(group_col).count(), group_col, "left"
    ).fillna(0, ["count"])
    max_provided = provided_counts.agg(F.max("count")).first()[0] or 0
    item_rank = row_number().over(Window.partitionBy("set_id").orderBy("item"))
    smallest_unmet = (
        shared_states.filter(_is_unmet())
        .withColumn("place", item_rank)
        .filter(col("place") <= max_provided + 1)
    )
    group_ranks = provided_counts.select(
        group_col, "set_id", explode(sequence(lit(1), col("count") + 1)).alias("place")
    )
    by_rank = salted_join(group_ranks, smallest_unmet, ["set_id", "place"])
    by_item = salted_join(
        group_sets.join(group_states.select(group_col, "item"), group_col),
        shared_states,
        ["set_id", "item"],
    )
    return (
        by_rank.select(*group_states.columns)
        .union(by_item.select(*group_states.columns))
        .distinct()
    )


def count_unmet_requirements(
    members: DataFrame,
    links: DataFrame,
    group_col: str,
    degree_threshold: int = LOW_DEGREE_THRESHOLD,
) -> DataFrame:
    """Count the items that a group's nodes require (`needed`) and, of those, the ones none provides (`unmet`).

    `first_unmet` is the smallest unmet item.

    `members` has distinct pairs of group and `node`, and a group's nodes must fit into one array.
    `links` has `node`, `item` and `gives`. Groups without links are not returned.

    A group's counts start from the totals of its set of high-degree nodes. The few items relevant
    to the group are subtracted, then recounted together with the items of its low-degree nodes.
    """
    high_degree_nodes = _find_frequent_keys(links, "node", degree_threshold)
    if high_degree_nodes.isEmpty():
        return _summarise_requirements(
            _aggregate_item_states(salted_join(members, links, ["node"]), group_col),
            group_col,
        )

    low_degree_links = salted_join(links, high_degree_nodes, ["node"], "left_anti")
    group_states = materialise(
        _aggregate_item_states(
            salted_join(members, low_degree_links, ["node"]), group_col
        )
    )
    group_sets, set_nodes = _deduplicate_sets(
        salted_join(members, high_degree_nodes, ["node"], "left_semi"),
        group_col,
        "node",
    )
    shared_states = materialise(
        _aggregate_item_states(salted_join(links, set_nodes, ["node"]), "set_id")
    )
    relevant_states = materialise(
        _select_relevant_shared_items(
            group_states, shared_states, group_sets, group_col
        )
    )

    merged_states = (
        group_states.union(relevant_states)
        .groupBy(group_col, "item")
        .agg(F.max("needed"), F.max("given"))
        .toDF(*group_states.columns)
    )
    set_totals = salted_join(
        group_sets, _summarise_requirements(shared_states, "set_id"), ["set_id"]
    )
    return (
        _summarise_requirements(merged_states, group_col)
        .union(set_totals.select(group_col, "needed", "unmet", lit(None)))
        .union(
            _summarise_requirements(relevant_states, group_col).select(
                group_col, -col("needed"), -col("unmet"), lit(None)
            )
        )
        .groupBy(group_col)
        .agg(
            F.sum("needed").alias("needed"),
            F.sum("unmet").alias("unmet"),
            F.min("first_unmet").alias("first_unmet"),
        )
    )
