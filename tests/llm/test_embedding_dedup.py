import math

import numpy as np
import pytest

from snapmart.llm.embedding_dedup import CollisionCounter, link_near_duplicate_vectors
from snapmart.llm.queries import embedding_duplicates
from tests.llm.corpus import (
    assert_query_matches_sql,
    cluster_by_brute_force,
    with_clashing_columns,
)
from tests.support.frames import assert_same_rows, rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def are_close(one, other):
    (a, label), (b, other_label) = one, other
    both_valid = all(
        vector and None not in vector and any(vector) and np.isfinite(vector).all()
        for vector in (a, b)
    )
    if label is None or label != other_label or not both_valid or len(a) != len(b):
        return False
    return (
        unit(np.array(a) / max(map(abs, a))) @ unit(np.array(b) / max(map(abs, b)))
        >= 0.98
    )


@pytest.mark.parametrize("risk", [0.1, 0.01])
def test_collision_counter_meets_recall_at_threshold_and_rejects_dissimilar_pairs(risk):
    rng = np.random.default_rng(1)
    recalls = []
    false_positive_rates = []
    for seed in range(30):
        counter = CollisionCounter(0.98, risk, seed=seed)
        queries, noise = unit(rng.standard_normal((2, 100, 64)))
        orthogonal = unit(
            noise - (noise * queries).sum(axis=1, keepdims=True) * queries
        )
        points = 0.98 * queries + math.sqrt(1 - 0.98**2) * orthogonal
        is_candidate = (
            counter.count(counter.project(queries), counter.project(points))
            >= counter.least_collisions
        )
        recalls.append(np.diag(is_candidate).mean())
        false_positive_rates.append(is_candidate[~np.eye(100, dtype=bool)].mean())
    assert 1 - risk <= np.mean(recalls) < 1 and np.mean(false_positive_rates) < 1e-4


def test_links_match_brute_force_on_dense_cluster_chain_duplicates_and_edge_cases(
    spark, nothing_fits_a_broadcast
):
    rng = np.random.default_rng(2)
    centre, duplicate = unit(rng.standard_normal((2, 16)))
    dense_cluster = centre + 0.035 * rng.standard_normal((90, 16))
    chain = [
        [math.cos(0.15 * step), math.sin(0.15 * step), *[0.0] * 14]
        for step in range(12)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 16,
        [None, *duplicate[1:].tolist()],
        [math.nan] * 16,
        [math.inf] * 16,
        [1.0, 2.0],
    ]
    vectors = [
        *dense_cluster.tolist(),
        *chain,
        *[duplicate.tolist()] * 20,
        *rng.standard_normal((60, 16)).tolist(),
        *edge_cases,
        *edge_cases,
    ]
    items = [
        (vector, 1)
        for vector in (
            *vectors,
            (duplicate * 1e200).tolist(),
            (duplicate * 1e-200).tolist(),
        )
    ]
    items += [(duplicate.tolist(), label) for label in (2, None, None)]
    items_by_id = dict(zip(rng.permutation(len(items)).tolist(), items, strict=True))

    records = [(vec_id, *item) for vec_id, item in items_by_id.items()]
    df = with_clashing_columns(
        spark.createDataFrame(
            [*records, *records[:5], (None, duplicate.tolist(), 1)], SCHEMA
        )
    )
    linked_df = link_near_duplicate_vectors(
        df, within="label", recall=0.999_999, block_size=32
    )
    assert_same_rows(rows(linked_df), cluster_by_brute_force(items_by_id, are_close))


def test_empty_input_returns_no_rows(spark):
    assert rows(link_near_duplicate_vectors(spark.createDataFrame([], SCHEMA))) == []


def test_sample_embeddings_match_reference_sql(spark, sample_folder):
    assert_query_matches_sql(embedding_duplicates, spark, sample_folder)
