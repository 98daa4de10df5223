"""Near-duplicate vector detection by collision-counting LSH (Huang, Feng, Zhang, Fang and Ng, 2015).

Similar vectors have similar random projections. Two vectors collide on a projection when one falls in
a window centred on the other, and cosine similarity is computed only for pairs with enough collisions.
Counting needs two bytes per vector and projection, so full vectors are shuffled only to tiles where
they have a candidate match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exists,
    explode,
    expr,
    forall,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from snapmart.llm import links, ragged
from snapmart.llm.calibration import (
    binomial_lower_bound,
    false_negative_rate_per_filter,
)
from snapmart.llm.runtime import LowDiskScratch, ship_package
from snapmart.operators.joins import salted_join
from snapmart.sources.scratch import materialise

# Window radius, in standard deviations of the projected difference between two vectors at the threshold.
_WINDOW_DEVIATIONS = 1.5
# Projections are stored as float16, so rounding can increase the distance between two by this much.
_ROUNDING_TOLERANCE = 2**-8


def _random_projection_matrix(
    dimensions: int, num_projections: int, *seed: int
) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dimensions, num_projections))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, to avoid overflow or underflow when squaring."""
    doubles = vectors.astype(np.float64)
    return np.ldexp(doubles, -np.frexp(np.abs(doubles).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class CollisionCounter:
    """Finds pairs with cosine similarity of at least `threshold`, with a false negative rate of at most `risk`."""

    threshold: float
    risk: float
    projections: int = 32
    seed: int = 0

    @property
    def reach(self) -> float:
        return (
            _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.threshold) + _ROUNDING_TOLERANCE
        )

    @property
    def least_collisions(self) -> int:
        return binomial_lower_bound(
            self.projections, math.erf(_WINDOW_DEVIATIONS / math.sqrt(2)), self.risk
        )

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise each vector and return its random projections."""
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return (
            unit_vectors
            @ _random_projection_matrix(
                vectors.shape[1], self.projections, self.seed, 0
            )
        ).astype(np.float16)

    def count(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """For each query-point pair, count the projections on which the point falls in the query's window."""
        counts = np.zeros(
            (len(queries), len(points)), np.min_scalar_type(self.projections)
        )
        ranks = np.empty(len(points), np.min_scalar_type(len(points)))
        for query_coords, point_coords in zip(
            queries.T.astype(float), points.T.astype(float), strict=True
        ):
            order = np.argsort(point_coords)
            ranks[order] = np.arange(len(points))
            windows = [query_coords - self.reach, query_coords + self.reach]
            starts, ends = np.searchsorted(point_coords[order], windows).astype(
                ranks.dtype
            )
            counts += ((ranks >= starts[:, None]) & (ranks < ends[:, None])).view(
                np.uint8
            )
        return counts

    def candidates(
        self, tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        projected = ragged.from_binary(tile["projected"], np.float16)[1].reshape(
            len(tile), -1
        )
        return self.count(projected[left], projected[right]) >= self.least_collisions

    def verified(
        self, tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        vectors = _rescale_vectors(
            tile["vector"].flatten().to_numpy().reshape(len(tile), -1)
        )
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        is_similar = self.candidates(tile, left, right)
        for row in np.flatnonzero(is_similar.any(axis=1)):
            candidate_indices = np.flatnonzero(is_similar[row])
            query = left[row]
            points = right[candidate_indices]
            cosines = (
                vectors[points]
                @ vectors[query]
                / np.sqrt(squared_norms[points] * squared_norms[query])
            )
            is_similar[row, candidate_indices] = cosines >= self.threshold
        return is_similar


def _project_and_bucket(
    nodes_df: DataFrame, counter: CollisionCounter, bucket_size: int
) -> DataFrame:
    """Compute each node's `projected` vector and its LSH `buckets`, each holding about `bucket_size` vectors.

    A window covers a fixed fraction of the points, so counting over a whole group would be quadratic.
    Vectors are instead bucketed by the signs of additional projections, using enough hash tables that
    a pair at the threshold shares no bucket with probability at most `counter.risk`.
    """
    max_group_size = (
        nodes_df.groupBy("group").count().agg(F.max("count")).first()[0] or 1
    )
    num_bits = max(0, math.ceil(math.log2(max_group_size / bucket_size)))
    miss_prob = 1 - (1 - math.acos(counter.threshold) / math.pi) ** num_bits
    num_tables = math.ceil(math.log(counter.risk, miss_prob)) if miss_prob else 1

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                rows = batch.filter(dims == dim)
                vectors = _rescale_vectors(
                    rows["vector"].flatten().to_numpy().reshape(-1, dim)
                )
                signs = (
                    vectors
                    @ _random_projection_matrix(
                        dim, num_tables * num_bits, counter.seed, 1
                    )
                    > 0
                )
                hash_codes = signs.reshape(len(rows) * num_tables, num_bits) @ (
                    1 << np.arange(num_bits)
                )
                offsets = np.arange(len(rows) + 1)
                projected = ragged.to_binary(
                    offsets * counter.projections, counter.project(vectors).ravel()
                )
                projected_batch = rows.drop_columns("vector").append_column(
                    "projected", projected
                )
                yield projected_batch.append_column(
                    "cells", ragged.to_lists(offsets * num_tables, hash_codes)
                )

    ship_package(nodes_df.sparkSession)
    schema = "node long, weight long, group long, projected binary, cells array<long>"
    buckets = transform(
        "cells", lambda code, table_index: xxhash64("group", table_index, code)
    ).alias("buckets")
    projected_df = nodes_df.select("node", "weight", "group", "vector").mapInArrow(
        project_batches, schema
    )
    return projected_df.select("node", "weight", "projected", buckets)


def link_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    recall: float = 0.999,
    block_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link (`vec_id`, `embedding`) rows whose double-precision cosine similarity is at least `threshold`.

    There are no false positives. A pair at the threshold is found with probability at least `recall`,
    and more similar pairs with higher probability. If `within` is set, only rows with equal values in that
    column are compared. A task holds about two blocks of `block_size` vectors, regardless of bucket skew.

    Returns one row per id with `n_links`, `component_id` (the smallest id in its connected component) and `kept`.

    A vector is never linked if it is null, empty or zero, has a null or non-finite element, or has a
    null `within` value. Vectors of different lengths are never linked. Rows with a null id are dropped,
    and rows sharing an id are deduplicated by hash. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    counter = CollisionCounter(
        threshold, false_negative_rate_per_filter(recall), seed=seed
    )
    vector = col("embedding")
    label = col(within) if within else lit(0)
    is_valid = (
        label.isNotNull()
        & forall(vector, lambda x: F.abs(x) < math.inf)
        & exists(vector, lambda x: x != 0)
    )
    group_key = xxhash64(label, size(vector))
    content_hash = struct(
        xxhash64(group_key, vector).alias("high"),
        xxhash64(vector, group_key).alias("low"),
    )
    items_df = vectors_df.select(
        col("vec_id").cast("long").alias("id"),
        when(is_valid, content_hash).alias("content"),
        group_key.alias("group"),
        vector.alias("vector"),
    )
    with LowDiskScratch(vectors_df.sparkSession) as scratch:
        members_df, nodes_df = links.collapse_duplicates(items_df, scratch)
        projected_df = scratch.save(_project_and_bucket(nodes_df, counter, block_size))
        node_buckets_df = projected_df.select(
            "node", explode("buckets").alias("bucket")
        )
        shared_buckets_df = (
            node_buckets_df.groupBy("bucket").count().filter("count > 1")
        )
        block_counts_df = shared_buckets_df.select(
            "bucket", ceil(col("count") / block_size).alias("blocks")
        )
        tiled_df = links.assign_to_tiles(
            salted_join(node_buckets_df, block_counts_df, ["bucket"]),
            projected_df.drop("buckets"),
        )
        tiled_df = scratch.save(links.filter_candidates(tiled_df, counter.candidates))
        tiled_df = tiled_df.join(nodes_df.select("node", "vector"), "node")
        summaries_df = scratch.save(links.compare_in_tiles(tiled_df, counter.verified))
        clusters_df = materialise(
            links.assign_duplicate_clusters(members_df, nodes_df, summaries_df, scratch)
        )
    return clusters_df.toDF("vec_id", "n_links", "component_id").withColumn(
        "kept", expr("vec_id = component_id")
    )
