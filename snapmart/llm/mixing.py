"""Temperature-based source mixing: small sources are upsampled relative to their share of the corpus."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from snapmart.llm.runtime import LowDiskScratch

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class SourceSizeHistogram:
    """The number of `sources` for each distinct token count in `tokens`.

    A corpus of n tokens has fewer than sqrt(2 n) distinct sizes, regardless of the number of sources.
    """

    tokens: np.ndarray
    sources: np.ndarray

    @property
    def total(self) -> int:
        return int(self.tokens @ self.sources)

    def normaliser(self, exponent: float) -> float:
        return float((self.tokens / self.total) ** exponent @ self.sources)

    def weights(self, exponent: float) -> np.ndarray:
        return (self.tokens / self.total) ** exponent / self.normaliser(exponent)

    def entropy(self, exponent: float) -> float:
        """Return the entropy of the weights, normalised by the maximum for this number of sources."""
        weights = self.weights(exponent)
        num_sources = self.sources.sum()
        return (
            float(-(weights * np.log(weights)) @ self.sources / np.log(num_sources))
            if num_sources > 1
            else 1.0
        )

    def most_epochs(self, exponent: float, budget: float) -> float:
        return float((self.weights(exponent) * budget / self.tokens).max())


def _bisect_nearest_feasible(
    is_feasible: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Bisect for the value closest to `target` that satisfies `is_feasible`, given a known `feasible` value."""
    if is_feasible(target):
        return target
    for _ in range(_BISECTION_STEPS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if is_feasible(midpoint) else (feasible, midpoint)
        )
    return feasible


def solve_exponent(
    sizes: SourceSizeHistogram, budget: float, target_entropy: float, max_epochs: float
) -> float:
    """Find the largest exponent that reaches `target_entropy`, then raise it if needed to respect `max_epochs`.

    Exponent 1 weights sources in proportion to their size, and 0 weights them uniformly.
    """
    unconstrained = _bisect_nearest_feasible(
        lambda exponent: sizes.entropy(exponent) >= target_entropy, 0.0, 1.0
    )
    return _bisect_nearest_feasible(
        lambda exponent: sizes.most_epochs(exponent, budget) <= max_epochs,
        1.0,
        unconstrained,
    )


def mix_sources(
    docs: DataFrame,
    budget_share: float = 1.0,
    target_entropy: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Sample a training mix from rows of `doc_id`, `source` and `n_tokens`.

    The budget is `budget_share` times the total token count. Each source gets a quota proportional
    to its token share raised to the exponent from `solve_exponent`, and meets that quota to within
    half a document. Its documents are hash-partitioned into blocks, and each epoch reads the blocks
    in a new seeded order until the quota is reached. No document is therefore repeated until every
    document in its source has been sampled. With about sqrt(n) blocks of sqrt(n) documents, no task
    has to process an entire source.

    Returns one row per sample: `doc_id`, `source`, `n_tokens`, `epoch` (zero-based), the source's
    `weight`, the `exponent`, and a `position` from 0 to 1. Reading in `position` order interleaves
    the sources according to their weights.

    A null source is treated as a separate source. A null or non-positive token count is treated as 1.
    Rows with null or duplicate ids count as separate documents. Empty input produces empty output.
    """
    if not 0 < budget_share <= max_epochs:
        raise ValueError(
            "budget_share must be positive, and can't be met if it is above max_epochs"
        )
    scratch = LowDiskScratch(docs.sparkSession)
    # Wrap the source in a struct to make the join key null-safe.
    token_counts = scratch.save(
        docs.select(
            "doc_id",
            struct("source").alias("origin"),
            greatest("n_tokens", lit(1)).cast("long").alias("n_tokens"),
        )
    )
    doc_hash = xxhash64(lit(seed), "doc_id", "n_tokens")
    blocked_docs = token_counts.withColumn(
        "block", pmod(doc_hash, lit(math.isqrt(token_counts.count()) + 1))
    )
    blocks = scratch.save(
        blocked_docs.groupBy("origin", "block").agg(
            F.sum("n_tokens").alias("block_tokens")
        )
    )

    histogram = (
        blocks.groupBy("origin")
        .agg(F.sum("block_tokens").alias("tokens"))
        .groupBy("tokens")
        .count()
    )
    sizes = SourceSizeHistogram(
        *(column.to_numpy() for column in histogram.toArrow().sort_by("tokens").columns)
    )
    budget = budget_share * sizes.total
    exponent = (
        solve_exponent(sizes, budget, target_entropy, max_epochs)
        if sizes.total
        else 1.0
    )

    epoch_window = Window.partitionBy("origin", "epoch").orderBy(
        xxhash64(lit(seed), "origin", "epoch", "block"), "block"
    )
    schedule = (
        blocks.withColumn(
            "source_tokens", F.sum("block_tokens").over(Window.partitionBy("origin"))
        )
        .withColumn(
            "weight",
            F.pow(col("source_tokens") / sizes.total, exponent)
            / sizes.normaliser(exponent),
        )
        .withColumn("quota", F.round(col("weight") * budget).cast("long"))
        .filter("quota > 0")
        .withColumn(
            "epoch",
            explode(sequence(lit(0), expr("int((quota - 1) div source_tokens)"))),
        )
        .withColumn(
            "drawn",
            expr("epoch * source_tokens - block_tokens")
            + F.sum("block_tokens").over(epoch_window),
        )
    )
    block_window = (
        Window.partitionBy("origin", "block")
        .orderBy(doc_hash, "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    doc_midpoints = blocked_docs.withColumn(
        "centre", F.sum("n_tokens").over(block_window) - col("n_tokens") / 2
    )
    return (
        doc_midpoints.join(schedule.filter("drawn < quota"), ["origin", "block"])
        .withColumn("position", expr("(drawn + centre) / quota"))
        .filter("position < 1")
        .select(
            "doc_id",
            "origin.source",
            "n_tokens",
            "epoch",
            "weight",
            lit(exponent).alias("exponent"),
            "position",
        )
    )
