"""Jaccard self-join on word shingles using the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

Buckets are split recursively on a sampled MinHash token, so two sets go to the same child bucket
with probability equal to their Jaccard similarity. Each bucket samples 1 / threshold tokens on
average, so a similar pair shares about one path at any depth, while dissimilar pairs are pruned.
Small buckets are compared by brute force, first on one-bit sketches and then exactly. Independent
repetitions run in parallel to reach the target recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from snapmart.llm import links, ragged
from snapmart.llm.calibration import (
    binomial_lower_bound,
    binomial_pmf,
    false_negative_rate_per_filter,
)
from snapmart.llm.runtime import (
    LowDiskScratch,
    filter_by_doc_ids,
    select_ids_and_texts,
    map_texts,
)
from snapmart.llm.words import Words
from snapmart.sources.scratch import ScratchDirectory, materialise

# MinHash signature length. The signature is computed once per set, and each bucket samples positions from it.
_NUM_SAMPLES = 128
_TOKEN_BYTES = 4
_MIN_DEPTH = 5
_SHINGLES_PER_BLOCK = 1 << 19


@dataclass(frozen=True)
class ChosenPathConfig:
    """Join settings. Buckets of up to `leaf_size` sets aren't split; `block_size` bounds the sets per task."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    leaf_size: int = 256
    block_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0.25 <= self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must lie between 0.25 and 1, and a shingle needs a word"
            )

    def depth(self, num_sets: int) -> int:
        """Return a depth sufficient to split the corpus into leaves, even if all pairs have similarity 0.25."""
        return max(
            _MIN_DEPTH, math.ceil(math.log(max(num_sets, 1) / self.leaf_size, 4))
        )

    def runs(self, depth: int) -> int:
        """Return the repetitions needed for a pair at the threshold to share a bucket after `depth` splits."""
        pmf = binomial_pmf(_NUM_SAMPLES, self.threshold)
        match_rate = np.arange(_NUM_SAMPLES + 1) / _NUM_SAMPLES
        num_draws, extra_draw_prob = divmod(1 / self.threshold, 1)
        miss_prob = np.zeros(_NUM_SAMPLES + 1)
        for _ in range(depth):
            survival_prob = match_rate * (1 - miss_prob)
            miss_prob = (1 - survival_prob) ** num_draws * (
                1 - extra_draw_prob * survival_prob
            )
        return next(
            runs
            for runs in count(1)
            if pmf @ miss_prob**runs <= false_negative_rate_per_filter(self.recall)
        )

    def most_differing_bits(self) -> int:
        return _NUM_SAMPLES - binomial_lower_bound(
            _NUM_SAMPLES,
            (1 + self.threshold) / 2,
            false_negative_rate_per_filter(self.recall),
        )


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text shorter than `width` words is a single shingle."""
    words = Words(texts)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = ragged.concat_ranges(words.bounds[:-1], counts)
    shingles = words.fingerprints(
        starts, starts + np.repeat(np.minimum(words.counts, width), counts)
    )
    sorted_shingles = map(np.sort, np.split(shingles, np.cumsum(counts)[:-1]))
    return [hashes[ragged.run_start_mask(hashes)] for hashes in sorted_shingles]


def _hash_shingle_sets(shingle_sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None
            for hashes in shingle_sets
        ],
        pa.binary(),
    )


def _compute_signatures(docs_df: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Compute each document's shingle set hash, its MinHash tokens and a sketch of one bit per token."""
    multipliers = np.random.default_rng(config.seed).integers(
        1 << 32, size=_NUM_SAMPLES, dtype=np.uint32
    ) | np.uint32(1)

    def minhash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = _build_shingle_sets(batch["text"], config.shingle_words)
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        shingles = np.concatenate(shingle_sets).astype(np.uint32)
        starts = ragged.lengths_to_offsets(sizes)[:-1][sizes > 0]
        tokens = np.zeros((len(shingle_sets), _NUM_SAMPLES), np.uint32)
        tokens[sizes > 0] = np.array(
            [np.minimum.reduceat(shingles * factor, starts) for factor in multipliers]
        ).T
        sketches = np.packbits(tokens & 1).view(np.int64)
        offsets = np.arange(len(shingle_sets) + 1)
        return pa.record_batch(
            {
                "id": batch["doc_id"],
                "content": _hash_shingle_sets(shingle_sets),
                "size": sizes,
                "tokens": ragged.to_binary(offsets * _NUM_SAMPLES, tokens.ravel()),
                "sketch": ragged.to_lists(offsets * _NUM_SAMPLES // 64, sketches),
            }
        )

    return map_texts(
        docs_df,
        minhash_batch,
        "id long, content binary, size long, tokens binary, sketch array<long>",
    )


def _split_buckets(pending_df: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to one child bucket per MinHash token that its parent bucket samples."""
    uniform_value = pmod(xxhash64("bucket"), lit(1 << 30)) / (1 << 30)
    child_dfs = []
    for draw in range(math.ceil(1 / threshold)):
        draw_hash = xxhash64("bucket", lit(draw))
        token = substring(
            "tokens",
            pmod(draw_hash, lit(_NUM_SAMPLES)).cast("int") * _TOKEN_BYTES + 1,
            _TOKEN_BYTES,
        )
        sampled_df = pending_df.filter(uniform_value + draw < 1 / threshold)
        child_dfs.append(
            sampled_df.select(
                "node", "size", "tokens", xxhash64(draw_hash, token).alias("bucket")
            )
        )
    return reduce(DataFrame.union, child_dfs)


def _build_leaf_buckets(
    nodes_df: DataFrame, config: ChosenPathConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Split the buckets of all repetitions level by level, and return rows of `node`, `bucket` and `blocks`.

    Singleton buckets are dropped. A bucket that is still large at the maximum depth contains sets
    that really are similar, and becomes a leaf as is.
    """
    depth = config.depth(nodes_df.count())
    pending_df = nodes_df.withColumn(
        "bucket", explode(sequence(lit(1), lit(config.runs(depth))))
    )
    leaf_dfs = []
    for level in range(1, depth + 1):
        split_df = _split_buckets(pending_df, config.threshold)
        if level == 1:
            # Nearly all sets stop at this level, so join the tokens back later for the few that continue.
            split_df = split_df.drop("tokens")
        num_blocks = ceil(
            greatest(
                F.count("*") / config.block_size, F.sum("size") / _SHINGLES_PER_BLOCK
            )
        )
        counts_df = split_df.groupBy("bucket").agg(
            F.count("*").alias("sets"), least(num_blocks, F.count("*")).alias("blocks")
        )
        # Materialise the counts so both join sides read directly from a shuffle and Spark can split skewed buckets.
        node_buckets_df = scratch.save(
            split_df.join(scratch.save(counts_df.filter("sets > 1")), "bucket")
        )
        is_leaf = (col("sets") <= config.leaf_size) | lit(level == depth)
        leaf_dfs.append(
            node_buckets_df.filter(is_leaf).select("node", "bucket", "blocks")
        )
        pending_df = node_buckets_df.filter(~is_leaf)
        if pending_df.isEmpty():
            break
        if level == 1:
            pending_df = scratch.save(
                pending_df.join(nodes_df.select("node", "tokens"), "node")
            )
    return reduce(DataFrame.union, leaf_dfs)


def _filter_by_sketch_similarity(
    tiled_df: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Keep rows whose sketch is close to another in the same tile, ignoring pairs that share an earlier bucket."""
    left_df = tiled_df.alias("own")
    right_df = tiled_df.alias("other")
    hamming_distance = sum(
        expr(f"bit_count(own.sketch[{i}] ^ other.sketch[{i}])")
        for i in range(_NUM_SAMPLES // 64)
    )
    join_conditions = [
        *(col(f"own.{name}") == col(f"other.{name}") for name in links.TILE_KEYS),
        expr("own.node != other.node AND own.block + other.block = own.low + own.high"),
        hamming_distance <= config.most_differing_bits(),
        ~arrays_overlap("own.earlier", "other.earlier"),
    ]
    return left_df.join(right_df, join_conditions, "left_semi").drop("sketch")


def _shingle_candidates(
    docs_df: DataFrame, tiled_df: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Recompute shingles for the candidate documents, which is cheaper than storing them for every document."""

    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = _build_shingle_sets(batch["text"], config.shingle_words)
        shingles = pa.array([hashes.tobytes() for hashes in shingle_sets], pa.binary())
        return pa.record_batch(
            {
                "node": batch["doc_id"],
                "content": _hash_shingle_sets(shingle_sets),
                "shingles": shingles,
            }
        )

    candidates_df = filter_by_doc_ids(
        docs_df, tiled_df.select(col("node").alias("doc_id")).distinct()
    )
    shingled_df = map_texts(
        candidates_df, shingle_batch, "node long, content binary, shingles binary"
    )
    return shingled_df.dropDuplicates(["node", "content"])


def link_near_duplicate_texts(
    docs_df: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity of at least `config.threshold`.

    Text is split on ASCII whitespace and words are compared without normalisation. Every link is verified
    on the full sets. A pair at the threshold is found with probability at least `config.recall`, and
    more similar pairs with higher probability. Identical sets are always linked.

    Returns one row per `doc_id` with `n_links` (links to other documents), `class_id` (the smallest id
    in its connected component) and `kept`, which is true for one document per component.

    A text that is null or has no words is never linked. Rows with a null id are dropped, and rows
    sharing an id are deduplicated by hash. Empty input produces empty output.
    """

    def verify_jaccard(
        tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        offsets, shingles = ragged.from_binary(tile["shingles"], np.uint64)
        sizes = np.diff(offsets)
        intersection_sizes = links.compute_intersection_sizes(
            offsets, shingles, left, right
        )
        return (
            intersection_sizes / (sizes[left, None] + sizes[right] - intersection_sizes)
            >= config.threshold
        )

    docs_df = select_ids_and_texts(docs_df)
    with LowDiskScratch(docs_df.sparkSession) as scratch:
        members_df, nodes_df = links.collapse_duplicates(
            scratch.save(_compute_signatures(docs_df, config)), scratch
        )
        leaves_df = _build_leaf_buckets(nodes_df, config, scratch)
        tiled_df = links.assign_to_tiles(
            leaves_df, nodes_df.select("node", "weight", "content", "sketch")
        )
        tiled_df = scratch.save(_filter_by_sketch_similarity(tiled_df, config))
        tiled_df = tiled_df.join(
            _shingle_candidates(docs_df, tiled_df, config), ["node", "content"]
        )
        summaries_df = scratch.save(links.compare_in_tiles(tiled_df, verify_jaccard))
        clusters_df = materialise(
            links.assign_duplicate_clusters(members_df, nodes_df, summaries_df, scratch)
        )
    return clusters_df.toDF("doc_id", "n_links", "class_id").withColumn(
        "kept", expr("doc_id = class_id")
    )
