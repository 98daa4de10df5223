"""Compression-based quality scoring: good text compresses better with a dictionary trained on good text than on bad.

The main feature is the difference between the two compressed sizes, per byte of text. Highly
repetitive text compresses to almost nothing with either dictionary, so the calibration uses the
compressed size as a second feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from snapmart.llm import ragged
from snapmart.llm.runtime import (
    LowDiskScratch,
    select_ids_and_texts,
    map_texts,
    ship_package,
)

# One value per feature: bytes saved and compressed size.
Pair = tuple[float, float]

_COMPRESSION_LEVEL = 3
# Compress texts in parts of this size; in longer inputs, back-references to the text would outweigh the dictionary.
_PART_BYTES = 512
# Cap each sampled document's contribution to its dictionary so that long documents don't dominate.
_EXCERPT_BYTES = 1024
# Short texts give noisy estimates, so smooth every score with a prior of this many bytes of typical text.
_PRIOR_BYTES = 200
_NUM_FOLDS = 4
# L2 regularisation keeps the calibration slopes finite when the classes are perfectly separable.
_RIDGE_PENALTY = 0.05


def _build_dictionary(excerpts: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, excerpts, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples. Fall back to using them as a raw content dictionary.
        return b"".join(excerpts)


def _compressed_sizes(texts: pa.Array, dictionary: bytes) -> np.ndarray:
    """Return each text's total size when compressed in parts of `_PART_BYTES`.

    A short final part would compress worse, so parts overlap instead and the sum is scaled to compensate.
    """
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )
    offsets, content = ragged.from_binary(texts)
    lengths = np.diff(offsets)
    part_counts = -(-lengths // _PART_BYTES)
    text_indices = ragged.element_row_indices(part_counts)
    width = np.minimum(lengths, _PART_BYTES)[text_indices]
    starts = offsets[text_indices] + ragged.concat_ranges(0, part_counts) * (
        lengths[text_indices] - width
    ) // (part_counts[text_indices] - 1).clip(1)
    view = memoryview(content)
    sizes = [
        len(compressor.compress(view[start:end]))
        for start, end in zip(starts, starts + width, strict=True)
    ]
    return np.bincount(
        text_indices,
        sizes * lengths[text_indices] / (part_counts[text_indices] * width),
        len(texts),
    )


@dataclass(frozen=True)
class CompressionDictionaries:
    good: bytes = field(repr=False)
    bad: bytes = field(repr=False)

    @classmethod
    def build(cls, sample: Sequence[Row], size: int) -> CompressionDictionaries:
        excerpts_by_class = (
            [bytes(row.excerpt) for row in sample if row.good == label]
            for label in (True, False)
        )
        return cls(
            *(_build_dictionary(excerpts, size) for excerpts in excerpts_by_class)
        )

    def measure(self, texts: pa.Array) -> np.ndarray:
        """Return each text's length, bytes saved by the good dictionary over the bad, and size with the good one."""
        good_sizes = _compressed_sizes(texts, self.good)
        bad_sizes = _compressed_sizes(texts, self.bad)
        return np.column_stack(
            [np.diff(ragged.from_binary(texts)[0]), bad_sizes - good_sizes, good_sizes]
        ).astype(float)


def _normalise_by_length(raw_features: np.ndarray, median_rates: Pair) -> np.ndarray:
    """Convert bytes saved and compressed size to smoothed per-byte rates, centred on `median_rates`."""
    lengths = raw_features[:, :1]
    return (raw_features[:, 1:] - lengths * median_rates) / (lengths + _PRIOR_BYTES)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _calibrate(
    raw_features: np.ndarray, is_good: np.ndarray, good_prior: float
) -> tuple[Pair, Pair, float]:
    """Fit a logistic regression weighted to the corpus class prior. Return the median rates, slopes and intercept."""
    if is_good.all() or not is_good.any():
        return (0.0, 0.0), (0.0, 0.0), float(np.log(good_prior / (1 - good_prior)))
    weights = np.where(
        is_good, good_prior / is_good.mean(), (1 - good_prior) / (1 - is_good.mean())
    )
    rates = raw_features[:, 1:] / np.maximum(raw_features[:, :1], 1)
    median_rates = np.quantile(
        rates, 0.5, axis=0, weights=weights, method="inverted_cdf"
    )
    features = _normalise_by_length(raw_features, median_rates)
    # Use one scale for both features so that a low-variance compressed size isn't amplified into a strong signal.
    scale = max(features[:, 0].std(), 1e-3)
    inputs = np.column_stack([features / scale, np.ones(len(is_good))])
    coefficients = np.zeros(3)
    penalty = np.diag([_RIDGE_PENALTY, _RIDGE_PENALTY, 0])
    for _ in range(100):
        probabilities = _sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * (weights * probabilities * (1 - probabilities)) @ inputs
            + penalty
        )
        step = np.linalg.solve(
            hessian,
            inputs.T @ (weights * (is_good - probabilities)) - penalty @ coefficients,
        )
        # Limit the step size, since full Newton steps can overshoot far from the optimum.
        coefficients += step / max(1, np.abs(step).max())
    return (
        tuple(median_rates.tolist()),
        tuple((coefficients[:2] / scale).tolist()),
        float(coefficients[2]),
    )


@dataclass(frozen=True)
class CompressionClassifier:
    """Two zstandard dictionaries and a logistic model that maps their compression features to a probability."""

    dictionaries: CompressionDictionaries
    typical: Pair
    slopes: Pair
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that each full text is good. A null or empty text gets the score of a typical text."""

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            features = _normalise_by_length(
                self.dictionaries.measure(texts), self.typical
            )
            return pa.array(
                _sigmoid((features * self.slopes).sum(axis=1) + self.intercept)
            )

        ship_package(SparkSession.active())
        return quality_score(text)


def _compute_compression_features(
    sample: DataFrame, dictionaries: CompressionDictionaries
) -> DataFrame:
    def extract_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.drop_columns("text").append_column(
            "measures", pa.array(list(dictionaries.measure(batch["text"])))
        )

    return map_texts(
        sample, extract_features, "good boolean, draw int, measures array<double>"
    )


def fit_compression_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_class: int = 4000,
    dictionary_bytes: int = 16 << 10,
) -> CompressionClassifier:
    """Fit a classifier on documents and label rows of `doc_id` and `quality` (1 for good, 0 for bad).

    At most `sample_per_class` labelled documents per class are sampled by id hash, which bounds the
    data that is broadcast or collected. Each contributes an excerpt, taken at a hash-derived offset,
    to its class's dictionary. Calibration uses out-of-fold features: each document is compressed in
    full with dictionaries built without it.

    Null ids and labels other than 0 or 1 (including null) are ignored. An id with conflicting labels
    is treated as bad, and duplicate ids use the lexicographically greatest text. If either class has
    no examples, every text scores the smoothed fraction of good labels, or 0.5 if there are no labels.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") == 1).alias("good")
    )
    n_good, n_labelled = doc_labels.agg(count_if("good"), count("*")).first()
    sort_keys = xxhash64("doc_id"), "doc_id"
    good_ids, bad_ids = (
        doc_labels.filter(predicate).orderBy(*sort_keys).limit(sample_per_class)
        for predicate in ("good", "NOT good")
    )
    sampled_ids = good_ids.union(bad_ids).withColumn(
        "draw", row_number().over(Window.partitionBy("good").orderBy(*sort_keys))
    )

    with LowDiskScratch(docs.sparkSession) as scratch:
        sampled_docs = select_ids_and_texts(docs).join(broadcast(sampled_ids), "doc_id")
        sample = scratch.save(
            sampled_docs.groupBy("good", "draw").agg(F.max("text").alias("text"))
        )
        start = pmod(
            xxhash64("text"),
            greatest(octet_length("text") - _EXCERPT_BYTES, lit(0)) + 1,
        )
        excerpt = substring(
            col("text").cast("binary"), start.cast("int") + 1, _EXCERPT_BYTES
        ).alias("excerpt")
        excerpts = sorted(
            sample.filter("text != ''").select("draw", "good", excerpt).collect()
        )
        fold_features = []
        for fold in range(_NUM_FOLDS):
            fold_dictionaries = CompressionDictionaries.build(
                [row for row in excerpts if row.draw % _NUM_FOLDS != fold],
                dictionary_bytes,
            )
            fold_features.append(
                _compute_compression_features(
                    sample.filter(col("draw") % _NUM_FOLDS == fold), fold_dictionaries
                )
            )
        out_of_fold = sorted(reduce(DataFrame.union, fold_features).collect())

    raw_features = np.array([row.measures for row in out_of_fold]).reshape(-1, 3)
    is_good = np.array([row.good for row in out_of_fold])
    calibration = _calibrate(raw_features, is_good, (n_good + 1) / (n_labelled + 2))
    return CompressionClassifier(
        CompressionDictionaries.build(excerpts, dictionary_bytes), *calibration
    )
