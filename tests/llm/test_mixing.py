from collections import Counter
from random import Random

import numpy as np
import pytest

from snapmart.llm.mixing import SourceSizeHistogram, mix_sources, solve_exponent
from snapmart.llm.queries import source_mixture
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support.frames import assert_same_rows, rows

SCHEMA = "doc_id long, source string, n_tokens long"
SOURCE_SIZES = SourceSizeHistogram(
    tokens=np.array([100, 1_000, 50_000]), sources=np.array([3, 2, 1])
)


def test_exponent_meets_target_entropy_unless_limited_by_max_epochs():
    assert SOURCE_SIZES.entropy(
        solve_exponent(SOURCE_SIZES, SOURCE_SIZES.total, 0.8, max_epochs=1_000)
    ) == pytest.approx(0.8)
    constrained_exponent = solve_exponent(
        SOURCE_SIZES, SOURCE_SIZES.total, 0.8, max_epochs=4
    )
    assert (
        SOURCE_SIZES.most_epochs(constrained_exponent, SOURCE_SIZES.total)
        == pytest.approx(4)
        and SOURCE_SIZES.entropy(constrained_exponent) < 0.8
    )
    assert solve_exponent(SOURCE_SIZES, SOURCE_SIZES.total, 0.01, max_epochs=4) == 1
    assert solve_exponent(
        SOURCE_SIZES, SOURCE_SIZES.total, 1.0, max_epochs=1_000
    ) == pytest.approx(0, abs=1e-6)


def test_sources_are_sampled_by_weight_and_evenly_interleaved(
    spark, nothing_fits_a_broadcast
):
    rng = Random(1)
    sources = ["hot"] * 3_000 + ["mid"] * 400 + [None] * 60
    corpus = [
        (doc_id, source, rng.randint(1, 40)) for doc_id, source in enumerate(sources)
    ]
    df = with_clashing_columns(spark.createDataFrame(corpus, SCHEMA))
    samples = rows(mix_sources(df, budget_share=0.8, max_epochs=2.5))

    source_sizes = Counter()
    for _, source, n_tokens in corpus:
        source_sizes[source] += n_tokens
    (exponent,) = {sample[5] for sample in samples}
    sample_counts = Counter(sample[0] for sample in samples)
    for source, size in source_sizes.items():
        weight = size**exponent / sum(
            other_size**exponent for other_size in source_sizes.values()
        )
        quota, source_samples = weight * 0.8 * source_sizes.total(), [
            sample for sample in samples if sample[1] == source
        ]
        assert source_samples[0][4] == pytest.approx(weight)
        assert sum(sample[2] for sample in source_samples) == pytest.approx(
            quota, abs=21
        )
        assert sum(
            sample[2] for sample in source_samples if sample[6] < 0.3
        ) == pytest.approx(0.3 * quota, abs=21)
        assert {
            sample_counts[doc_id]
            for doc_id, doc_source, _ in corpus
            if doc_source == source
        } == {quota // size, quota // size + 1}
    assert sum(sample[2] for sample in samples if sample[1] is None) == pytest.approx(
        2.5 * source_sizes[None], abs=21
    )
    assert len({(sample[0], sample[3]) for sample in samples}) == len(samples)

    assert_same_rows(
        rows(mix_sources(df.repartition(7), budget_share=0.8, max_epochs=2.5)), samples
    )


def test_single_full_epoch_samples_each_edge_case_row_once(spark):
    edge_cases = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", 5),
        (2, None, None),
        (3, "", 0),
        (4, "b", 10**9),
    ]
    samples_df = mix_sources(spark.createDataFrame(edge_cases, SCHEMA), max_epochs=1)
    assert_same_rows(
        rows(samples_df, "doc_id", "source", "n_tokens", "epoch"),
        [(*row[:2], row[2] or 1, 0) for row in edge_cases],
    )


def test_empty_input_returns_no_rows_and_infeasible_budget_raises(spark):
    assert rows(mix_sources(spark.createDataFrame([], SCHEMA))) == []
    with pytest.raises(ValueError, match="max_epochs"):
        mix_sources(spark.createDataFrame([], SCHEMA), budget_share=2, max_epochs=1)


def test_counts_tokens_without_truncation(spark, tokeniser, ids_of):
    records = [(1, None), (2, ""), (3, generate_text(1, 30_000))]
    counts_df = create_documents_df(spark, records).select(
        "doc_id", tokeniser.count("text")
    )
    assert_same_rows(
        rows(counts_df), [(doc_id, len(ids_of(text))) for doc_id, text in records]
    )


def test_mixture_rebalances_sample_sources(spark, sample_folder):
    samples = rows(source_mixture(spark, sample_folder), "source", "exponent", "epoch")
    assert {sample[:1] for sample in samples} == set(
        read_stored_rows(sample_folder, "documents", "source")
    )
    assert samples[0][1] < 1 and {sample[2] for sample in samples} == {0, 1}
