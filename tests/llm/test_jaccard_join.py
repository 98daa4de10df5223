from random import Random

import numpy as np
import pytest

from snapmart.llm.jaccard_join import ChosenPathConfig, link_near_duplicate_texts
from snapmart.llm.links import compute_intersection_sizes
from snapmart.llm.queries import near_duplicates
from snapmart.llm.ragged import lengths_to_offsets
from tests.llm.corpus import (
    are_near_copies,
    create_documents_df,
    cluster_by_brute_force,
    generate_text,
    get_shingles,
    read_stored_rows,
)
from tests.support.frames import assert_same_rows, rows


def expected_links(records):
    return cluster_by_brute_force(
        {doc_id: get_shingles(text) for doc_id, text in records}, are_near_copies
    )


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_computes_intersection_sizes_across_multiple_matrix_chunks():
    rng = np.random.default_rng(1)
    sets = [
        rng.choice(40_000, size, replace=False) for size in rng.integers(0, 3_000, 120)
    ]
    left, right = np.arange(10), np.arange(10, 120)
    counts = compute_intersection_sizes(
        lengths_to_offsets([len(values) for values in sets]),
        np.concatenate(sets),
        left,
        right,
    )
    assert counts.tolist() == [
        [np.isin(sets[i], sets[j]).sum() for j in right] for i in left
    ]


def test_run_count_grows_with_recall_and_roughly_linearly_with_depth():
    config = ChosenPathConfig()
    assert (
        ChosenPathConfig(recall=0.9).runs(5)
        < config.runs(5)
        < config.runs(config.depth(10**10))
    )
    assert all(
        config.runs(depth) / depth < 1.5 * config.runs(5) / 5
        for depth in range(5, config.depth(10**10) + 1)
    )
    with pytest.raises(ValueError, match="recall"):
        ChosenPathConfig(recall=1).runs(5)


def test_links_match_brute_force_on_skewed_groups_chain_and_edge_cases(
    spark, nothing_fits_a_broadcast
):
    rng = Random(1)
    chain_words = generate_text(2, 200).split()
    long_text = generate_text(3, 50_000)
    texts = [
        apply_random_edits(generate_text(1, 150), rng, rng.randint(1, 3))
        for _ in range(70)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 8)]
    texts += [
        f"{generate_text(4, 60)} {generate_text(100 + seed, 40)}" for seed in range(60)
    ]
    texts += [generate_text(5, 30)] * 40 + [
        generate_text(5, 30).replace(" ", "\n "),
        generate_text(5, 31),
        generate_text(5, 30).upper(),
    ]
    texts += [
        generate_text(6, 44),
        generate_text(6, 54),
        generate_text(6, 55),
        long_text,
        f"{long_text} more",
        f"{long_text[:20_000]} {generate_text(7, 30_000)}",
    ]
    texts += [None, None, "", " ", "two words", "two  words", "two words more"]
    records = list(zip(rng.sample(range(-50, 1_000), len(texts)), texts, strict=True))

    docs_df = create_documents_df(spark, [*records, *records[:3], (None, texts[0])])
    linked_df = link_near_duplicate_texts(
        docs_df, ChosenPathConfig(recall=0.999_99, leaf_size=8, block_size=24)
    )
    assert_same_rows(rows(linked_df), expected_links(records))


def test_meets_target_recall_at_similarity_threshold(spark):
    records = [
        (2 * seed + is_longer, generate_text(seed, 44 + 10 * is_longer, 10**6))
        for seed in range(400)
        for is_longer in (0, 1)
    ]
    linked_rows = rows(
        link_near_duplicate_texts(
            create_documents_df(spark, records), ChosenPathConfig(recall=0.9)
        )
    )
    assert all(class_id // 2 == doc_id // 2 for doc_id, _, class_id, _ in linked_rows)
    assert sum(n_links for _, n_links, *_ in linked_rows) >= 0.9 * len(records)


def test_meets_target_recall_when_all_documents_share_a_prefix(spark):
    prefix = generate_text(0, 64)
    records = [
        (
            2 * seed + is_longer,
            f"{prefix} {generate_text(seed + 1, 20 + 20 * is_longer)}",
        )
        for seed in range(200)
        for is_longer in (0, 1)
    ]
    linked_rows = rows(
        link_near_duplicate_texts(
            create_documents_df(spark, records),
            ChosenPathConfig(recall=0.9, leaf_size=1),
        )
    )
    assert all(class_id // 2 == doc_id // 2 for doc_id, _, class_id, _ in linked_rows)
    assert sum(n_links for _, n_links, *_ in linked_rows) >= 0.9 * len(records)


def test_empty_input_returns_no_rows(spark):
    assert rows(link_near_duplicate_texts(create_documents_df(spark, []))) == []


def test_sample_documents_match_brute_force(spark, sample_folder):
    expected = expected_links(
        read_stored_rows(sample_folder, "documents", "doc_id", "text")
    )
    assert_same_rows(rows(near_duplicates(spark, sample_folder)), expected)
