"""Tests for licence detection, using synthetic documents."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapmart.llm.alignment import align, longest_increasing_subsequence
from snapmart.llm.licence_templates import TEMPLATES
from snapmart.llm.licences import scan_licences
from snapmart.llm.queries import document_licences
from tests.llm.corpus import create_documents_df, generate_text, read_stored_rows
from tests.support.frames import assert_same_rows, rows


@given(st.permutations(range(7)))
@settings(deadline=None, database=None)
def test_longest_increasing_subsequence_matches_brute_force_length(values):
    subsequence = longest_increasing_subsequence(list(enumerate(values)))
    max_length = max(
        size
        for size in range(8)
        for candidate in combinations(values, size)
        if list(candidate) == sorted(candidate)
    )
    assert len(subsequence) == max_length and all(
        a < c and b < d for (a, b), (c, d) in pairwise(subsequence)
    )


@given(st.text("abcde", max_size=20), st.text("abcde", max_size=20))
@settings(deadline=None, database=None)
def test_alignment_matches_equal_words_in_order_and_covers_embedded_template(
    text, template
):
    pairs = align(text, template)
    assert all(
        text[text_index] == template[template_index]
        for text_index, template_index in pairs
    )
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align(f"xy{template}z", template)) == len(template)


def test_aligns_words_unique_only_within_a_gap():
    assert align("x the y A z the w".split(), "the q A q the".split()) == [
        (1, 0),
        (3, 2),
        (5, 4),
    ]


def test_distinguishes_each_template_from_similar_licences(spark):
    templates = [
        (licence, text) for licence, texts in TEMPLATES.items() for text in texts
    ]
    records = [
        (doc_id, f"{generate_text(1, 30)} the license {text} {generate_text(2, 30)}")
        for doc_id, (_, text) in enumerate(templates)
    ]
    actual = sorted(
        rows(
            scan_licences(create_documents_df(spark, records)),
            "doc_id",
            "matches.licence",
            "coverage",
        )
    )
    assert actual == [
        (doc_id, [licence], 1.0) for doc_id, (licence, _) in enumerate(templates)
    ]


def test_scan_handles_edited_repeated_scattered_and_edge_case_texts(spark):
    mit_text = TEMPLATES["MIT"][0]
    edited_text = (
        mit_text.upper()
        .replace("\n", "\n * ")
        .replace("ANY PERSON", "every customer of Example Ltd")
    )
    cases = [
        (1, edited_text, ["MIT"]),
        (2, mit_text[: len(mit_text) // 2], []),
        (3, " ".join(reversed(mit_text.split())), []),
        (4, "All rights reserved. " * 500, ["LicenseRef-All-Rights-Reserved"]),
        (5, "All of our rights are reserved for guests.", []),
        (
            6,
            f"{generate_text(3, 100_000)} Licensed under CC BY-NC 4.0. {mit_text}",
            ["MIT", "CC-BY-NC-4.0"],
        ),
        (7, None, []),
        (None, "", []),
        *[(8, "under the ISC License", ["ISC"])] * 2,
    ]
    actual = rows(
        scan_licences(create_documents_df(spark, [case[:2] for case in cases]))
    )
    assert_same_rows(
        [
            (doc_id, licence, tuple(match["licence"] for match in matches))
            for doc_id, licence, _, matches in actual
        ],
        [
            (doc_id, licences[0] if licences else None, tuple(licences))
            for doc_id, _, licences in cases
        ],
    )
    results_by_id = {
        doc_id: (coverage, matches) for doc_id, _, coverage, matches in actual
    }
    assert 0.95 < results_by_id[1][0] < 1 and results_by_id[7][0] == 0
    assert results_by_id[8][1] == [
        {"licence": "ISC", "coverage": 1.0, "start": 0, "end": 4}
    ]


def test_empty_input_returns_no_rows_and_template_without_words_raises(spark):
    assert rows(scan_licences(create_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="words"):
        scan_licences(create_documents_df(spark, []), {"Blank": ["..."]})


def test_detects_all_sample_notices_without_false_positives(spark, sample_folder):
    notices = {
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "GNU General Public License, version 3": "GPL-3.0",
        "Apache License, Version 2.0": "Apache-2.0",
        "under the MIT License": "MIT",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    records = read_stored_rows(sample_folder, "documents", "doc_id", "text")
    expected = {
        doc_id: {licence for notice, licence in notices.items() if notice in text}
        for doc_id, text in records
    }
    actual = rows(document_licences(spark, sample_folder), "doc_id", "matches.licence")
    assert {doc_id: set(licences) for doc_id, licences in actual} == expected and any(
        expected.values()
    )
