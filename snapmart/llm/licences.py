"""Detect licence texts and notices in documents, even when they are rewrapped, commented or edited."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    coalesce,
    col,
    get,
    lit,
    lower,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from snapmart.llm.alignment import align
from snapmart.llm.licence_templates import TEMPLATES
from snapmart.llm.runtime import select_ids_and_texts, ship_package

# A word is a run of letters or a number such as 2.0. The pattern behaves the same in Java and the regex module.
_WORD_PATTERN = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"
_MATCH_TYPE = pa.struct(
    [
        ("licence", pa.string()),
        ("coverage", pa.float64()),
        ("start", pa.int64()),
        ("end", pa.int64()),
    ]
)


class Template(NamedTuple):
    """A tokenised licence template and the minimum number of words required for a match."""

    licence: str
    words: list[str]
    needed: int


class Match(NamedTuple):
    licence: str
    coverage: float
    start: int
    end: int
    evidence: int


def _find_candidate_passages(
    positions: np.ndarray, template: Template, max_gap: int
) -> Iterator[np.ndarray]:
    """Group nearby positions of template words into runs, and split long runs into overlapping windows.

    Words only need to be unique within a window, so a notice is found however often it is repeated.
    """
    num_words = len(template.words)
    run_bounds = np.concatenate(
        [[0], np.flatnonzero(np.diff(positions) > max_gap + 1) + 1, [len(positions)]]
    )
    for run in np.flatnonzero(np.diff(run_bounds) >= template.needed):
        run_start, run_end = run_bounds[run : run + 2]
        for start in range(
            run_start, run_end - template.needed + 1, max(1, num_words // 2)
        ):
            yield positions[start : min(start + 2 * num_words - 1, run_end)]


def _find_matches(words: pa.Array, template: Template, max_gap: int) -> Iterator[Match]:
    positions = np.flatnonzero(pc.is_in(words, pa.array(template.words)))
    # Allow smaller gaps in a short notice than in a full licence text.
    for passage in _find_candidate_passages(
        positions, template, min(max_gap, len(template.words) // 4)
    ):
        aligned = align(words.take(passage).to_pylist(), template.words)
        if len(aligned) >= template.needed:
            start = int(passage[aligned[0][0]])
            end = int(passage[aligned[-1][0]]) + 1
            num_missing = len(template.words) - len(aligned)
            yield Match(
                template.licence,
                len(aligned) / len(template.words),
                start,
                end,
                len(aligned) - num_missing,
            )


def _select_best_matches(matches: Iterator[Match]) -> list[Match]:
    """Resolve overlaps by highest `evidence` score and return the best match per licence, highest score first."""
    covered_positions: set[int] = set()
    best_by_licence: dict[str, Match] = {}
    for match in sorted(
        matches,
        key=lambda match: (
            -match.evidence,
            -match.coverage,
            match.end - match.start,
            match,
        ),
    ):
        if covered_positions.isdisjoint(range(match.start, match.end)):
            covered_positions.update(range(match.start, match.end))
            best_by_licence.setdefault(match.licence, match)
    return list(best_by_licence.values())


def _candidate_templates(words: Column, templates: Sequence[Template]) -> Column:
    """Return the indices of templates that share enough words with the document to reach the minimum coverage."""
    vocabulary = sorted({word for template in templates for word in template.words})
    template_array = array(
        *(
            struct(
                lit(index).alias("number"),
                lit(template.needed).alias("needed"),
                _word_array_literal(template.words),
            )
            for index, template in enumerate(templates)
        )
    )

    def filter_templates(doc_words: Column) -> Column:
        def has_enough_words(template: Column) -> Column:
            matched_words = F.filter(
                template["words"], lambda word: array_contains(doc_words, word)
            )
            return size(matched_words) >= template["needed"]

        return F.filter(template_array, has_enough_words)["number"]

    return transform(
        array(array_intersect(words, _word_array_literal(vocabulary))), filter_templates
    )[0]


def _word_array_literal(words: Sequence[str]) -> Column:
    return split(lit(" ".join(words)), " ").alias("words")


def scan_licences(
    docs_df: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_coverage: float = 0.85,
    max_gap: int = 12,
) -> DataFrame:
    """Scan each document's full text for licence templates matched with at least `min_coverage`.

    Coverage is the fraction of a template's words that patience alignment matches in order, ignoring
    case and punctuation. A match may contain up to `max_gap` consecutive non-template words, such as a
    copyright holder's name. Spark tokenises the texts and prefilters the templates; only the remaining
    document-template pairs are aligned in Python. No shuffle is required.

    Returns each row's `doc_id`, the top-scoring `licence` and its `coverage`, and `matches`: every
    licence found, with its coverage and half-open span of word positions. Overlapping matches are
    resolved by score (matched minus missing words), with the licence name as the final tie-breaker.

    A null, empty or unmatched text gets a null licence, coverage 0 and no matches. Every row is
    scanned, including rows with a null or duplicate id. Empty input produces empty output.
    """
    tokenised = [
        (licence, regex.findall(_WORD_PATTERN, text.lower()))
        for licence, texts in templates.items()
        for text in texts
    ]
    if (
        not 0 < min_coverage <= 1
        or not tokenised
        or not all(words for _, words in tokenised)
    ):
        raise ValueError(
            "min_coverage must be above 0 and at most 1, and there must be templates, all with words"
        )
    parsed_templates = [
        Template(name, words, int(np.ceil(round(min_coverage * len(words), 9))))
        for name, words in tokenised
    ]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_matches = []
            for words, template_indices in zip(
                batch["words"], batch["candidates"].to_pylist(), strict=True
            ):
                matches = (
                    match
                    for i in template_indices
                    for match in _find_matches(
                        words.values, parsed_templates[i], max_gap
                    )
                )
                batch_matches.append(
                    [
                        match[: _MATCH_TYPE.num_fields]
                        for match in _select_best_matches(matches)
                    ]
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "matches": pa.array(batch_matches, pa.list_(_MATCH_TYPE)),
                }
            )

    ship_package(docs_df.sparkSession)
    candidates_df = (
        select_ids_and_texts(docs_df)
        .select(
            "doc_id",
            regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0).alias("words"),
        )
        .withColumn("candidates", _candidate_templates(col("words"), parsed_templates))
        .withColumn("words", when(size("candidates") > 0, col("words")))
    )
    schema = "doc_id long, matches array<struct<licence: string, coverage: double, start: long, end: long>>"
    best_match = get("matches", 0)
    return candidates_df.mapInArrow(scan_batches, schema).select(
        "doc_id",
        best_match["licence"].alias("licence"),
        coalesce(best_match["coverage"], lit(0.0)).alias("coverage"),
        "matches",
    )
