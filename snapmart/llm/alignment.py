"""Word-level sequence alignment based on patience diff."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def _index_word_positions(words: Sequence[str], span: range) -> dict[str, list[int]]:
    positions = defaultdict(list)
    for position in span:
        positions[words[position]].append(position)
    return positions


def _find_anchors(
    text_index: dict[str, list[int]], template_index: dict[str, list[int]]
) -> list[Pair]:
    """Return ordered position pairs for words unique on both sides, falling back to the rarest shared word."""
    shared_positions = [
        (positions, template_index[word])
        for word, positions in text_index.items()
        if word in template_index
    ]
    unique_pairs = [
        (left[0], right[0])
        for left, right in shared_positions
        if len(left) == len(right) == 1
    ]
    if unique_pairs or not shared_positions:
        return unique_pairs
    return list(
        zip(
            *min(shared_positions, key=lambda pair: len(pair[0]) + len(pair[1])),
            strict=False,
        )
    )


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with strictly increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    piles: list[tuple] = []
    for pair in pairs:
        pile_index = bisect_left(pile_tops, pair[1])
        pile_tops[pile_index : pile_index + 1] = [pair[1]]
        piles[pile_index : pile_index + 1] = [
            (pair, piles[pile_index - 1] if pile_index else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Align a text with a template and return ordered (text, template) position pairs for matching words.

    The longest increasing subsequence of anchors is matched first. Matches are extended from each anchor
    into the adjacent gaps. The rest of each gap is then aligned separately, as more words are unique within it.
    """
    matches: list[Pair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        while (
            text_span
            and template_span
            and template_span.start > 0
            and text[text_span[0]] == template[template_span[0]]
        ):
            matches.append((text_span[0], template_span[0]))
            text_span = text_span[1:]
            template_span = template_span[1:]
        while (
            text_span
            and template_span
            and template_span.stop < len(template)
            and text[text_span[-1]] == template[template_span[-1]]
        ):
            matches.append((text_span[-1], template_span[-1]))
            text_span = text_span[:-1]
            template_span = template_span[:-1]
        if anchors := longest_increasing_subsequence(
            _find_anchors(
                _index_word_positions(text, text_span),
                _index_word_positions(template, template_span),
            )
        ):
            matches += anchors
            boundaries = [
                (text_span.start - 1, template_span.start - 1),
                *anchors,
                (text_span.stop, template_span.stop),
            ]
            gaps += [
                (range(a + 1, b), range(c + 1, d))
                for (a, c), (b, d) in pairwise(boundaries)
                if b - a > 1 < d - c
            ]
    return sorted(matches)
