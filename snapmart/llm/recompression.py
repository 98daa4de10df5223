"""Recompression (Jeż, 2015): iteratively replace runs and pairs of symbols with new symbols.

Each replacement depends only on neighbouring symbols, and a symbol's name is a hash of its parts.
All tasks therefore compute the same names without sharing a dictionary, and identical word sequences
produce identical symbols except near their boundaries. Each symbol tracks its *context*, the span of
words that determined it, which identifies exactly which symbols a boundary can affect.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from snapmart.llm import ragged
from snapmart.llm.words import Words, mix64


class Level(NamedTuple):
    """The symbols after a number of rounds. Symbol `i` is produced wherever the words `starts[i]:ends[i]` occur."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def derive(self, names: np.ndarray, first: np.ndarray, last: np.ndarray) -> Level:
        """Build the next level, where each symbol depends on this level's symbols `first` through `last`.

        A symbol that depends on an out-of-bounds neighbour gets a sentinel context that no window contains.
        """
        return Level(
            names,
            np.append(self.starts, -1)[first],
            np.append(self.ends, np.iinfo(np.int64).max)[last],
        )


def compress_runs(level: Level) -> Level:
    """Collapse each maximal run into one symbol. Its context includes both neighbours, which show it is maximal."""
    run_starts = np.flatnonzero(ragged.run_start_mask(level.names))
    run_ends = np.append(run_starts[1:], len(level.names))
    names = level.names[run_starts]
    runs = np.flatnonzero(run_ends - run_starts > 1)
    names[runs] = mix64(names[runs] + (run_ends - run_starts)[runs].view(np.uint64))
    return level.derive(names, run_starts - 1, run_ends)


def compress_pairs(level: Level, round_number: int) -> Level:
    """Partition the alphabet into left and right symbols by one hash bit, and merge each left-right pair."""
    is_left = (level.names >> round_number) & 1 == 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    first = np.flatnonzero(~np.roll(is_pair_start, 1))
    names = level.names[first]
    pairs = np.flatnonzero(is_pair_start[first])
    names[pairs] = mix64(mix64(names[pairs]) + level.names[first[pairs] + 1])
    # A left symbol depends on its successor, and an unpaired right symbol on its predecessor.
    last = first + is_left[first]
    return level.derive(names, last - 1, last)


def recompress(words: Words, num_rounds: int) -> list[Level]:
    """Return the initial level of one symbol per word, followed by the level after each round."""
    positions = np.arange(len(words))
    levels = [Level(words.names, positions, positions + 1)]
    for round_number in range(num_rounds):
        levels.append(compress_pairs(compress_runs(levels[-1]), round_number))
    return levels


def _rounds_for_width(width: int) -> int:
    """Return the number of rounds for a typical context to span two thirds of a window, so adjacent windows share one.

    Each round widens a context by three symbols and makes the symbols a third longer.
    """
    num_rounds, context_width = 1, 4.0
    while (context_width := context_width + 3 * (4 / 3) ** num_rounds) <= 2 * width / 3:
        num_rounds += 1
    return num_rounds


def select_anchors(words: Words, window_starts: np.ndarray, width: int) -> np.ndarray:
    """Return an anchor hash for each window of `width` words. Identical windows get the same anchor.

    The anchor is the minimum symbol at the highest level that has a context inside the window. One
    always exists because a word is its own context. The anchor hash includes the context, which
    distinguishes occurrences of a common phrase with different surrounding words.
    """
    anchors = np.zeros(len(window_starts), np.uint64)
    unresolved = np.arange(len(window_starts))
    levels = recompress(words, _rounds_for_width(width)) if len(window_starts) else []
    while len(unresolved):
        level = levels.pop()
        candidate_starts = np.searchsorted(level.starts, window_starts[unresolved])
        candidate_ends = np.searchsorted(
            level.ends, window_starts[unresolved] + width, side="right"
        )
        has_candidate = candidate_starts < candidate_ends
        names = level.names ^ words.fingerprints(
            level.starts.clip(0), level.ends.clip(0, len(words))
        )
        bounds = np.column_stack(
            [candidate_starts[has_candidate], candidate_ends[has_candidate]]
        ).ravel()
        anchors[unresolved[has_candidate]] = np.minimum.reduceat(
            np.append(names, names[:1]), bounds
        )[::2]
        unresolved = unresolved[~has_candidate]
    return anchors
