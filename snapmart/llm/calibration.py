"""Calibrate randomised search parameters to meet a target recall."""

from __future__ import annotations

import math

import numpy as np


def binomial_pmf(trials: int, p: float) -> np.ndarray:
    """Return the probabilities of 0 to `trials` successes, given success probability `p`."""
    return np.array(
        [
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in range(trials + 1)
        ]
    )


def binomial_lower_bound(trials: int, p: float, alpha: float) -> int:
    """Return the largest k such that P(X < k) <= `alpha`, where X ~ Binomial(`trials`, `p`)."""
    return int(np.searchsorted(np.cumsum(binomial_pmf(trials, p)), alpha, side="right"))


def false_negative_rate_per_filter(recall: float) -> float:
    """Split the allowed false negative rate evenly between the two filters of a search."""
    if not 0 < recall < 1:
        raise ValueError("recall must lie between 0 and 1")
    return (1 - recall) / 2
