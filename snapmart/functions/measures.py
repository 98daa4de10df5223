"""Business rules for the four dashboard measures. Boolean flags are never null."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    try_divide,
    try_element_at,
)

from snapmart.tables import MISSING_SENTINEL

# Academic year for the plan cards; sliced reports also include the following year.
REPORT_YEAR = 2023

# Maps the source system's programme review state codes to dashboard display names.
STATE_NAMES = {
    "AC": "одобрено",
    "AR": "архив",
    "EX": "на экспертизе",
    "RE": "на доработке",
    "WK": "в работе",
}
APPROVED = "AC"
IN_PROGRESS = "WK"

# The review state of an accepted plan, and the expected credit load per education level.
VERIFIED = "verified"
CREDIT_LOADS = {"bachelor": 240, "master": 120}


def state_name(code: Column) -> Column:
    """Map a state code to its display name. Unknown and null codes default to the in-progress state."""
    names_by_code = create_map(
        *(lit(text) for pair in STATE_NAMES.items() for text in pair)
    )
    return coalesce(try_element_at(names_by_code, code), lit(STATE_NAMES[IN_PROGRESS]))


def is_approved(status_col: str = "status") -> Column:
    return col(status_col).eqNullSafe(APPROVED)


def is_annotated(description_col: str = "description") -> Column:
    """Return whether the description is non-empty. Whitespace-only values count as non-empty.

    The flag's sort order is consistent with the text's (null, empty, anything else). Reports that break
    ties by the greatest description can therefore rank by the flag and avoid shuffling the text.
    """
    return coalesce(col(description_col) != "", lit(False))


def is_verified() -> Column:
    return col("on_check").eqNullSafe(VERIFIED)


def has_study_field() -> Column:
    return coalesce(col("ap_isu_id") != MISSING_SENTINEL, lit(False))


def has_invalid_credit_load() -> Column:
    """Flag rows where `laboriousness` isn't the expected load for `qualification`, including unknown levels and nulls."""
    valid_conditions = (
        col("qualification").eqNullSafe(level)
        & col("laboriousness").eqNullSafe(expected_load)
        for level, expected_load in CREDIT_LOADS.items()
    )
    return ~reduce(or_, valid_conditions)


def share_columns(total_col: str, *numerator_cols: str) -> dict[str, Column]:
    """Return a `<column>_share` ratio for each numerator column, null where the total is 0."""
    return {
        f"{column}_share": try_divide(column, total_col) for column in numerator_cols
    }
