"""Cumulative aggregates per calendar period.

Rows are aggregated to one per period before any window function runs, so window size is bounded
by the number of periods, regardless of table size.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    sequence,
)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    period_col: str,
    *,
    undated_first: bool = False,
    **aggs: Column,
) -> DataFrame:
    """Aggregate by group and period, then compute cumulative sums within each group.

    Null periods sort last and so hold the grand totals. With `undated_first` they sort first
    and are included in every period's total.
    """
    sort_order = (
        asc_nulls_first(period_col) if undated_first else asc_nulls_last(period_col)
    )
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(sort_order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    per_period_df = df.groupBy(*group_cols, period_col).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    return per_period_df.withColumns({name: F.sum(name).over(window) for name in aggs})


def compute_state_deltas(
    states_df: DataFrame, key: str, period_col: str, measures: Iterable[str]
) -> DataFrame:
    """Replace each measure with its delta from the key's previous period.

    `states_df` must have one row per key and period. Null periods sort first.
    """
    window = Window.partitionBy(key).orderBy(asc_nulls_first(period_col))
    return states_df.withColumns(
        {name: col(name) - lag(name, default=0).over(window) for name in measures}
    )


def compute_as_of_totals(
    states_df: DataFrame, key: str, period_col: str, measures: Sequence[str]
) -> DataFrame:
    """Sum every key's latest measures as of each period in the input.

    Summing deltas instead of states avoids expanding each key to one row per period.
    """
    deltas_df = compute_state_deltas(states_df, key, period_col, measures)
    totals_df = running_totals(
        deltas_df,
        [],
        period_col,
        undated_first=True,
        **{name: F.sum(name) for name in measures},
    )
    return totals_df.filter(col(period_col).isNotNull())


def forward_fill_periods(
    totals_df: DataFrame,
    group_cols: Sequence[str],
    period_col: str,
    step: timedelta,
    end_date: date | None = None,
) -> DataFrame:
    """Forward-fill missing periods within each group, extending the group's last row up to `end_date`."""
    next_period = lead(period_col).over(
        Window.partitionBy(*group_cols).orderBy(period_col)
    )
    return (
        totals_df.withColumn(
            "_until", coalesce(date_sub(next_period, 1), lit(end_date), period_col)
        )
        .withColumn(
            period_col,
            explode(sequence(period_col, "_until", lit(step).cast("interval day"))),
        )
        .drop("_until")
    )
