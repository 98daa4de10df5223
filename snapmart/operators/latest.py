"""Deduplicate to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = (), **aggs: Column
) -> DataFrame:
    """Return the greatest row per key by `order`, breaking ties on the remaining columns, left to right.

    Nulls sort lowest, strings compare by code point, and null keys are grouped like any other. Every
    column is compared, so the result doesn't depend on row order. Using an aggregate rather than a
    window lets each task reduce a hot key to one row before the shuffle, and computes `aggs`
    (additional aggregates over all of a key's rows) in the same pass.
    """
    sort_cols = [*order, *(name for name in df.columns if name not in (*keys, *order))]
    aggregated_df = df.groupBy(*keys).agg(
        F.max(struct(*sort_cols)).alias("_greatest"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    return aggregated_df.select(
        *(name if name in keys else f"_greatest.{name}" for name in df.columns), *aggs
    )


def latest_per_key(
    log_df: DataFrame, *keys: str, untimed_wins: bool = False, **aggs: Column
) -> DataFrame:
    """Return the latest row per key by `update_ts`, breaking ties on the greatest remaining column values.

    A null `update_ts` is treated as the oldest, or as the newest if `untimed_wins` is set.
    """
    if not untimed_wins:
        return greatest_per_key(log_df, keys, ["update_ts"], **aggs)
    flagged_df = log_df.withColumn("_untimed", col("update_ts").isNull())
    return greatest_per_key(flagged_df, keys, ["_untimed", "update_ts"], **aggs).drop(
        "_untimed"
    )
