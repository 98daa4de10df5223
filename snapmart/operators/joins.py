"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, lit, pmod, when, xxhash64

_SALT_COLUMN = "_salt"
_LANE_COLUMN = "_lane"

# Using more salts than partitions balances the load; the cap limits row replication.
_SALTS_PER_PARTITION = 4
_MAX_SALTS = 4096

# Maximum number of matching rows for one join key that a single task should handle.
MATCHES_PER_TASK = 10_000


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        threshold >= 0
        and df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def salt_count(spark: SparkSession) -> int:
    """Return the number of salt values used to split a hot key."""
    return min(
        _SALTS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
        _MAX_SALTS,
    )


def _salt(df: DataFrame, columns: Sequence[str]) -> Column:
    return pmod(xxhash64(*columns), lit(salt_count(df.sparkSession)))


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Return `skewed_df.join(other_df, on, how)`, salting hot keys in `skewed_df` to spread them across tasks.

    Each row is salted with a hash of `spread_by` (default: all its columns), which must vary
    within a key; deduplicate or aggregate identical rows first. A row of `other_df` is replicated
    only for the salts its key uses, so a rare key costs one copy and hot keys needn't be known in
    advance. The salt is deterministic, so a recomputed task partitions its rows the same way.
    Finding the salts scans `skewed_df` a second time, so materialise it first if it involves parsing.

    Adaptive query execution (AQE) isn't enough: it splits a skewed join only when both inputs come
    directly from a shuffle, and here `other_df` is nearly always an aggregate. If either side is
    small enough to broadcast, no task can be overloaded and a plain join is used.
    """
    if is_broadcastable(skewed_df) or (
        how not in ("right", "full") and is_broadcastable(other_df)
    ):
        return skewed_df.join(other_df, list(on), how)
    salted_df = skewed_df.withColumn(
        _SALT_COLUMN, _salt(skewed_df, spread_by or skewed_df.columns)
    )
    key_salts_df = salted_df.select(*on, _SALT_COLUMN).distinct()
    replicated_df = other_df.join(
        key_salts_df, list(on), "left" if how in ("right", "full") else "inner"
    )
    return salted_df.join(replicated_df, [*on, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def many_to_many_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    partners_per_task: int = MATCHES_PER_TASK,
) -> DataFrame:
    """Like an inner or left `salted_join`, but also handles hot keys on the right side.

    If the right side has a hot key, its rows are salted too, and each left row is replicated for
    every right-side salt of its key. The key's output is then partitioned by both salts.
    """
    if (
        is_broadcastable(right_df)
        or right_df.groupBy(*on)
        .count()
        .filter(col("count") > partners_per_task)
        .isEmpty()
    ):
        return salted_join(left_df, right_df, on, how, spread_by)
    salted_right_df = right_df.withColumn(
        _LANE_COLUMN, _salt(right_df, right_df.columns)
    )
    replicated_left_df = salted_join(
        left_df,
        salted_right_df.select(*on, _LANE_COLUMN).distinct(),
        on,
        how,
        spread_by,
    )
    return salted_join(
        replicated_left_df, salted_right_df, [*on, _LANE_COLUMN], how, spread_by
    ).drop(_LANE_COLUMN)


def filter_not_in(df: DataFrame, values_df: DataFrame, column: str) -> DataFrame:
    """Filter with SQL `column NOT IN (values)` semantics, avoiding the broadcast that Spark's version requires.

    Keeps every row if `values_df` is empty and none if it contains a null. Otherwise keeps the
    rows whose value is non-null and not in `values_df`.
    """
    has_null = values_df.agg(bool_or(col(column).isNull())).scalar()
    passes_null_check = coalesce(
        when(has_null.isNull(), True), ~has_null & col(column).isNotNull()
    )
    return salted_join(
        df, values_df.select(column).distinct(), [column], "left_anti"
    ).filter(passes_null_check)
