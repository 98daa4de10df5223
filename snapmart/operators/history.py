"""Build validity intervals and membership changes from change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    explode,
    inline,
    lit,
    struct,
)

from snapmart.functions.fingerprint import fingerprint
from snapmart.operators.joins import salted_join
from snapmart.operators.latest import greatest_per_key
from snapmart.operators.timeline import (
    along_timeline,
    lead_value,
    lag_value,
    sum_following,
    sum_preceding,
)


def _select_valid_versions(log_df: DataFrame, key: str) -> DataFrame:
    is_valid = col(key).isNotNull() & col("update_ts").isNotNull()
    return log_df.filter(is_valid).withColumnRenamed("update_ts", "valid_from")


def build_scd2_history(log_df: DataFrame, key: str) -> DataFrame:
    """Build numbered SCD Type 2 versions with `valid_from`, `valid_to` (exclusive) and `is_current`.

    Rows with a null key or timestamp are dropped, and only the greatest row per key and timestamp
    is kept. A row with the same values as its predecessor doesn't create a version. Value columns
    are shuffled only once; change detection runs on their fingerprints.
    """
    value_cols = [name for name in log_df.columns if name not in (key, "update_ts")]
    deduped_df = greatest_per_key(
        _select_valid_versions(log_df, key), [key, "valid_from"]
    )
    fingerprints_df = deduped_df.select(
        key, "valid_from", fingerprint(*value_cols).alias("content")
    )
    changes_df = along_timeline(
        fingerprints_df, [key], "valid_from", before=lag_value("content")
    ).filter(~col("content").eqNullSafe(col("before")))
    intervals_df = along_timeline(
        changes_df.select(key, "valid_from"),
        [key],
        "valid_from",
        earlier=sum_preceding(lit(1)),
        valid_to=lead_value("valid_from"),
    )
    return deduped_df.join(intervals_df, [key, "valid_from"]).select(
        key,
        (col("earlier") + 1).alias("version_no"),
        *value_cols,
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def build_full_history(log_df: DataFrame, key: str) -> DataFrame:
    """Build one validity interval per key and timestamp, even where the values are unchanged."""
    deduped_df = greatest_per_key(
        _select_valid_versions(log_df, key), [key, "valid_from"]
    )
    versions_df = along_timeline(
        deduped_df, [key], "valid_from", valid_to=lead_value("valid_from")
    )
    return versions_df.withColumn("is_current", col("valid_to").isNull())


def get_changed_intervals(
    history_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the intervals a batch inserts or updates in a history with one interval per key and timestamp.

    A newer row closes the open interval and a late-arriving row splits the interval it falls into. The
    greatest row per key and timestamp is kept, so batches can be replayed or applied out of order.
    `history_df` may contain stale versions of an interval, as values only increase and `valid_to` only moves earlier.
    """
    incoming_df = _select_valid_versions(batch_df, key)
    affected_df = salted_join(
        history_df,
        incoming_df.select(key).distinct(),
        [key],
        "left_semi",
        spread_by=["valid_from"],
    )
    candidates_df = incoming_df.withColumn("arrives", lit(True)).unionByName(
        affected_df.select(*incoming_df.columns, "valid_to"), allowMissingColumns=True
    )
    versions_df = greatest_per_key(
        candidates_df,
        [key, "valid_from"],
        in_batch=F.max("arrives"),
        old_end=F.min("valid_to"),
    )
    return (
        along_timeline(
            versions_df.drop("valid_to"),
            [key],
            "valid_from",
            valid_to=lead_value("valid_from"),
        )
        .filter(col("in_batch") | ~col("valid_to").eqNullSafe(col("old_end")))
        .select(
            *incoming_df.columns,
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
        )
    )


def get_membership_changes(snapshots_df: DataFrame, key: str) -> DataFrame:
    """Find the members added to or removed from a key's `members` array between consecutive versions.

    Rows with the same key and `update_ts` form one version with the union of their members. Returns
    the key, `member`, `entered`, the version's `update_ts`, `previous_ts` (null in a first
    version) and `later_versions`. Each member is emitted for its own version and for the next,
    and an unpaired row indicates a change. This avoids a self-join between versions.
    """
    versions_df = along_timeline(
        snapshots_df.select(key, "update_ts").distinct(),
        [key],
        "update_ts",
        previous_ts=lag_value("update_ts"),
        next_ts=lead_value("update_ts"),
        later_versions=sum_following(lit(1)),
    )
    current_version = struct(
        "update_ts", "previous_ts", "later_versions", lit(True).alias("held")
    )
    next_version = struct(
        col("next_ts").alias("update_ts"),
        col("update_ts").alias("previous_ts"),
        (col("later_versions") - 1).alias("later_versions"),
        lit(False).alias("held"),
    )
    distinct_snapshots_df = snapshots_df.select(key, "update_ts", "members").distinct()
    return (
        salted_join(distinct_snapshots_df, versions_df, [key, "update_ts"])
        .select(key, "members", inline(array(current_version, next_version)))
        .filter(col("update_ts").isNotNull())
        .withColumn("member", explode("members"))
        .groupBy(key, "member", "update_ts", "previous_ts", "later_versions")
        .agg(bool_or("held").alias("entered"), bool_and("held").alias("_only_held"))
        .filter(col("entered") == col("_only_held"))
        .drop("_only_held")
    )
