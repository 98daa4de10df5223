from collections import Counter
from datetime import datetime, timedelta
from random import Random

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    spark_partition_id,
)

from snapmart.functions.clock import time_slice_index
from snapmart.operators import timeline
from snapmart.operators.history import get_changed_intervals, build_scd2_history
from snapmart.operators.latest import latest_per_key
from tests.support.frames import assert_same_rows, rows, settings

LOG_SCHEMA = "id int, value string, update_ts timestamp_ntz"


def at(seconds):
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def test_timeline_lookups_match_native_window_functions(spark):
    random_choice = Random(3).choice
    timestamps = [None, *map(at, range(-200, 400, 13))]
    records = [
        (
            random_choice([1, 1, 1, 2, 3, None]),
            random_choice(timestamps),
            tiebreaker,
            random_choice([None, None, None, 1, 5]),
        )
        for tiebreaker in range(300)
    ]
    events_df = spark.createDataFrame(
        records, "key int, moment timestamp_ntz, tie int, value int"
    )
    window = Window.partitionBy("key").orderBy("moment", "tie")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = events_df.select(
        "*",
        lag("tie").over(window),
        lead("tie").over(window),
        last("value", ignorenulls=True).over(preceding_window),
        coalesce(F.sum("value").over(preceding_window), lit(0)),
        coalesce(F.sum("value").over(following_window), lit(0)),
    )
    actual_df = timeline.along_timeline(
        events_df,
        ["key"],
        "moment",
        ["tie"],
        time_slice_index(col("moment"), timedelta(minutes=1)),
        before=timeline.lag_value("tie"),
        after=timeline.lead_value("tie"),
        known=timeline.previous_non_null("value"),
        earlier=timeline.sum_preceding("value"),
        later=timeline.sum_following("value"),
    )
    assert_same_rows(rows(actual_df), rows(expected_df))


def test_hot_key_is_distributed_across_partitions(spark):
    events_df = spark.createDataFrame(
        [(1, "a", at(15 * i)) for i in range(6_000)], LOG_SCHEMA
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = timeline.along_timeline(
            events_df, ["id"], "update_ts", before=timeline.lag_value("update_ts")
        )
        partition_sizes = Counter(
            partition_id
            for partition_id, _ in rows(result_df, spark_partition_id(), "before")
        )
    assert max(partition_sizes.values()) < 0.3 * partition_sizes.total()


def test_as_of_join_returns_latest_state_at_or_before_timestamp(spark):
    events_df = spark.createDataFrame(
        [(1, None, at(second)) for second in (0, 10, 10, 999)] + [(2, None, at(20))],
        LOG_SCHEMA,
    )
    states_df = spark.createDataFrame(
        [(1, "a", at(10)), (1, "b", at(10)), (1, "c", at(1000)), (2, "d", None)],
        LOG_SCHEMA,
    )
    assert_same_rows(
        rows(timeline.as_of(events_df, states_df, ["id"], "update_ts", "since")),
        [
            (1, at(0), None, None),
            (1, at(10), at(10), "b"),
            (1, at(999), at(10), "b"),
            (2, at(20), None, None),
        ],
    )


def test_latest_per_key_treats_null_timestamp_as_oldest_by_default(spark):
    log_df = spark.createDataFrame(
        [(1, "untimed", None), (1, "a", at(1)), (1, "b", at(1)), (1, "z", at(0))],
        LOG_SCHEMA,
    )
    assert rows(latest_per_key(log_df, "id"), "value") == [("b",)]
    assert rows(latest_per_key(log_df, "id", untimed_wins=True), "value") == [
        ("untimed",)
    ]


def test_scd2_history_drops_only_consecutive_duplicates(spark):
    log_df = spark.createDataFrame(
        [
            (1, value, at(400 * i))
            for i, value in enumerate(["a", "a", None, None, "a"])
        ],
        LOG_SCHEMA,
    )
    assert_same_rows(
        rows(build_scd2_history(log_df, "id")),
        [
            (1, 1, "a", at(0), at(800), False),
            (1, 2, None, at(800), at(1600), False),
            (1, 3, "a", at(1600), None, True),
        ],
    )


def test_late_row_changes_only_the_interval_it_splits(spark):
    history_rows = [
        (1, "a", at(0), None),
        (1, "a", at(0), at(2000)),
        (1, "c", at(2000), None),
        (2, "x", at(0), None),
    ]
    history_df = spark.createDataFrame(
        history_rows,
        "id int, value string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    late_df = spark.createDataFrame(
        [(1, "b", at(1000)), (1, "untimed", None)], LOG_SCHEMA
    )
    assert_same_rows(
        rows(get_changed_intervals(history_df, late_df, "id")),
        [(1, "a", at(0), at(1000), False), (1, "b", at(1000), at(2000), False)],
    )
