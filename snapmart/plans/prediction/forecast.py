"""Forecast each unit's share of approved programmes.

The share depends on three weekly flows: new programmes, approvals gained and approvals lost. Each rate
is estimated from the unit's exponentially weighted history and extrapolated to the target date.
Most units have few programmes, so their rates are shrunk towards the pooled rates scaled to their
size, with stronger shrinkage for units with less data (a gamma-Poisson model).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    expr,
    floor,
    greatest,
    least,
    lit,
    trunc,
)

from snapmart.functions.measures import is_approved
from snapmart.operators.cumulative import compute_state_deltas
from snapmart.operators.joins import salted_join
from snapmart.operators.latest import latest_per_key
from snapmart.sources.logs import get_current_unit_programmes
from snapmart.sources.scratch import materialise
from snapmart.sources.warehouse import read_table
from snapmart.tables import PROGRAMME_LOG, UNIT_LOG

# The academic year starts on the first day of this month.
ACADEMIC_YEAR_START_MONTH = 9

# Half-life of the exponential decay applied to weekly observations.
HALF_LIFE_WEEKS = 26

# Prior strength: the expected event count at which a unit's own rate and the pooled rate have equal weight.
PRIOR_EVENTS = 20

_FLOW_COLUMNS = ("arrived", "arrived_approved", "gained", "lost")


def get_next_academic_year_start(day: date) -> date:
    """Return the first academic year start date strictly after `day`."""
    start = date(day.year, ACADEMIC_YEAR_START_MONTH, 1)
    return start if start > day else start.replace(year=day.year + 1)


def build_weekly_history(
    programme_log: DataFrame, unit_log: DataFrame, as_of_date: date
) -> DataFrame:
    """Count programme arrivals, approved arrivals and approvals gained or lost per unit and week, through `as_of_date`."""
    day = col("update_ts").cast("date")
    versions = programme_log.filter(col("id").isNotNull() & (day <= as_of_date)).select(
        col("id").alias("wp_id"),
        trunc(day, "week").alias("week"),
        "update_ts",
        "status",
    )
    counts = {"programmes": lit(1), "approved": is_approved().cast("int")}
    deltas = compute_state_deltas(
        latest_per_key(versions, "wp_id", "week").withColumns(counts),
        "wp_id",
        "week",
        counts,
    )
    is_new = col("programmes") > 0
    approved_delta = col("approved")
    flow_conditions = (
        is_new,
        is_new & (approved_delta > 0),
        ~is_new & (approved_delta > 0),
        approved_delta < 0,
    )
    return (
        salted_join(
            materialise(get_current_unit_programmes(unit_log)), deltas, ["wp_id"]
        )
        .groupBy("unit_id", "week")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in zip(_FLOW_COLUMNS, flow_conditions, strict=True)
            )
        )
    )


def forecast_shares(
    history: DataFrame, as_of_date: date, target_date: date
) -> DataFrame:
    """Forecast each unit's size and approved share at `target_date` from weekly history ending at `as_of_date`."""
    decay = 0.5 ** (1 / HALF_LIFE_WEEKS)
    age_weeks = floor(datediff(lit(as_of_date), "week") / 7)
    unit_stats = materialise(
        history.groupBy("unit_id").agg(
            (F.max(age_weeks) + 1).alias("weeks"),
            F.sum("arrived").alias("programmes"),
            F.sum(expr("arrived_approved + gained - lost")).alias("approved"),
            *(
                F.sum(col(name) * F.pow(lit(decay), age_weeks)).alias(name)
                for name in _FLOW_COLUMNS
            ),
        )
    )
    sums = (F.sum(name).alias(name) for name in ("programmes", *_FLOW_COLUMNS))
    pooled_stats = (
        unit_stats.agg(F.max("weeks").alias("weeks"), *sums).fillna(1).first()
    )
    # All units share the same observation window, whose last week may be partial.
    exposure_weeks = (
        sum(decay**age_weeks for age_weeks in range(1, pooled_stats.weeks))
        + as_of_date.isoweekday() / 7
    )
    size = col("programmes")
    approved = col("approved")

    def estimate_weekly_rate(flow: str) -> Column:
        expected = size * (pooled_stats[flow] / pooled_stats.programmes)
        return (
            expected
            * (col(flow) + PRIOR_EVENTS)
            / (expected + PRIOR_EVENTS)
            / exposure_weeks
        )

    horizon_weeks = (target_date - as_of_date).days / 7
    approved_arrivals = estimate_weekly_rate("arrived") * (
        pooled_stats.arrived_approved / pooled_stats.arrived
    )
    net_approvals = (
        approved_arrivals
        + estimate_weekly_rate("gained")
        - estimate_weekly_rate("lost")
    )
    forecast_size = size + horizon_weeks * estimate_weekly_rate("arrived")
    forecast_share = (approved + horizon_weeks * net_approvals) / forecast_size
    return unit_stats.select(
        "unit_id",
        lit(as_of_date).alias("as_of"),
        lit(target_date).alias("target_date"),
        "weeks",
        "programmes",
        (approved / size).alias("current_share"),
        *(
            estimate_weekly_rate(flow).alias(f"{flow}_per_week")
            for flow in ("arrived", "gained", "lost")
        ),
        forecast_size.alias("forecast_programmes"),
        least(greatest(forecast_share, lit(0.0)), lit(1.0)).alias("forecast_share"),
    )


def approved_share_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each unit's approved share for the start of the academic year after the last capture."""
    programme_log = read_table(spark, folder, PROGRAMME_LOG)
    # The fallback date is arbitrary: a log without timestamps has no history and produces no rows.
    as_of_date = programme_log.agg(F.max("update_ts").cast("date")).first()[0] or date(
        1970, 1, 1
    )
    history = build_weekly_history(
        programme_log, read_table(spark, folder, UNIT_LOG), as_of_date
    )
    return forecast_shares(
        history, as_of_date, get_next_academic_year_start(as_of_date)
    )
