"""Time bucketing and duration helpers for `timestamp_ntz` columns, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    convert_timezone,
    expr,
    extract,
    floor,
    hour,
    inline,
    left,
    lit,
    lpad,
    make_dt_interval,
    struct,
    unix_micros,
    weekofyear,
)

# Log timestamps are recorded in this zone's local time.
WAREHOUSE_ZONE = "Asia/Yekaterinburg"

GRAINS = ("minute", "hour", "day", "week")

_LABEL_FORMATS = {
    "minute": "YYYY-MM-DD hh:mm",
    "hour": "YYYY-MM-DD hh",
    "day": "YYYY-MM-DD",
}
_SECONDS_PER_DAY = 86_400
_EPOCH = date(1970, 1, 1)


def to_warehouse_time(utc_timestamp: Column) -> Column:
    """Convert a UTC timestamp to the warehouse time zone used by the logs."""
    return convert_timezone(lit("UTC"), lit(WAREHOUSE_ZONE), utc_timestamp)


def start_of_day(day: date) -> Column:
    """Return the start of a day as a `timestamp_ntz` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a `timestamp_ntz` in UTC."""
    return start_of_day(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(
        timestamp
    )


def time_label(moment: Column, grain: str) -> Column:
    """Format a timestamp as a minute, hour, day or ISO week label. Labels sort chronologically; nulls propagate."""
    if grain not in GRAINS:
        raise ValueError(
            f"unknown grain {grain!r}; expected one of {', '.join(GRAINS)}"
        )
    if grain == "week":
        iso_year = extract(lit("YEAROFWEEK"), moment)
        return concat(
            lpad(iso_year, 4, "0"), lit("-"), lpad(weekofyear(moment), 2, "0")
        )
    return left(moment.cast("string"), lit(len(_LABEL_FORMATS[grain])))


def explode_time_labels(moment: Column, grains: Sequence[str]) -> Column:
    """Explode a timestamp into one row per grain, with columns `grain` and `time_interval` (the label)."""
    labels = (
        struct(
            lit(grain).alias("grain"), time_label(moment, grain).alias("time_interval")
        )
        for grain in grains
    )
    return inline(array(*labels))


def time_slice_index(moment: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-duration bucket containing a timestamp, counted from the Unix epoch."""
    return floor(
        (moment - start_of_day(_EPOCH)).cast("bigint") / duration.total_seconds()
    )


def start_of_hour(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return moment.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(moment)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def days_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional days, assuming 86,400 seconds per day."""
    return seconds_between(start, end) / _SECONDS_PER_DAY
