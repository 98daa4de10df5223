"""SCD Type 2 histories of the four logs, updated incrementally from each nightly batch.

A late-arriving row can split a version, replace it, or make the next one redundant. Resolving this
requires the later rows already merged into the history, but no older ones. A merge therefore takes
the versions of the batch's ids that were in effect at its earliest timestamp, adds their log rows from
then on, and writes only the versions that changed. Other batches are read only if there are late rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, struct, when

from snapmart.concurrency import run_concurrently
from snapmart.functions.json_text import unescape_surrogate_pairs
from snapmart.operators.batches import distinct_days
from snapmart.operators.cumulative import running_totals
from snapmart.operators.history import build_full_history, build_scd2_history
from snapmart.plans import nightly
from snapmart.plans.history.intervals import intervals_table, build_quarantine_entries
from snapmart.plans.staging.audit import audited, value_columns
from snapmart.sources.payloads import get_payload_columns
from snapmart.sources.quarantine import get_quarantine_table
from snapmart.sources.upserts import UpsertTable
from snapmart.sources.warehouse import Job, Warehouse
from snapmart.tables import DETAIL_LOG, LOGS, Table

_CHANGE_TYPES = ("opened", "withdrawn", "end_changed")


def _versions_table(log: Table) -> UpsertTable:
    """Define a log's versions table. The latest `revision` of a version wins, and `change` is its change type."""
    columns = {
        **intervals_table(log).table.columns,
        "change": "string",
        "was_current": "boolean",
    }
    return UpsertTable(
        Table(f"{log.name}_versions", columns),
        keys=(log.key, "valid_from"),
        order=("revision",),
    )


def _merges_table(log: Table) -> Table:
    count_columns = dict.fromkeys((*_CHANGE_TYPES, "newly_current"), "bigint")
    return Table(
        f"{log.name}_merges",
        {"run_date": "date", "newest_ts": "timestamp_ntz", **count_columns},
    )


def _exclude_withdrawn(versions_df: DataFrame) -> DataFrame:
    return versions_df.filter(col("change") != "withdrawn").drop(
        "revision", "change", "was_current"
    )


def read_versions(warehouse: Warehouse, log: Table) -> DataFrame:
    """Read a log's merged history, which is equivalent to a full rebuild up to the last merged night."""
    return _exclude_withdrawn(_versions_table(log).read(warehouse))


def _build_versions(df: DataFrame, log: Table) -> DataFrame:
    """Build one version per capture timestamp for plan details, and one per value change for the other logs."""
    return (
        build_full_history(df, log.key)
        if log == DETAIL_LOG
        else build_scd2_history(df, log.key).drop("version_no")
    )


def _diff_versions(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    old, new = col("old"), col("new")
    old_df, new_df = (
        df.select(key, "valid_from", struct(*after_df.columns).alias(name))
        for name, df in (("old", before_df), ("new", after_df))
    )
    change_type = (
        when(old.isNull(), "opened")
        .when(new.isNull(), "withdrawn")
        .when(~old["valid_to"].eqNullSafe(new["valid_to"]), "end_changed")
        .otherwise("replaced")
    )
    return (
        old_df.join(new_df, [key, "valid_from"], "full")
        .filter(~old.eqNullSafe(new))
        .withColumn("version", coalesce(new, old))
        .select(
            "version.*",
            change_type.alias("change"),
            old["is_current"].alias("was_current"),
        )
    )


def _read_captured_rows(
    warehouse: Warehouse, log: Table, run_dates: Sequence[date | None]
) -> DataFrame:
    """Read the rows captured on the given run dates, where None selects the log's initial load.

    Versions are compared as text, so captured JSON is normalised to minimal escaping. The rest is left as is.
    """
    run_date_filter = col("run_date").isin(
        [run_date for run_date in run_dates if run_date]
    )
    if None in run_dates:
        run_date_filter |= col("run_date").isNull()
    # Parquet statistics prune other nights' files, but not those of the initial load, which lack a `run_date`.
    start_offset = (
        0 if None in run_dates else warehouse.records_up_to(f"create_{log.name}", None)
    )
    normalised_payloads = {
        name: when(col("run_date").isNull(), col(name)).otherwise(
            unescape_surrogate_pairs(col(name))
        )
        for name in get_payload_columns(log)
    }
    return log.conform(
        warehouse.read(audited(log), slice(start_offset, None))
        .filter(run_date_filter)
        .withColumns(normalised_payloads)
    )


def _read_versions_since(
    warehouse: Warehouse, log: Table, ids_df: DataFrame, moment: Column
) -> DataFrame:
    """Read the ids' versions valid until `moment` or later. Older versions' values are nulled to shrink the shuffle."""
    history = _versions_table(log)
    is_in_range = col("valid_to").isNull() | (col("valid_to") >= moment)
    masked_values = {name: when(is_in_range, col(name)) for name in value_columns(log)}
    stored_df = warehouse.read(history.table).withColumns(masked_values)
    return _exclude_withdrawn(
        history.winners(stored_df.join(ids_df, log.key, "left_semi"))
    ).filter(is_in_range)


def _compute_nightly_changes(
    job: Job, log: Table, batch_df: DataFrame, min_ts: Column
) -> DataFrame:
    warehouse = job.warehouse
    # Materialise the ids so that both sides of each join come straight from a shuffle and Spark can split skewed keys.
    batch_ids_df = job.share(batch_df.select(log.key).distinct())
    before_df = job.share(_read_versions_since(warehouse, log, batch_ids_df, min_ts))
    baseline_df = log.conform(
        before_df.filter(col("valid_from") < min_ts).withColumnRenamed(
            "valid_from", "update_ts"
        )
    )

    # There is only one row per merged night, so coalesce to a single partition to avoid a shuffle.
    merges_df = warehouse.read(_merges_table(log)).coalesce(1)
    replay_dates = distinct_days(
        "run_date", merges_df.filter(col("newest_ts") >= min_ts)
    )
    replay_df = _read_captured_rows(warehouse, log, replay_dates).filter(
        col("update_ts") >= min_ts
    )
    after_df = _build_versions(
        baseline_df.union(batch_df).union(
            replay_df.join(batch_ids_df, log.key, "left_semi")
        ),
        log,
    )
    return _diff_versions(before_df, after_df, log.key)


def _quarantine_invalid_rows(job: Job, log: Table, batch_df: DataFrame) -> list[Column]:
    """Quarantine rows missing an id or timestamp, and return the whole batch's min and max timestamps in one pass."""
    observation = Observation()
    ts_bounds = {"earliest": F.min("update_ts"), "newest": F.max("update_ts")}
    observed_df = batch_df.observe(
        observation,
        *(bound.cast("string").alias(name) for name, bound in ts_bounds.items()),
    )
    job.append(
        get_quarantine_table(job.name), build_quarantine_entries(observed_df, log)
    ).result()
    return [lit(observation.get[name]).cast("timestamp_ntz") for name in ts_bounds]


def _store_changes(job: Job, log: Table, changes_df: DataFrame) -> list[Column]:
    """Upsert changed versions into a log's history and return the counts observed during the write."""
    observation = Observation()
    change_counts = (
        count_if(col("change") == change_type).alias(change_type)
        for change_type in _CHANGE_TYPES
    )
    newly_current = expr(
        "count_if(is_current AND change != 'withdrawn') - count_if(was_current) AS newly_current"
    )
    # Spark counts a retried task exactly once only in the write stage, so no shuffle may follow the observation.
    observed_df = changes_df.withColumn("revision", lit(job.started_after)).observe(
        observation, *change_counts, newly_current
    )
    _versions_table(log).upsert(job, observed_df).result()
    return [lit(count).alias(name) for name, count in observation.get.items()]


def _merge_nightly_batch(warehouse: Warehouse, log: Table, night: date | None) -> None:
    """Merge one nightly batch, or the initial load if `night` is None. Do nothing if it is already merged."""
    job_name = f"merge_{_versions_table(log).table.name}"
    run_id = night and night.isoformat()
    if warehouse.has_finished(job_name, run_id):
        return
    with warehouse.job(job_name, run_id) as job:
        batch_df = _read_captured_rows(warehouse, log, [night])
        min_ts, max_ts = _quarantine_invalid_rows(job, log, batch_df)
        if night:
            changes_df = _compute_nightly_changes(job, log, batch_df, min_ts)
        else:
            change_columns = {
                "change": lit("opened"),
                "was_current": lit(None).cast("boolean"),
            }
            changes_df = _build_versions(batch_df, log).withColumns(change_columns)
        change_counts = _store_changes(job, log, changes_df)
        batch_metadata = lit(night).alias("run_date"), max_ts.alias("newest_ts")
        job.append(
            _merges_table(log),
            warehouse.spark.range(0, 1, 1, 1).select(*batch_metadata, *change_counts),
        )


def merge_night(warehouse: Warehouse, night: date | None) -> None:
    """Merge a nightly batch into all four histories, initialising them if needed. Nights must be merged in order."""

    def merge_log(log: Table) -> None:
        _merge_nightly_batch(warehouse, log, None)
        _merge_nightly_batch(warehouse, log, night)

    run_concurrently(warehouse.spark, *(partial(merge_log, log) for log in LOGS))


def refresh_histories(warehouse: Warehouse, folder: str) -> None:
    """Capture each landed nightly batch and merge it into the four SCD Type 2 histories, skipping completed work."""
    nightly.capture(warehouse, folder, after_night=partial(merge_night, warehouse))
    merge_night(warehouse, None)


def nightly_history_refresh(
    spark: SparkSession, folder: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Refresh the histories of all four logs and report version changes and running totals per night."""
    warehouse = Warehouse(spark, warehouse_folder)
    refresh_histories(warehouse, folder)
    merges_df = reduce(
        DataFrame.union,
        (
            warehouse.read(_merges_table(log)).withColumn("log_name", lit(log.name))
            for log in LOGS
        ),
    )
    version_counts = {
        "versions": F.sum(col("opened") - col("withdrawn")),
        "current_versions": F.sum("newly_current"),
    }
    totals_df = running_totals(
        merges_df, ["log_name"], "run_date", undated_first=True, **version_counts
    )
    return totals_df.join(merges_df, ["run_date", "log_name"]).drop(
        "newest_ts", "newly_current"
    )
