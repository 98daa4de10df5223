"""Data quality checks on landed API responses, to be reviewed before change capture."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    json_object_keys,
    lit,
    posexplode_outer,
    struct,
    when,
)

from snapmart.functions import json_text
from snapmart.functions.json_text import distinct_integers
from snapmart.operators.joins import salted_join
from snapmart.plans.staging.audit import stored_fingerprint
from snapmart.plans.staging.capture import PLAN_FEED
from snapmart.sources.answers import (
    PAGE_SIZE,
    flag_usable_details,
    explode_editor_occurrences,
    list_run_dates,
    explode_json_objects,
    parse_page_summaries,
    parse_unit_editors,
)
from snapmart.sources.logs import read_latest
from snapmart.sources.scratch import materialise
from snapmart.sources.warehouse import read_table
from snapmart.tables import (
    EDITOR_FIELDS,
    LANDED_DETAILS,
    LANDED_PAGES,
    LANDED_UNITS,
    PLAN_LOG,
)


def _explode_run_dates(responses: DataFrame) -> Column:
    return explode(lit(list_run_dates(responses)).cast("array<date>")).alias("run_date")


def page_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each crawl landed all the pages and records reported by the source.

    Only the latest valid response for each page is used, so successfully retried failures don't fail the check.
    """
    is_valid = col("announced").isNotNull() & col("results").isNotNull()
    response = struct(
        "fetched_utc",
        "fetch_id",
        "announced",
        array_size("results").alias("records"),
        distinct_integers(col("results.id")).alias("ids"),
    )
    pages = materialise(
        parse_page_summaries(read_table(spark, folder, LANDED_PAGES))
        .groupBy("crawl_id", "page_no")
        .agg(count("*").alias("answers"), F.max(when(is_valid, response)).alias("used"))
    )
    crawls = (
        pages.groupBy("crawl_id")
        .agg(
            F.sum("answers").alias("answers"),
            F.max("used.announced").alias("announced"),
            count("used.announced").alias("pages_good"),
            coalesce(F.sum("used.records"), lit(0)).alias("records"),
        )
        .withColumn(
            "pages_expected",
            ceil(col("announced").cast("decimal(19)") / PAGE_SIZE).cast("bigint"),
        )
    )
    was_expected = col("used").isNotNull() & col("page_no").between(
        1, col("pages_expected")
    )
    missing_page_count = greatest("pages_expected", lit(0)) - col("expected_and_seen")
    return (
        salted_join(pages.drop("answers"), crawls, ["crawl_id"], spread_by=["page_no"])
        .withColumn("was_expected", was_expected)
        .select(
            *crawls.columns,
            "was_expected",
            posexplode_outer("used.ids").alias("index", "id"),
        )
        .groupBy(*crawls.columns)
        .agg(
            count_if(col("was_expected") & (coalesce("index", lit(0)) == 0)).alias(
                "expected_and_seen"
            ),
            count_distinct("id").alias("plans"),
        )
        .withColumn(
            "pages_missing", when(col("pages_expected").isNotNull(), missing_page_count)
        )
        .select(
            "crawl_id",
            "answers",
            "announced",
            "pages_expected",
            "pages_good",
            "pages_missing",
            "records",
            "plans",
        )
        .withColumn(
            "complete",
            col("pages_missing").eqNullSafe(0)
            & col("records").eqNullSafe(col("announced")),
        )
    )


def plan_detail_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per run date, plan details that are missing, failed, duplicated or match no stored plan."""
    details = read_table(spark, folder, LANDED_DETAILS)
    known_plans = (
        read_table(spark, folder, PLAN_LOG)
        .select(col("id").alias("plan_id"))
        .distinct()
    )
    expected = known_plans.select(
        _explode_run_dates(details), "plan_id", lit(True).alias("known")
    )
    problem = (
        when(col("known").isNull(), "unknown_plan")
        .when(col("answers") == 0, "missing")
        .when(col("usable") == 0, "failed")
        .when(col("usable") > 1, "repeated")
    )
    return (
        expected.unionByName(flag_usable_details(details), allowMissingColumns=True)
        .groupBy("run_date", "plan_id")
        .agg(
            F.max("known").alias("known"),
            count("usable").alias("answers"),
            count_if("usable").alias("usable"),
        )
        .select("run_date", "plan_id", problem.alias("problem"), "answers", "usable")
        .filter(col("problem").isNotNull())
    )


def landed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the JSON field layouts per source and run date, to detect added, removed or reordered fields."""
    details = read_table(spark, folder, LANDED_DETAILS).withColumnRenamed(
        "body", "record"
    )
    sources = {
        "pages": explode_json_objects(
            read_table(spark, folder, LANDED_PAGES), "results"
        ),
        "units": explode_json_objects(read_table(spark, folder, LANDED_UNITS)),
        "details": details.filter(json_text.kind(col("record")) == "object"),
    }
    layout = array_join(json_object_keys("record"), ",").alias("layout")
    source_layouts = (
        df.select(lit(name).alias("source"), "run_date", layout)
        for name, df in sources.items()
    )
    layouts = materialise(
        reduce(DataFrame.union, source_layouts)
        .groupBy("source", "run_date", "layout")
        .agg(count("*").alias("records"))
    ).filter(col("layout").isNotNull())
    totals = layouts.groupBy("source", "run_date").agg(F.sum("records").alias("total"))
    return salted_join(layouts, totals, ["source", "run_date"]).select(
        *layouts.columns,
        (col("records") / col("total")).alias("share"),
        F.min("run_date")
        .over(Window.partitionBy("source", "layout"))
        .alias("first_run"),
    )


def snapshot_origin_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a two-way diff between the latest stored plans (left) and each run date's snapshot (right).

    Unlike change capture, this also reports plans missing from the snapshot. A changed plan appears as
    both `left_only` and `right_only`; `one_sided` means that the id is absent from the other side.
    """
    pages = read_table(spark, folder, LANDED_PAGES)
    stored = read_latest(spark, folder, PLAN_LOG).select(
        "id", stored_fingerprint(PLAN_LOG).alias("fingerprint")
    )
    landed = PLAN_FEED.records(pages).filter(col("reason").isNull())
    plans = (
        stored.select(
            _explode_run_dates(pages), "id", "fingerprint", lit(1).alias("is_stored")
        )
        .union(landed.select("run_date", "id", "fingerprint", lit(0)))
        .groupBy("run_date", "id", "fingerprint")
        .agg(
            count_if(col("is_stored") == 0).alias("landed"),
            F.max("is_stored").alias("is_stored"),
        )
        .groupBy("run_date", "id")
        .agg(
            F.sum("landed").alias("landed"),
            F.sum(col("landed") * col("is_stored")).alias("matching"),
            F.max("is_stored").alias("is_stored"),
        )
    )
    origins = {
        "both": (col("matching"), lit(False)),
        "right_only": (col("landed") - col("matching"), col("is_stored") == 0),
        "left_only": (when(col("matching") == 0, col("is_stored")), col("landed") == 0),
    }
    origin_structs = (
        struct(
            lit(origin).alias("origin"),
            record_count.alias("records"),
            one_sided.alias("one_sided"),
        )
        for origin, (record_count, one_sided) in origins.items()
    )
    return plans.select("run_date", "id", inline(array(*origin_structs))).filter(
        col("records") > 0
    )


def editor_upsert_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find editors with conflicting values on the same run date, and list the fields that differ."""
    occurrences = explode_editor_occurrences(
        parse_unit_editors(read_table(spark, folder, LANDED_UNITS))
    )
    # Wrap each value in a struct so that min and max don't ignore nulls.
    conflicting_fields = (
        when(F.min(struct(name)) != F.max(struct(name)), name) for name in EDITOR_FIELDS
    )
    return (
        occurrences.groupBy("run_date", "id", *EDITOR_FIELDS)
        .count()
        .groupBy("run_date", col("id").alias("editor_id"))
        .agg(
            F.sum("count").alias("occurrences"),
            count("*").alias("variants"),
            concat_ws(",", *conflicting_fields).alias("fields"),
        )
        .filter(col("variants") > 1)
    )
