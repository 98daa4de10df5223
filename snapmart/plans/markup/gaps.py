"""Reports on programmes with unfilled prerequisites or outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from snapmart.functions import json_text
from snapmart.functions.json_text import distinct_integers, integer
from snapmart.functions.measures import STATE_NAMES
from snapmart.operators.joins import salted_join
from snapmart.operators.unnest import with_column_evaluated_once
from snapmart.plans.detail.builders import build_programme_editors, build_states
from snapmart.sources.logs import (
    get_current_plan_programmes,
    explode_plan_programmes,
    read_latest,
)
from snapmart.sources.scratch import ScratchDirectory, materialise
from snapmart.sources.warehouse import Warehouse, read_table
from snapmart.tables import (
    INTAKES,
    MARKUP,
    PLAN_LOG,
    PROGRAMME_PLANS,
    PROGRAMMES,
    UNIT_LOG,
)

# The value the markup tool stores for a list that was never filled in.
EMPTY_JSON_ARRAY = "[]"

# The intake whose markup is being completed, and the id of the state that exempts a programme.
INTAKE = "2022"
EXEMPT_STATE = 4

_LIST_COLUMNS = ("prerequisites", "outcomes")


def unfilled_markup(spark: SparkSession, folder: str) -> DataFrame:
    """Read the markup rows with empty prerequisites or outcomes, renaming `id` to `wp_id`."""
    markup_df = (
        read_table(spark, folder, MARKUP)
        .withColumnRenamed("id", "wp_id")
        .filter(col("wp_id").isNotNull())
    )
    return markup_df.filter(
        (col("prerequisites") == EMPTY_JSON_ARRAY)
        | (col("outcomes") == EMPTY_JSON_ARRAY)
    )


def _filter_by_intake(
    spark: SparkSession, folder: str, df: DataFrame, intake: str
) -> DataFrame:
    """Keep the rows whose `up_id` is a field of study in the given intake."""
    study_fields_df = read_table(spark, folder, INTAKES).filter(
        col("selection_year") == intake
    )
    return salted_join(
        df,
        study_fields_df.select(col("id").alias("up_id")).distinct(),
        ["up_id"],
        "left_semi",
    )


def _parse_id_lists(plan_log_df: DataFrame, *extra_fields: str) -> DataFrame:
    """Parse each plan version once into `up_ids` and `listings`, and deduplicate on those columns."""
    parsed_df = with_column_evaluated_once(
        plan_log_df,
        "elements",
        json_text.parse_array("wp_in_academic_plan", ["id", *extra_fields]),
    )
    study_field_ids = json_text.parse_array(
        "academic_plan_in_field_of_study", ["ap_isu_id"]
    )["ap_isu_id"]
    listings = transform(
        "elements",
        lambda x: struct(
            integer(x["id"]).alias("wp_id"),
            *(x[name].alias(name) for name in extra_fields),
        ),
    )
    return parsed_df.select(
        distinct_integers(study_field_ids).alias("up_ids"),
        sort_array(listings).alias("listings"),
    ).distinct()


def _read_programme_ids(
    spark: SparkSession, folder: str, intake: str, state: int | None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the `wp_id` values of the intake's programmes and, if `state` is given, of all programmes ever in it.

    Read from the detail layer if `folder` is a warehouse that has one, otherwise fall back to the plan log.
    """
    warehouse = Warehouse(spark, folder)
    if warehouse.holds(PROGRAMME_PLANS) and warehouse.holds(PROGRAMMES):
        in_intake_df = _filter_by_intake(
            spark, folder, warehouse.read(PROGRAMME_PLANS), intake
        ).select("wp_id")
        in_state_df = (
            warehouse.read(PROGRAMMES).filter(col("wp_status") == state).select("wp_id")
        )
        return in_intake_df, None if state is None else in_state_df

    scratch = ScratchDirectory(spark)
    versions_df = scratch.save(
        _parse_id_lists(
            read_table(spark, folder, PLAN_LOG), *([] if state is None else ["status"])
        )
    )
    by_study_field_df = versions_df.select(
        explode("up_ids").alias("up_id"), col("listings.wp_id").alias("wp_ids")
    )
    in_intake_df = _filter_by_intake(spark, folder, by_study_field_df, intake).select(
        explode("wp_ids").alias("wp_id")
    )
    if state is None:
        return in_intake_df, None
    listings_df = versions_df.select(inline("listings"))
    state_code = (
        build_states(listings_df)
        .filter(col("id") == state)
        .agg(F.max("cop_state"))
        .first()[0]
    )
    return in_intake_df, listings_df.filter(col("status") == state_code).select("wp_id")


def _get_markup_gaps(
    spark: SparkSession, folder: str, programmes_df: DataFrame
) -> DataFrame:
    gaps_df = (
        unfilled_markup(spark, folder).select("wp_id", "discipline_code").distinct()
    )
    return salted_join(gaps_df, programmes_df, ["wp_id"], "left_semi")


def markup_gap_count(
    spark: SparkSession, folder: str, intake: str = INTAKE
) -> DataFrame:
    """Count the disciplines in the intake's plans with unfilled prerequisites or outcomes."""
    in_intake_df, _ = _read_programme_ids(spark, folder, intake, None)
    return _get_markup_gaps(spark, folder, in_intake_df.distinct()).agg(
        count_distinct("discipline_code").alias("disciplines")
    )


def markup_gap_list(
    spark: SparkSession, folder: str, intake: str = INTAKE, state: int = EXEMPT_STATE
) -> DataFrame:
    """List the intake's disciplines with unfilled markup, excluding programmes that were ever in the exempt state.

    The exclusion follows SQL `NOT IN` semantics: a single exempt listing with a null id could match any
    programme, so the result is empty. Use `null_aware_status_exclusion` to detect this case.
    """
    in_intake_df, exempt_df = _read_programme_ids(spark, folder, intake, state)
    non_exempt_df = (
        in_intake_df.unionByName(
            exempt_df.withColumn("exempt", lit(True)), allowMissingColumns=True
        )
        .groupBy("wp_id")
        .agg(F.max("exempt").alias("exempt"))
        .filter(
            col("exempt").isNull()
            & lit(exempt_df.filter(col("wp_id").isNull()).isEmpty())
        )
    )
    return (
        _get_markup_gaps(spark, folder, non_exempt_df)
        .select("discipline_code")
        .distinct()
    )


def markup_gap_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """List each editor's programmes with unfilled markup, and the number of current plans affected."""
    gap_flags = (
        bool_or(col(name).eqNullSafe(EMPTY_JSON_ARRAY)).alias(f"no_{name}")
        for name in _LIST_COLUMNS
    )
    gaps_df = unfilled_markup(spark, folder).groupBy("wp_id").agg(*gap_flags)
    plans_by_programme = get_current_plan_programmes(
        read_table(spark, folder, PLAN_LOG)
    ).groupBy("wp_id")
    affected_df = gaps_df.join(
        plans_by_programme.agg(count("*").alias("plans")), "wp_id", "left"
    ).fillna(0, ["plans"])
    assignments_df = materialise(
        build_programme_editors(read_latest(spark, folder, UNIT_LOG))
    )
    return salted_join(assignments_df, affected_df, ["wp_id"], "right")


def null_aware_status_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    """Count the markup rows left after excluding each state's programmes, under two rules for null ids.

    The strict rule follows SQL `NOT IN` semantics, and the lenient rule anti-join semantics. All states
    are computed from one aggregation over programme ids, without a join or a broadcast.
    """
    listings_df = explode_plan_programmes(
        read_table(spark, folder, PLAN_LOG), "status"
    ).select("wp_id", "status")
    markup_df = read_table(spark, folder, MARKUP).select(
        col("id").alias("wp_id"), lit(True).alias("is_markup")
    )
    programmes_df = (
        listings_df.unionByName(markup_df, allowMissingColumns=True)
        .groupBy("wp_id")
        .agg(
            count("is_markup").alias("markup_rows"),
            *(
                bool_or(col("status").eqNullSafe(state_code)).alias(state_code)
                for state_code in STATE_NAMES
            ),
        )
    )

    def count_markup_rows(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("markup_rows"))), lit(0))

    def summarise_exclusion(state_code: str) -> Column:
        is_in_state = col(state_code)
        is_null_id = col("wp_id").isNull()
        has_null = count_if(is_in_state & is_null_id) > 0
        lenient_count = count_markup_rows(is_null_id | ~is_in_state)
        strict_count = (
            when(count_if(is_in_state) == 0, lenient_count)
            .when(has_null, 0)
            .otherwise(count_markup_rows(~is_null_id & ~is_in_state))
        )
        return struct(
            lit(state_code).alias("status"),
            has_null.alias("has_null"),
            lenient_count.alias("kept_lenient"),
            strict_count.alias("kept_strict"),
        )

    return programmes_df.agg(
        array(*map(summarise_exclusion, STATE_NAMES)).alias("outcomes")
    ).select(inline("outcomes"))


def _classify_completeness(json_column: Column) -> Column:
    whitespace = f"[{json_text.JSON_WHITESPACE}]*"
    return (
        when(json_column.isNull(), "missing")
        .when(json_column == EMPTY_JSON_ARRAY, "empty")
        .when(
            json_column.rlike(rf"\A{whitespace}\[{whitespace}\]{whitespace}\z"),
            "empty_spaced",
        )
        .when(json_text.kind(json_column) == "array", "filled")
        .otherwise("broken")
    )


def markup_emptiness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the unfilled markup that an exact match on `[]` misses: null, whitespace-padded and malformed arrays."""
    return (
        read_table(spark, folder, MARKUP)
        .groupBy(
            *(
                _classify_completeness(col(name)).alias(f"{name}_kind")
                for name in _LIST_COLUMNS
            )
        )
        .agg(
            count("*").alias("markup_rows"),
            count_distinct("discipline_code").alias("disciplines"),
        )
    )
