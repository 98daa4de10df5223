"""Reports on prerequisite coverage and dependency depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack, when

from snapmart.concurrency import run_concurrently
from snapmart.functions.json_text import integer
from snapmart.operators.joins import salted_join
from snapmart.operators.overlap import count_unmet_requirements
from snapmart.operators.unlocking import compute_earliest_steps
from snapmart.operators.unnest import unnest
from snapmart.sources.logs import explode_plan_programmes, read_latest
from snapmart.sources.scratch import materialise
from snapmart.sources.warehouse import read_table
from snapmart.tables import MARKUP, PLAN_LOG


def build_topic_links(markup_df: DataFrame) -> DataFrame:
    """Link programmes (`node`) to distinct topics (`item`). `gives` is true for outcomes, false for prerequisites."""
    topic_arrays = stack(
        lit(2), lit(False), "prerequisites", lit(True), "outcomes"
    ).alias("gives", "topics")
    topics_df = unnest(
        markup_df.select(col("id").alias("node"), topic_arrays), "topics", ["id"]
    )
    return (
        topics_df.select("node", integer(col("element.id")).alias("item"), "gives")
        .dropna()
        .distinct()
    )


def plan_prerequisite_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """For each current plan, count the prerequisite topics that none of its programmes teaches."""
    markup_df = read_table(spark, folder, MARKUP)
    listings_df = explode_plan_programmes(
        read_latest(spark, folder, PLAN_LOG), keep_empty=True
    )
    plan_programmes_df, links_df = run_concurrently(
        spark,
        lambda: materialise(
            listings_df.select("plan_id", col("wp_id").alias("node")).distinct()
        ),
        lambda: materialise(build_topic_links(markup_df)),
    )
    markup_ids_df = markup_df.select(
        col("id").alias("node"), lit(True).alias("marked")
    ).distinct()
    return (
        salted_join(plan_programmes_df, markup_ids_df, ["node"], "left")
        .groupBy("plan_id")
        .agg(
            count("node").alias("programmes"),
            (count("node") - count("marked")).alias("unmarked"),
        )
        .join(
            count_unmet_requirements(plan_programmes_df, links_df, "plan_id"),
            "plan_id",
            "left",
        )
        .fillna(0, ["needed", "unmet"])
        .withColumnsRenamed({"unmet": "untaught", "first_unmet": "first_untaught"})
    )


def prerequisite_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each programme's earliest study step, or null if it is blocked by a dependency cycle.

    A prerequisite topic that no programme teaches is counted as `untaught` and does not block a programme.
    """
    markup_df = read_table(spark, folder, MARKUP)
    links_df = materialise(build_topic_links(markup_df))
    taught_df = (
        links_df.filter("gives").select("item", lit(True).alias("taught")).distinct()
    )
    topic_steps_df = taught_df.join(
        compute_earliest_steps(salted_join(links_df, taught_df, ["item"], "left_semi")),
        "item",
        "left",
    )

    is_reachable = count("taught") == count("step")
    return (
        salted_join(links_df.filter(~col("gives")), topic_steps_df, ["item"], "left")
        .unionByName(
            markup_df.select(col("id").alias("node")).dropna(), allowMissingColumns=True
        )
        .groupBy(col("node").alias("wp_id"))
        .agg(
            when(is_reachable, coalesce(F.max("step"), lit(0)) + 1).alias("step"),
            count("item").alias("needs"),
            (count("item") - count("taught")).alias("untaught"),
        )
    )
