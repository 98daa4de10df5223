"""Tests for shuffle and write volumes of the nightly steps, and for equal results on skewed and non-skewed keys."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    sha2,
    spark_partition_id,
    struct,
    timestamp_seconds,
    to_json,
)

from snapmart.llm.runtime import frugal_writes
from snapmart.plans.detail.builders import build_programmes, join_on_discipline_code
from snapmart.sources.scratch import materialise
from snapmart.sources.warehouse import publish_table
from snapmart.tables import STATES
from tests.support.frames import assert_same_rows, create_df, rows, settings


@pytest.fixture(autouse=True)
def many_tasks_and_only_tiny_broadcasts(spark):
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "4k",
    }
    with settings(spark, conf):
        yield


def measure_shuffle_write(df, unit):
    """Run a query and return its total shuffle write, in `Bytes` or `Records`."""

    def sum_metric(node):
        metric = node.metrics().get(f"shuffle{unit}Written")
        children = node.children()
        node_value = metric.get().value() if node.nodeName() == "Exchange" else 0
        return node_value + sum(
            sum_metric(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())


def generate_incompressible_text(seed_col):
    """Return a column of synthetic 512-character strings that compress poorly."""
    return concat(
        *(sha2(concat(seed_col.cast("string"), lit(suffix)), 512) for suffix in "abcd")
    )


def build_programme_table(warehouse, programmes, versions):
    spark = warehouse.spark
    wp_id = col("id") % programmes
    fields = {
        "id": wp_id,
        "discipline_code": wp_id,
        "title": lit("t"),
        "status": lit("AC"),
    }
    element = struct(
        *(value.alias(name) for name, value in fields.items()),
        generate_incompressible_text(wp_id).alias("description"),
    )
    payload = to_json(array(element))
    update_ts = timestamp_seconds("id").cast("timestamp_ntz").alias("update_ts")
    plan_log_df = spark.range(programmes * versions).select(
        "id", payload.alias("wp_in_academic_plan"), update_ts
    )
    unit_log_df = spark.range(programmes).select(
        col("id").alias("fak_id"), payload.alias("wp_list")
    )
    states_df = publish_table(
        warehouse, STATES, create_df(spark, STATES, [(1, "AC", "approved")]).coalesce(1)
    )
    return build_programmes(plan_log_df, unit_log_df, states_df)


def test_programme_load_shuffles_each_listing_about_once(warehouse):
    assert (
        20_000
        <= measure_shuffle_write(
            build_programme_table(warehouse, programmes=500, versions=40), "Records"
        )
        < 30_000
    )


@pytest.mark.parametrize(
    ("code", "in_plans", "in_units", "how"),
    [("'x'", 3000, 1, "left"), ("'x'", 60, 60, "inner"), ("NULL", 3000, 5, "left")],
)
def test_skewed_join_key_is_spread_across_partitions_and_matches_plain_join(
    spark, code, in_plans, in_units, how
):
    def create_listings(hot_key_count, *columns):
        return spark.range(-hot_key_count, 4000).selectExpr(
            f"IF(id < 0, {code}, string(id)) AS discipline_code", *columns
        )

    plans_df = create_listings(in_plans, "id AS wp_id", "id % 7 AS update_ts")
    units_df = create_listings(in_units, "id AS unit_id").filter("unit_id < 3900")
    joined_df = join_on_discipline_code(plans_df.union(plans_df), units_df, how)
    joined_rows = rows(joined_df.withColumn("task", spark_partition_id()))
    assert_same_rows(
        [row[:-1] for row in joined_rows],
        rows(plans_df.join(units_df, "discipline_code", how)),
    )
    assert max(Counter(row[-1] for row in joined_rows).values()) < 0.2 * len(
        joined_rows
    )


def test_tables_and_scratch_files_use_zstd_unless_session_sets_codec(spark, warehouse):
    def get_codecs(df):
        footers = (
            pq.read_metadata(path.removeprefix("file://")) for path in df.inputFiles()
        )
        return {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }

    states_df = create_df(spark, STATES, [(1, "AC", "approved")])
    assert (
        get_codecs(publish_table(warehouse, STATES, states_df))
        == get_codecs(materialise(states_df))
        == {"ZSTD"}
    )
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.parquet.compression.codec", "gzip")
    assert get_codecs(materialise(other_session.range(1))) == {"GZIP"}


@pytest.mark.parametrize("codec", [None, "gzip"])
def test_corpus_job_restores_session_codec(spark, codec):
    session = spark.newSession()
    conf_key = "spark.sql.parquet.compression.codec"
    if codec:
        session.conf.set(conf_key, codec)
    with frugal_writes(session):
        assert session.conf.get(conf_key) == "zstd"
    assert session.conf.get(conf_key, None) == codec
