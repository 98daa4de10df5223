"""Export current assignments as nested JSON, one document per editor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    lit,
    sort_array,
    struct,
    to_json,
)

from snapmart.sources.logs import read_latest, explode_unit_editors
from snapmart.sources.scratch import materialise, new_scratch_path, stored
from snapmart.tables import UNIT_LOG


def build_editor_documents(assignments_df: DataFrame) -> DataFrame:
    """Serialise distinct (`editor_id`, `unit_id`, `wp_id`) rows into one JSON `document` per editor, with counts.

    Each unit's fragment is serialised separately, and the counts come from a regular aggregation. This
    limits skew: the task for an editor with many assignments only has to concatenate the fragments once.
    """
    programme_ids = sort_array(collect_list("wp_id")).alias("programmes")
    fragments_df = assignments_df.groupBy("editor_id", "unit_id").agg(
        to_json(struct(col("unit_id").alias("id"), programme_ids)).alias("part")
    )
    units_json = array_join(
        sort_array(collect_list(struct("unit_id", "part")))["part"], ","
    )
    document = concat(
        lit('{"id":'),
        col("editor_id").cast("string"),
        lit(',"units":['),
        units_json,
        lit("]}"),
    )
    documents_df = fragments_df.groupBy("editor_id").agg(
        document.alias("document"), count("*").alias("units")
    )
    counts_df = assignments_df.groupBy("editor_id").agg(
        count_distinct("wp_id").alias("programmes")
    )
    return documents_df.join(counts_df, "editor_id")


def export_editor_documents(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write one document per editor as JSON Lines to the new folder `target`, and return the exported documents.

    A document looks like `{"id":5,"units":[{"id":3,"programmes":[11,12]}]}`.
    """
    unit_editors_df = explode_unit_editors(read_latest(spark, folder, UNIT_LOG))
    with stored(
        unit_editors_df.select("unit_id", "editor_id", "wp_id").dropna().distinct()
    ) as assignments_df:
        documents_df = materialise(build_editor_documents(assignments_df))
    documents_df.select("document").write.text(target or new_scratch_path(spark))
    return documents_df
