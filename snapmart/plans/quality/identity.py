"""Entity resolution: group ids that refer to the same discipline or person."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    nullif,
    translate,
    trim,
)

from snapmart.operators.graph import group_by_shared_values
from snapmart.sources.logs import explode_plan_programmes, explode_unit_editors
from snapmart.sources.warehouse import read_table
from snapmart.tables import EDITORS, PLAN_LOG, UNIT_LOG


def programme_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group programmes that share a discipline code, directly or transitively through code changes."""
    codes = (
        explode_plan_programmes(read_table(spark, folder, PLAN_LOG), "discipline_code")
        .filter(col("wp_id").isNotNull())
        .select("wp_id", nullif("discipline_code", lit("")).alias("code"))
    )
    return group_by_shared_values(codes, "wp_id", "code").toDF(
        "wp_id", "group_id", "programmes", "codes"
    )


def duplicate_editor_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Group editor accounts by person, matching transitively on email or staff number."""
    unit_editors = explode_unit_editors(
        read_table(spark, folder, UNIT_LOG), "email", "isu_number"
    )
    stored_editors = read_table(spark, folder, EDITORS).withColumnRenamed(
        "id", "editor_id"
    )
    accounts = unit_editors.unionByName(
        stored_editors, allowMissingColumns=True
    ).filter(col("editor_id").isNotNull())
    match_keys = {
        "email": translate(trim("email"), ascii_uppercase, ascii_lowercase),
        "staff": trim("isu_number"),
    }
    prefixed_keys = array(
        *(
            concat(lit(f"{kind}:"), nullif(value, lit("")))
            for kind, value in match_keys.items()
        )
    )
    account_groups = group_by_shared_values(
        accounts.withColumn("trait", explode(prefixed_keys)), "editor_id", "trait"
    )
    return account_groups.select(
        "editor_id",
        col("group_id").alias("person_id"),
        col("group_size").alias("accounts"),
    )
