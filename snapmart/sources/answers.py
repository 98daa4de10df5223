"""Parse landed API responses into records that match the staging log schemas.

The three `parse_*_records` functions never drop invalid records. Each row has the response metadata,
the log columns and a 1-based `position`. Rows that can't be captured also have a rejection `reason`,
and `record` holds their JSON text or the entire invalid response body.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    posexplode,
    when,
    zip_with,
)

from snapmart.functions import json_text
from snapmart.functions.clock import to_warehouse_time
from snapmart.functions.json_text import integer
from snapmart.operators.batches import distinct_days
from snapmart.operators.constraints import length_violation
from snapmart.operators.unnest import with_column_evaluated_once
from snapmart.tables import DETAIL_LOG, EDITOR_FIELDS, MISSING_SENTINEL, PLANS

# Number of plans per page returned by the source API.
PAGE_SIZE = 10

_PAGE_SCHEMA = "struct<results: array<string>>"
_UNIT_LIST_SCHEMA = "array<string>"
_EDITOR_FIELD_PATHS = [
    f"work_programs.editors.{name}" for name in ("id", *EDITOR_FIELDS)
]


def list_run_dates(*responses: DataFrame) -> list[date]:
    """Return the distinct run dates of the responses, oldest first."""
    return distinct_days("run_date", *responses)


def classify_body_error(body: Column, default_reason: str) -> Column:
    """Classify an invalid body as missing, blank or malformed; use `default_reason` for a schema mismatch."""
    body_kind = coalesce(json_text.kind(body), lit("missing"))
    return when(
        body_kind.isin("missing", "blank", "malformed"), concat(body_kind, lit("_body"))
    ).otherwise(default_reason)


def _explode_records(responses: DataFrame, records: Column) -> DataFrame:
    """Explode `records` into rows. A body without an array yields one row with a null position."""
    parsed = with_column_evaluated_once(responses, "_records", records).withColumn(
        "_listed", col("_records").isNotNull()
    )
    metadata_columns = [name for name in responses.columns if name != "body"]
    exploded = parsed.select(
        *metadata_columns,
        "_listed",
        posexplode(coalesce("_records", array("body"))).alias("_index", "record"),
    )
    return exploded.select(
        *metadata_columns,
        when(col("_listed"), col("_index") + 1).alias("position"),
        "record",
    )


def explode_plan_pages(pages: DataFrame) -> DataFrame:
    """Return the `position` and JSON text (`record`) of each element of a page's results."""
    return _explode_records(pages, json_text.parse("body", _PAGE_SCHEMA)["results"])


def explode_unit_lists(unit_lists: DataFrame) -> DataFrame:
    """Return the `position` and JSON text (`record`) of each element of a unit list."""
    return _explode_records(unit_lists, json_text.parse("body", _UNIT_LIST_SCHEMA))


def explode_json_objects(
    responses: DataFrame, array_field: str | None = None
) -> DataFrame:
    """Return the JSON text (`record`) of each object in a body's top-level array, or in its `array_field`.

    A string element parsed as text loses its quotes and may look like an object, so the array is
    parsed again with a minimal struct schema to identify the actual objects.
    """

    def parse_elements(element_type: str) -> Column:
        if array_field is None:
            return json_text.parse_permissive("body", f"array<{element_type}>")
        return json_text.parse_permissive(
            "body", f"struct<{array_field}: array<{element_type}>>"
        )[array_field]

    texts = parse_elements("string")
    structs = parse_elements("struct<id: string>")
    objects = zip_with(
        texts, structs, lambda text, struct: when(struct.isNotNull(), text)
    )
    return (
        responses.withColumn("record", explode(objects))
        .filter(col("record").isNotNull())
        .drop("body")
    )


def _parse_log_rows(
    records: DataFrame,
    fields: Sequence[str],
    columns: dict[str, Column],
    reason: Column,
) -> DataFrame:
    """Parse `fields` from each `record`, derive `columns` from them, and validate the result with `reason`."""
    return (
        with_column_evaluated_once(
            records,
            "_members",
            json_text.parse("record", json_text.build_object_schema(fields)),
        )
        .withColumns({**columns, "update_ts": to_warehouse_time(col("fetched_utc"))})
        .withColumn("reason", reason)
        .withColumn("record", when(col("reason").isNotNull(), col("record")))
        .drop("_members")
    )


def _get_field_text(field: str) -> Column:
    return col(f"_members.{field}")


def _get_field_json(field: str) -> Column:
    return json_text.canonical_field_json(col("record"), field, _get_field_text(field))


def _classify_list_error(key: str, missing_array_reason: str) -> Column:
    body_error = when(
        col("position").isNull(),
        classify_body_error(col("record"), missing_array_reason),
    )
    return body_error.when(col(key).isNull(), "id_not_integer")


def parse_plan_records(pages: DataFrame) -> DataFrame:
    """Parse page responses into plan log rows."""
    payload_columns = ["academic_plan_in_field_of_study", "wp_in_academic_plan"]
    columns = {
        "id": integer(_get_field_text("id")),
        **{name: _get_field_json(name) for name in payload_columns},
    }
    return _parse_log_rows(
        explode_plan_pages(pages),
        list(columns),
        columns,
        _classify_list_error("id", "no_results_array"),
    )


def parse_unit_records(unit_lists: DataFrame) -> DataFrame:
    """Parse unit list responses into unit log rows."""
    fields = ["id", "title", "work_programs"]
    columns = {
        "fak_id": integer(_get_field_text("id")),
        "fak_title": _get_field_text("title"),
        "wp_list": _get_field_json("work_programs"),
    }
    return _parse_log_rows(
        explode_unit_lists(unit_lists),
        fields,
        columns,
        _classify_list_error("fak_id", "no_array"),
    )


def parse_detail_records(details: DataFrame) -> DataFrame:
    """Parse detail responses into detail log rows, defaulting missing values other than the id to -1."""
    sentinel = lit(str(MISSING_SENTINEL))
    columns = {
        "id": integer(_get_field_text("id")),
        "ap_isu_id": integer(coalesce(_get_field_text("ap_isu_id"), sentinel)),
        "on_check": coalesce(_get_field_text("on_check"), sentinel),
        "laboriousness": integer(
            coalesce(_get_field_text("laboriousness"), sentinel),
            DETAIL_LOG.columns["laboriousness"],
        ),
        "academic_plan_in_field_of_study": coalesce(
            _get_field_json("academic_plan_in_field_of_study"), sentinel
        ),
    }
    reason = coalesce(
        when(col("_members").isNull(), classify_body_error(col("record"), "no_object")),
        *(
            when(col(name).isNull(), f"{name}_not_integer")
            for name in ("id", "ap_isu_id", "laboriousness")
        ),
        length_violation({"on_check": PLANS.max_lengths["on_check"]}),
    )
    documents = details.withColumnRenamed("body", "record").withColumn(
        "position", lit(1)
    )
    return _parse_log_rows(documents, list(columns), columns, reason)


def parse_page_summaries(
    pages: DataFrame, fields: Sequence[str] = ("id",)
) -> DataFrame:
    """Add each page's reported total (`announced`) and its `results` (null if absent), parsing only `fields`."""
    schema = json_text.build_object_schema(
        ["count", *(f"results.{field}" for field in fields)]
    )
    parsed = with_column_evaluated_once(
        pages, "_page", json_text.parse_permissive("body", schema)
    )
    columns = {
        "announced": integer(col("_page.count")),
        "results": col("_page.results"),
    }
    return parsed.withColumns(columns).drop("_page")


def flag_usable_details(details: DataFrame) -> DataFrame:
    """Replace each detail response's body with a `usable` flag, true for a JSON object with an integer id."""
    parsed = with_column_evaluated_once(
        details,
        "_members",
        json_text.parse("body", json_text.build_object_schema(["id"])),
    )
    return parsed.withColumn("usable", integer(_get_field_text("id")).isNotNull()).drop(
        "_members", "body"
    )


def parse_unit_editors(unit_lists: DataFrame) -> DataFrame:
    """Parse editors into `units`, nested by unit and programme, keeping `body` only if it is not an array."""
    parsed = with_column_evaluated_once(
        unit_lists, "units", json_text.parse_array("body", _EDITOR_FIELD_PATHS)
    )
    return parsed.withColumn("body", when(col("units").isNull(), col("body")))


def explode_editor_occurrences(parsed_lists: DataFrame) -> DataFrame:
    """Explode the output of `parse_unit_editors` into one row per occurrence of an editor with an integer id."""
    metadata_columns = [
        name for name in parsed_lists.columns if name not in ("body", "units")
    ]
    return (
        parsed_lists.select(
            *metadata_columns, explode("units.work_programs").alias("programmes")
        )
        .select(*metadata_columns, explode("programmes.editors").alias("editors"))
        .select(*metadata_columns, inline("editors"))
        .withColumn("id", integer(col("id")))
        .filter(col("id").isNotNull())
    )
