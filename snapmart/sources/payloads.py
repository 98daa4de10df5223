"""Parse a log's JSON columns once for reuse across loads, and report values that fail to parse."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, col, exists, explode, flatten, when

from snapmart.functions import json_text
from snapmart.operators.unnest import with_column_evaluated_once
from snapmart.sources.quarantine import rejects
from snapmart.tables import DETAIL_LOG, PLAN_LOG, UNIT_LOG, Table


def _is_non_integer(value: Column, integer_type: str) -> Column:
    return value.isNotNull() & json_text.integer(value, integer_type).isNull()


@dataclass(frozen=True)
class Payload:
    """A log column that holds a JSON array."""

    log: Table
    column: str

    @property
    def _unreadable(self) -> str:
        return f"unreadable_{self.column}"

    @property
    def problem(self) -> Column:
        """The reason the raw text is not a JSON array: `blank`, `object`, `scalar` or `malformed`. Null text is valid."""
        return json_text.kind(col(self.column), arrays=None)

    def invalid(self, df: DataFrame) -> DataFrame:
        """Return quarantine entries for raw payloads with a non-null `problem`."""
        checked = with_column_evaluated_once(df, "_problem", self.problem)
        return rejects(
            checked, self.log, self.column, col(self.column), col("_problem")
        )

    def parse(self, df: DataFrame, fields: Iterable[str]) -> DataFrame:
        """Parse the payload into an array of structs with `fields`, keeping the raw text only if it is not an array."""
        parsed = with_column_evaluated_once(
            df, "_elements", json_text.parse_array(self.column, fields)
        )
        unparsed_text = when(col("_elements").isNull(), col(self.column))
        return parsed.withColumns(
            {self._unreadable: unparsed_text, self.column: col("_elements")}
        ).drop("_elements")

    def values(self, field_path: str) -> Column:
        """Return an array of a field's values from the parsed payload; `a.b` flattens the nested `a` arrays."""
        outer_field, _, inner_field = field_path.partition(".")
        values = col(self.column)[outer_field]
        return flatten(array_compact(values))[inner_field] if inner_field else values

    def unreadable(self, parsed: DataFrame) -> DataFrame:
        """Return the same entries as `invalid` from already parsed rows, without re-parsing valid payloads."""
        unparsed_text = col(self._unreadable)
        return self.invalid(
            parsed.filter(unparsed_text.isNotNull()).withColumn(
                self.column, unparsed_text
            )
        )

    def non_integers(
        self, parsed: DataFrame, field_path: str, integer_type: str = "bigint"
    ) -> DataFrame:
        """Return quarantine entries for a field's non-integer values, which are loaded as null."""
        values = parsed.select(
            self.log.key, "update_ts", explode(self.values(field_path)).alias("value")
        )
        value = col("value")
        reason = when(_is_non_integer(value, integer_type), "not_integer")
        return rejects(values, self.log, f"{self.column}.{field_path}", value, reason)

    def is_flawed(self, field_path: str, integer_type: str = "bigint") -> Column:
        """Return whether a parsed row would be reported by `unreadable`, or by `non_integers` for the field."""
        has_non_integer = exists(
            self.values(field_path), lambda value: _is_non_integer(value, integer_type)
        )
        return col(self._unreadable).isNotNull() | has_non_integer


PLAN_PROGRAMMES = Payload(PLAN_LOG, "wp_in_academic_plan")
PLAN_STUDY_FIELDS = Payload(PLAN_LOG, "academic_plan_in_field_of_study")
UNIT_PROGRAMMES = Payload(UNIT_LOG, "wp_list")
DETAIL_LEVELS = Payload(DETAIL_LOG, "academic_plan_in_field_of_study")
PAYLOADS = (PLAN_STUDY_FIELDS, PLAN_PROGRAMMES, UNIT_PROGRAMMES, DETAIL_LEVELS)


def get_payload_columns(log: Table) -> list[str]:
    """Return the names of a log's JSON columns."""
    return [payload.column for payload in PAYLOADS if payload.log.name == log.name]
