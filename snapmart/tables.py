"""Schema definitions for the landing, staging and detail tables.

A *plan* (`up`) lists course *programmes* (`wp`). A structural *unit* (`su`, `fak`) lists
programmes with their *editors*. Job-specific tables are defined alongside their job.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table definition: its name, ordered columns and the constraints validated before publishing.

    `partition` is the name of the partition column, which must be a non-null date or integer.
    """

    name: str
    columns: Mapping[str, str]
    unique: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    partition: str | None = None

    @property
    def key(self) -> str:
        """The name of the first column, which holds the entity ID."""
        return next(iter(self.columns))

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def with_columns(self, **columns: str) -> Table:
        """Return a copy of this definition with columns appended or their types overridden."""
        return replace(self, columns={**self.columns, **columns})

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that Catalyst can prune from a query plan."""
        null_exprs = (
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in self.columns.items()
        )
        return spark.range(0).filter("false").selectExpr(*null_exprs)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns by name, in schema order, and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in self.columns.items()
            )
        )


# Landing: raw responses from the source, one row per request.

LANDED_PAGES = Table(
    "landed_pages",
    {
        "fetch_id": "bigint",
        "run_date": "date",
        "crawl_id": "bigint",
        "page_no": "int",
        "fetched_utc": "timestamp_ntz",
        "body": "string",
    },
)
LANDED_UNITS = Table(
    "landed_units",
    {
        "fetch_id": "bigint",
        "run_date": "date",
        "fetched_utc": "timestamp_ntz",
        "body": "string",
    },
)
LANDED_DETAILS = Table(
    "landed_plan_details",
    {
        "fetch_id": "bigint",
        "run_date": "date",
        "plan_id": "bigint",
        "fetched_utc": "timestamp_ntz",
        "body": "string",
    },
)

# Staging: append-only logs with one row per captured version.

PLAN_LOG = Table(
    "stg_work_programs",
    {
        "id": "bigint",
        "academic_plan_in_field_of_study": "string",
        "wp_in_academic_plan": "string",
        "update_ts": "timestamp_ntz",
    },
)
UNIT_LOG = Table(
    "stg_su_wp",
    {
        "fak_id": "bigint",
        "fak_title": "string",
        "wp_list": "string",
        "update_ts": "timestamp_ntz",
    },
)
DETAIL_LOG = Table(
    "stg_up_detail",
    {
        "id": "bigint",
        "ap_isu_id": "bigint",
        "on_check": "string",
        "laboriousness": "int",
        "academic_plan_in_field_of_study": "string",
        "update_ts": "timestamp_ntz",
    },
)
PROGRAMME_LOG = Table(
    "stg_wp_detail",
    {
        "id": "bigint",
        "discipline_code": "string",
        "title": "string",
        "description": "string",
        "status": "string",
        "update_ts": "timestamp_ntz",
    },
)
LOGS = (PLAN_LOG, UNIT_LOG, DETAIL_LOG, PROGRAMME_LOG)

# Sentinel stored in the detail log when a value is missing from the source.
MISSING_SENTINEL = -1

# Maximum lengths for new values in the programme log. Existing rows are never rejected.
PROGRAMME_LOG_MAX_LENGTHS = {"discipline_code": 20, "status": 3}

# Detail layer: the logs flattened into relational tables.

EDITORS = Table(
    "dds_editors",
    {
        "id": "bigint",
        "username": "string",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "isu_number": "string",
    },
    unique=("id",),
)
EDITOR_FIELDS = tuple(EDITORS.columns)[1:]

# Maximum field lengths for upserted editors. Existing rows are never rejected.
EDITOR_MAX_LENGTHS = {
    "username": 50,
    "first_name": 50,
    "last_name": 50,
    "email": 50,
    "isu_number": 6,
}

STATES = Table(
    "dds_states",
    {"id": "int", "cop_state": "string", "state_name": "string"},
    unique=("id",),
    max_lengths={"cop_state": 2, "state_name": 20},
)
PLANS = Table(
    "dds_up",
    {
        "app_isu_id": "bigint",
        "on_check": "string",
        "laboriousness": "int",
        "year": "int",
        "qualification": "string",
        "update_ts": "timestamp_ntz",
    },
    max_lengths={"on_check": 20, "qualification": 20},
)
PROGRAMMES = Table(
    "dds_wp",
    {
        "wp_id": "bigint",
        "discipline_code": "string",
        "wp_title": "string",
        "wp_status": "int",
        "unit_id": "bigint",
        "wp_description": "string",
        "update_ts": "timestamp_ntz",
    },
)
PROGRAMME_EDITORS = Table("dds_wp_editor", {"wp_id": "bigint", "editor_id": "bigint"})
PROGRAMME_PLANS = Table("dds_wp_up", {"wp_id": "bigint", "up_id": "bigint"})
DETAIL_TABLES = (EDITORS, STATES, PLANS, PROGRAMMES, PROGRAMME_EDITORS, PROGRAMME_PLANS)

# Detail tables maintained by other teams and read by the markup reports.

MARKUP = Table(
    "dds_wp_markup",
    {
        "id": "bigint",
        "discipline_code": "string",
        "prerequisites": "string",
        "outcomes": "string",
    },
)
INTAKES = Table("dds_up_selection", {"id": "bigint", "selection_year": "string"})
