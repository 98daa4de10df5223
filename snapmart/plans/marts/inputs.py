"""Input log DataFrames for the marts, slices and trends."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from snapmart.concurrency import run_concurrently
from snapmart.sources.logs import PROGRAMME_FIELDS, read_latest
from snapmart.sources.payloads import (
    DETAIL_LEVELS,
    PLAN_PROGRAMMES,
    PLAN_STUDY_FIELDS,
    UNIT_PROGRAMMES,
)
from snapmart.sources.scratch import ScratchDirectory
from snapmart.sources.warehouse import read_table
from snapmart.tables import DETAIL_LOG, PLAN_LOG, UNIT_LOG


class MartInputs:
    """A folder's full logs (`plan_log`, `unit_log`) and latest rows per id (`plans`, `units`, `details`).

    Inputs are loaded lazily, so a single report reads only those it needs and parses their JSON on
    the fly. Data that a report reads twice is materialised in `scratch`.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = folder

    @cached_property
    def scratch(self) -> ScratchDirectory:
        return ScratchDirectory(self.spark)

    @cached_property
    def plan_log(self) -> DataFrame:
        return read_table(self.spark, self._folder, PLAN_LOG)

    @cached_property
    def unit_log(self) -> DataFrame:
        return read_table(self.spark, self._folder, UNIT_LOG)

    @cached_property
    def plans(self) -> DataFrame:
        return read_latest(self.spark, self._folder, PLAN_LOG)

    @cached_property
    def units(self) -> DataFrame:
        return read_latest(self.spark, self._folder, UNIT_LOG)

    @cached_property
    def details(self) -> DataFrame:
        return read_latest(self.spark, self._folder, DETAIL_LOG)

    def parse_once(self) -> None:
        """Replace all five inputs with materialised copies whose JSON is parsed, for jobs that build many outputs."""
        plan_fields = ["id", *PROGRAMME_FIELDS]
        unit_fields = ["id", "discipline_code", "editors.id"]
        parsed_dfs = (
            PLAN_PROGRAMMES.parse(
                self.plan_log.drop(PLAN_STUDY_FIELDS.column), plan_fields
            ),
            PLAN_PROGRAMMES.parse(
                self.plans.drop(PLAN_STUDY_FIELDS.column), plan_fields
            ),
            UNIT_PROGRAMMES.parse(self.unit_log, unit_fields),
            UNIT_PROGRAMMES.parse(self.units, unit_fields),
            DETAIL_LEVELS.parse(self.details, ["year", "qualification"]),
        )
        self.plan_log, self.plans, self.unit_log, self.units, self.details = (
            run_concurrently(
                self.spark, *(partial(self.scratch.save, df) for df in parsed_dfs)
            )
        )
