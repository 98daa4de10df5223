"""Tests for change capture, quarantine and restarts. The malformed responses are synthetic."""

import json
import os
from datetime import date, datetime

import pytest
from snapmart.plans.staging.compaction import deduplicate_consecutive_versions
from snapmart.plans.staging.landing import import_answers, summarise_landing
from snapmart.sources.quarantine import read_quarantine
from snapmart.sources.warehouse import read_table
from snapmart.sql import load_duckdb_statements
from snapmart.tables import LANDED_PAGES, LANDED_UNITS, PLAN_LOG
from tests.support.answers import night, page
from tests.support.frames import assert_matches_sql, assert_same_rows, rows, settings

EARLIER = datetime(2023, 5, 1)
LATER = datetime(2023, 6, 1)


def test_compaction_matches_sql_when_skewed_timestamp_is_split(spark, awkward_folder):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        compacted_df = deduplicate_consecutive_versions(
            read_table(spark, awkward_folder, PLAN_LOG), rows_per_task=1
        )
        assert_matches_sql(
            compacted_df, load_duckdb_statements()["compact_plan_log"], awkward_folder
        )


def test_landing_summary_counts_all_documents_and_quarantines_malformed_ones(
    warehouse, tmp_path
):
    valid_lines = [
        '{"results": [{"id": 1, "wp_in_academic_plan": [{}, null]}, {"id": "1"}, {"id": {}}, 5], "new": 1}'
    ]
    malformed_lines = [
        "[]",
        '[{"results": []}, {"results": []}]',
        '{"results": [{"id": 2}',
        "<html>",
    ]
    for day, lines in (
        (1, valid_lines + malformed_lines + [" "]),
        (2, ['{"results": []}']),
    ):
        folder = tmp_path / "landing" / f"run_date={night(day)}"
        folder.mkdir(parents=True)
        (folder / "pages.json").write_text("\n".join(lines))

    summary_df = summarise_landing(warehouse, str(tmp_path / "landing"))
    assert_same_rows(
        rows(summary_df),
        [(date(2023, 10, 1), 5, 4, 4, 1, 2), (date(2023, 10, 2), 1, 0, 0, 0, 0)],
    )
    assert_same_rows(
        rows(read_quarantine(warehouse), "payload"),
        [(line,) for line in malformed_lines],
    )


def test_import_requires_at_least_one_feed_per_run_date(spark, warehouse, tmp_path):
    file = (
        tmp_path / "landing" / "landed_units" / f"run_date={night(1)}" / "answer.json"
    )
    file.parent.mkdir(parents=True)
    file.write_text("[]")
    import_answers(warehouse, str(tmp_path / "landing"), date(2023, 10, 1))
    assert [
        read_table(spark, warehouse.root, table).count()
        for table in (LANDED_UNITS, LANDED_PAGES)
    ] == [1, 0]
    with pytest.raises(FileNotFoundError):
        import_answers(warehouse, str(tmp_path / "landing"), date(2023, 10, 2))
