"""Tests for the side effects of load jobs. The personal details and malformed JSON are synthetic test data."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import col
from snapmart.plans.detail.incremental import merge_programmes, read_programmes
from snapmart.plans.history.intervals import merge_history, rebuild_history
from snapmart.plans.marts.cards import approved_share_trend
from snapmart.plans.marts.export import export_editor_documents
from snapmart.plans.quality.stored import validate_payloads, get_validated_table
from snapmart.sources.quarantine import read_quarantine
from snapmart.sources.warehouse import Warehouse
from snapmart.tables import DETAIL_LOG, PLAN_LOG, PROGRAMME_LOG, UNIT_LOG
from tests.support.frames import (
    assert_same_rows,
    create_df,
    rows,
    read_stored_rows,
    write_tables,
)

MAY = datetime(2023, 5, 1)
JUNE = datetime(2023, 6, 1)


@pytest.fixture
def dirty_folder(tmp_path):
    programmes = [
        {"id": 1, "status": "AC", "discipline_code": "c"},
        {"id": "n/a", "status": "DRAFT"},
    ]
    editors = [
        {"id": 5, "isu_number": "1234567"},
        {"id": "guest"},
        {"id": 6, "username": "new"},
    ]
    levels = [{"year": "tbd"}, {"year": 2023, "qualification": "q" * 21}]
    return write_tables(
        tmp_path,
        stg_work_programs=[
            (1, "-1", json.dumps(programmes), MAY),
            (2, "[]", '[{"id"', MAY),
            (3, None, "[]", MAY),
        ],
        stg_su_wp=[
            (1, "unit", json.dumps([{"id": 1, "editors": editors}]), MAY),
            (2, "unit", "{}", MAY),
        ],
        stg_up_detail=[
            (1, 1, "verified", 240, json.dumps(levels), MAY),
            (2, 1, "verified", 240, "", MAY),
        ],
        dds_editors=[(5, "old", None, None, None, "1")],
    )


def test_merge_programmes_backfills_late_arriving_unit_and_is_idempotent(
    spark, warehouse
):
    programmes_json = '[{"id": 1, "discipline_code": "c", "title": "t"}]'
    plans = create_df(
        spark,
        PLAN_LOG,
        [(1, None, programmes_json, MAY), (1, None, programmes_json, None)],
    )
    units = create_df(spark, UNIT_LOG, [(7, "unit", programmes_json, JUNE)])

    merge_programmes(warehouse, "first", plans, create_df(spark, UNIT_LOG, []))
    assert_same_rows(
        rows(read_programmes(warehouse), "unit_id", "update_ts"),
        [(None, MAY), (None, None)],
    )
    for batch_id in ("second", "second", "the same rows under another name"):
        merge_programmes(warehouse, batch_id, plans, units)
        assert_same_rows(
            rows(read_programmes(warehouse), "unit_id", "update_ts"),
            [(7, MAY), (7, None)],
        )


def test_history_quarantines_null_ids_and_timestamps_once_per_batch(spark, warehouse):
    keys = [(1, MAY), (None, MAY), (2, None)]
    log = create_df(
        spark,
        PROGRAMME_LOG,
        [(key, "c", "t", "d", "AC", timestamp) for key, timestamp in keys],
    )
    assert rows(rebuild_history(warehouse, PROGRAMME_LOG, log), "id") == [(1,)]
    for _ in range(2):
        assert rows(merge_history(warehouse, PROGRAMME_LOG, "batch", log), "id") == [
            (1,)
        ]
    assert_same_rows(
        rows(read_quarantine(warehouse), "id", "reason"),
        [(None, "no_id"), (2, "no_time")] * 2,
    )


def test_merge_history_is_independent_of_batching(spark, warehouse, awkward_folder):
    log = read_stored_rows(awkward_folder, DETAIL_LOG)
    single_batch_history = merge_history(
        Warehouse(spark), DETAIL_LOG, "all", create_df(spark, DETAIL_LOG, log)
    )
    for batch_id, batch in enumerate([log[0::3], log[1::3], log[0::3], log[2::3]]):
        incremental_history = merge_history(
            warehouse, DETAIL_LOG, str(batch_id), create_df(spark, DETAIL_LOG, batch)
        )
    assert_same_rows(rows(incremental_history), rows(single_batch_history))
    assert single_batch_history.count() == len(
        {(row[0], row[-1]) for row in log if row[-1] is not None}
    )


def test_validation_splits_rows_into_valid_and_quarantined(warehouse, dirty_folder):
    quarantined = validate_payloads(warehouse, dirty_folder)
    assert sorted(
        rows(quarantined.filter(col("table_name") == PLAN_LOG.name), "id")
    ) == [(1,), (2,)]
    assert rows(warehouse.read(get_validated_table(PLAN_LOG)), "id") == [(3,)]
    assert rows(warehouse.read(get_validated_table(UNIT_LOG)), "fak_id") == [(1,)]


def test_export_writes_one_json_document_per_line(spark, dirty_folder, tmp_path):
    output_path = str(tmp_path / "export")
    export_editor_documents(spark, dirty_folder, output_path)
    expected_lines = [
        (f'{{"id":{editor},"units":[{{"id":1,"programmes":[1]}}]}}',)
        for editor in (5, 6)
    ]
    assert_same_rows(rows(spark.read.text(output_path)), expected_lines)


def test_trend_card_uses_requested_grain_and_sorts_by_label(spark, tmp_path):
    versions = [
        (1, None, f'[{{"id": {key}, "status": "AC"}}]', timestamp)
        for key, timestamp in enumerate([JUNE, None, MAY])
    ]
    card = approved_share_trend(
        spark, write_tables(tmp_path, stg_work_programs=versions), grains=["day"]
    )
    assert rows(card, "grain", "time_interval", "total_count_disc") == [
        ("day", "2023-05-01", 1),
        ("day", "2023-06-01", 2),
        ("day", None, 3),
    ]
