"""Streaming tests. Input files arrive in several batches, and the stream stops after each. Editor data is synthetic."""

import json
import os
import shutil
from datetime import date
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from snapmart.sources.quarantine import read_quarantine
from snapmart.sources.upserts import crowded_rows
from snapmart.sources.warehouse import JobOrderError, Warehouse
from snapmart.streaming import runner
from snapmart.streaming.capture import start_plan_capture
from snapmart.streaming.detail_matches import read_detail_matches, start_detail_matching
from snapmart.streaming.editors import LIVE_EDITORS, start_editor_upsert
from snapmart.streaming.hourly import (
    HOURLY_VERSIONS,
    SEEN_VERSIONS,
    start_hourly_versions,
)
from snapmart.streaming.programmes import CURRENT_PROGRAMMES, start_current_programmes
from snapmart.streaming.share_trend import (
    PROGRAMME_STATES,
    SHARE_TREND,
    start_share_trend,
)
from snapmart.tables import (
    EDITORS,
    LANDED_DETAILS,
    LANDED_PAGES,
    LANDED_UNITS,
    PLAN_LOG,
    PROGRAMME_LOG,
)
from tests.support.answers import (
    Stop,
    FailBeforePublishWarehouse,
    make_fetch_time,
    page,
)
from tests.support.frames import assert_same_rows, create_df, rows, write_table


class FailAfterPublishWarehouse(Warehouse):
    def publish(self, record):
        super().publish(record)
        raise Stop


class ReadTrackingWarehouse(Warehouse):
    def __init__(self, warehouse, table):
        super().__init__(warehouse.spark, warehouse.root)
        self.watched, self.opened = table, set()

    def read(self, table, *records, **partitions):
        df = super().read(table, *records, **partitions)
        if table == self.watched:
            self.opened |= set(df.inputFiles())
        return df


@pytest.fixture
def deliver(tmp_path):
    file_counter = count()

    def write_input_file(table, *records):
        write_table(
            tmp_path / table.name / f"{next(file_counter)}.parquet", table, records
        )
        return str(tmp_path / table.name)

    return write_input_file


def make_plan_version(plan_id, status, moment):
    return plan_id, None, json.dumps([{"id": 9, "status": status}]), moment


@pytest.mark.parametrize("published", [False, True])
def test_batch_replay_is_idempotent(spark, warehouse, deliver, published):
    start_current_programmes(
        warehouse, deliver(PLAN_LOG, make_plan_version(1, "WK", make_fetch_time(1)))
    ).awaitTermination()

    fail_before_publish = FailBeforePublishWarehouse(
        warehouse, "stream_current_programmes", "1"
    )
    failing_warehouse = (
        FailAfterPublishWarehouse(spark, warehouse.root)
        if published
        else fail_before_publish
    )
    with pytest.raises(StreamingQueryException, match="Stop"):
        start_current_programmes(
            failing_warehouse,
            deliver(PLAN_LOG, make_plan_version(1, "AC", make_fetch_time(3))),
        ).awaitTermination()
    start_current_programmes(
        warehouse, deliver(PLAN_LOG, make_plan_version(1, "EX", make_fetch_time(2)))
    ).awaitTermination()

    assert rows(CURRENT_PROGRAMMES.read(warehouse), "wp_id", "status", "sightings") == [
        (9, "AC", 3)
    ]
    assert [record.run for record in warehouse.records()] == ["0", "1", "2"]


def test_late_unit_list_does_not_overwrite_newer_data(spark, warehouse, deliver):
    def make_unit_response(day, *editors):
        return (
            day,
            date(2023, 10, day),
            make_fetch_time(day),
            json.dumps([{"work_programs": [{"editors": editors}]}]),
        )

    warehouse.create(
        EDITORS,
        create_df(
            spark,
            EDITORS,
            [(editor_id, "stored", None, None, None, "1") for editor_id in (1, 2)],
        ),
    )
    newer_response = make_unit_response(
        2, {"id": 1, "username": "newer"}, {"id": 3, "isu_number": 1234567}
    )
    late_response = make_unit_response(
        1, {"id": 1, "username": "older"}, {"id": 3, "username": "fits"}
    )
    for response in (newer_response, late_response):
        start_editor_upsert(
            warehouse, deliver(LANDED_UNITS, response)
        ).awaitTermination()

    assert sorted(
        rows(LIVE_EDITORS.read(warehouse), "id", "username", "isu_number", "seen_utc")
    ) == [
        (1, "newer", None, make_fetch_time(2)),
        (2, "stored", "1", None),
        (3, "fits", None, make_fetch_time(1)),
    ]
    assert rows(read_quarantine(warehouse), "reason") == [("isu_number_too_long",)]


def test_hourly_counts_include_late_rows_and_ignore_duplicates(warehouse, deliver):
    first_batch = [
        make_plan_version(1, "WK", make_fetch_time(1, 1, 5)),
        make_plan_version(1, "WK", make_fetch_time(9, 0, 0)),
        make_plan_version(1, "WK", None),
    ]
    late_batch = [
        make_plan_version(1, "AC", make_fetch_time(1, 1, 5)),
        make_plan_version(1, "WK", make_fetch_time(1, 1, 0)),
        make_plan_version(2, "WK", make_fetch_time(1, 1, 59)),
    ]
    for versions in (first_batch, late_batch):
        start_hourly_versions(
            warehouse, deliver(PLAN_LOG, *versions)
        ).awaitTermination()
    assert sorted(rows(HOURLY_VERSIONS.read(warehouse))) == [
        (make_fetch_time(1, 1), make_fetch_time(1, 2), 3, 2),
        (make_fetch_time(9, 0), make_fetch_time(9, 1), 1, 1),
    ]


def test_file_with_old_modification_time_is_processed(warehouse, deliver):
    input_dir = deliver(PLAN_LOG, make_plan_version(1, "WK", make_fetch_time(1)))
    start_hourly_versions(warehouse, input_dir).awaitTermination()
    deliver(PLAN_LOG, make_plan_version(2, "WK", make_fetch_time(1)))
    os.utime(f"{input_dir}/1.parquet", (1e9, 1e9))
    start_hourly_versions(warehouse, input_dir).awaitTermination()
    assert rows(HOURLY_VERSIONS.read(warehouse), "plans") == [(2,)]


def test_newer_version_retracts_programme_from_its_original_day(warehouse, deliver):
    def run_batch(*versions):
        records = [
            (programme_id, None, None, "text", status, make_fetch_time(day))
            for programme_id, status, day in versions
        ]
        start_share_trend(
            warehouse, deliver(PROGRAMME_LOG, *records)
        ).awaitTermination()
        return sorted(
            rows(warehouse.read(SHARE_TREND), "day", "programmes", "approved")
        )

    assert run_batch((1, "WK", 1), (2, "AC", 2)) == [
        (date(2023, 10, 1), 1, 0),
        (date(2023, 10, 2), 2, 1),
    ]
    assert run_batch((1, "AC", 3), (2, "WK", 1)) == [
        (date(2023, 10, 2), 1, 1),
        (date(2023, 10, 3), 2, 2),
    ]


def test_late_page_shifts_detail_match_window(warehouse, deliver):
    def run_batch(pages, *fetch_times):
        details = [
            (index, date(2023, 10, 1), 1, fetch_time, '{"id": 1}')
            for index, fetch_time in enumerate(fetch_times)
        ]
        input_dirs = deliver(LANDED_PAGES, *pages), deliver(LANDED_DETAILS, *details)
        start_detail_matching(warehouse, *input_dirs).awaitTermination()
        return rows(
            read_detail_matches(warehouse),
            "plan_id",
            "listed_utc",
            "matches",
            "detail_utc",
        )

    assert (
        run_batch(
            [],
            make_fetch_time(1, 2),
            make_fetch_time(1, 5),
            make_fetch_time(1, 5),
            make_fetch_time(1, 5, 1),
        )
        == []
    )
    assert run_batch([page(1, make_fetch_time(1, 3), (1, []))]) == [
        (1, make_fetch_time(1, 3), 2, make_fetch_time(1, 5))
    ]
    assert_same_rows(
        run_batch([page(2, make_fetch_time(1, 2), (1, []), (2, []))]),
        [
            (1, make_fetch_time(1, 2), 1, make_fetch_time(1, 2)),
            (2, make_fetch_time(1, 2), 0, None),
        ],
    )


def test_capture_raises_when_log_table_is_missing(warehouse, deliver):
    with pytest.raises(JobOrderError):
        start_plan_capture(warehouse, deliver(LANDED_PAGES))


@pytest.mark.parametrize("lost", ["_streams", "metadata", "offsets", "_jobs"])
def test_checkpoint_out_of_sync_with_warehouse_is_rejected(
    spark, warehouse, deliver, tmp_path, lost
):
    start_hourly_versions(
        warehouse, deliver(PLAN_LOG, make_plan_version(1, "WK", make_fetch_time(1)))
    ).awaitTermination()
    restored_root = shutil.copytree(
        warehouse.root, tmp_path / "restored", ignore=shutil.ignore_patterns(lost)
    )
    with pytest.raises(runner.CheckpointMismatchError):
        start_hourly_versions(
            Warehouse(spark, str(restored_root)),
            deliver(PLAN_LOG, make_plan_version(2, "WK", make_fetch_time(1))),
        )


def test_batch_reads_and_compacts_only_affected_day_partitions(
    warehouse, deliver, monkeypatch
):
    monkeypatch.setattr(runner, "crowded_rows", partial(crowded_rows, max_folders=2))
    daily_versions = [
        make_plan_version(1, "WK", make_fetch_time(day)) for day in range(1, 31)
    ]
    start_hourly_versions(
        warehouse, deliver(PLAN_LOG, *daily_versions)
    ).awaitTermination()

    tracking_warehouse = ReadTrackingWarehouse(warehouse, SEEN_VERSIONS)
    for plan_id in (2, 3):
        start_hourly_versions(
            tracking_warehouse,
            deliver(PLAN_LOG, make_plan_version(plan_id, "WK", make_fetch_time(7))),
        ).awaitTermination()
    assert len(tracking_warehouse.opened) == 2 and all(
        "part=2023-10-07" in file for file in tracking_warehouse.opened
    )
    assert len(warehouse.folders(SEEN_VERSIONS)) == 31
    assert sorted(rows(HOURLY_VERSIONS.read(warehouse), "plans")) == [(1,)] * 29 + [
        (3,)
    ]


def test_batch_reads_only_affected_programme_buckets(warehouse, deliver):
    def run_batch(target_warehouse, programme_ids, day):
        versions = [
            (programme_id, None, None, None, "AC", make_fetch_time(day))
            for programme_id in programme_ids
        ]
        start_share_trend(
            target_warehouse, deliver(PROGRAMME_LOG, *versions)
        ).awaitTermination()

    run_batch(warehouse, range(200), 1)
    tracking_warehouse = ReadTrackingWarehouse(warehouse, PROGRAMME_STATES.table)
    run_batch(tracking_warehouse, [5], 2)
    assert (
        len(tracking_warehouse.opened) == 1
        and len(warehouse.folders(PROGRAMME_STATES.table)) > 10
    )
    assert sorted(rows(warehouse.read(SHARE_TREND), "programmes")) == [(199,), (200,)]
