"""Tests for the entry points that publish the mart layer, merged histories, markup findings and the change feed."""

import json
from itertools import groupby, pairwise

import pytest

from snapmart.functions.clock import GRAINS
from snapmart.plans.history.nightly_merge import nightly_history_refresh, read_versions
from snapmart.plans.markup.audit import audit_detail_markup, publish_markup_findings
from snapmart.plans.markup.gaps import markup_gap_count, markup_gap_list
from snapmart.plans.marts.layer import SLICE_TABLES, TREND_TABLES, load_mart_layer
from snapmart.sql import load_duckdb_statements
from snapmart.tables import DETAIL_LOG, INTAKES, LOGS, MARKUP, PLAN_LOG
from snapmart.views import create_views
from tests.support import models
from tests.support.answers import make_fetch_time, page
from tests.support.frames import (
    assert_same_rows,
    rows,
    run_sql,
    settings,
    fetch_sql_rows,
    read_stored_rows,
    write_tables,
)

STATEMENTS = load_duckdb_statements()
LABEL_FORMATS = {
    "minute": "%Y-%m-%d %H:%M",
    "hour": "%Y-%m-%d %H",
    "day": "%Y-%m-%d",
    "week": "%G-%V",
}


@pytest.fixture(params=["sample_folder", "awkward_folder", "empty_folder"])
def folder(request, spark):
    threshold = "-1" if request.param == "awkward_folder" else "10m"
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        yield request.getfixturevalue(request.param)


def test_mart_views_match_reference_sql_at_every_grain(spark, folder, warehouse):
    totals = rows(load_mart_layer(spark, folder, warehouse.root))
    create_views(warehouse)

    views = {"programme_mart": "cdm_programmes", "plan_mart": "cdm_plans"}
    views |= {
        table.name.removeprefix("cdm_"): table.name
        for table in (*SLICE_TABLES, *TREND_TABLES)
    }
    expected_totals = []
    for name, view in views.items():
        for grain in GRAINS if name.endswith("trend") else [None]:
            expected = run_sql(
                STATEMENTS[name].replace("%G-%V", LABEL_FORMATS[grain or "week"]),
                folder,
            )
            query = (
                f"SELECT * EXCEPT (grain) FROM {view} WHERE grain = '{grain}'"
                if grain
                else f"TABLE {view}"
            )
            expected_rows = expected.to_pylist()
            assert_same_rows(
                rows(spark.sql(query)), [tuple(row.values()) for row in expected_rows]
            )
            invalid_load_col = "wrong_load" if name == "plan_mart" else "wrong"
            measure_cols = (
                "programmes",
                "approved",
                "annotated",
                "verified",
                invalid_load_col,
            )
            sums = (
                (
                    sum(row[col] or 0 for row in expected_rows)
                    if col in expected.column_names
                    else None
                )
                for col in measure_cols
            )
            if not name.startswith(("study_field", "lead_unit")):
                expected_totals.append((name, grain, len(expected_rows), *sums))
    assert_same_rows(totals, expected_totals)


def compute_validity_intervals(log, log_rows):
    """Map each version's `(id, valid_from)` to its `valid_to` in pure Python."""
    valid_rows = [row for row in log_rows if None not in (row[0], row[-1])]
    sorted_rows = sorted(
        valid_rows, key=lambda row: models.nulls_lowest(row[0], row[-1], *row[1:-1])
    )
    intervals = {}
    for key, key_rows in groupby(
        {(row[0], row[-1]): row for row in sorted_rows}.values(), lambda row: row[0]
    ):
        starts = [
            next(run)[-1]
            for _, run in groupby(
                key_rows, lambda row: row if log == DETAIL_LOG else row[:-1]
            )
        ]
        intervals |= {(key, start): end for start, end in pairwise([*starts, None])}
    return intervals


def test_incremental_history_matches_full_rebuild_after_each_nightly_run(
    spark, folder, warehouse
):
    capture_stats, logs = models.nightly_capture(folder)
    report = rows(nightly_history_refresh(spark, folder, warehouse.root))

    def minify_json(text):
        return text and json.dumps(
            json.loads(text), separators=(",", ":"), ensure_ascii=False
        )

    expected = []
    for log, json_indices in zip(LOGS, [(1, 2), (2,), (4,), ()], strict=True):
        log_rows = read_stored_rows(folder, log)
        for row in logs[log.name][len(log_rows) :]:
            log_rows.append(
                tuple(
                    minify_json(value) if i in json_indices else value
                    for i, value in enumerate(row)
                )
            )
        for night, _, size_before, _, size_after, _ in (
            stats for stats in capture_stats if stats[1] == log.name
        ):
            before, after = compute_validity_intervals(
                log, log_rows[:size_before]
            ), compute_validity_intervals(log, log_rows[:size_after])
            counts = (
                len(after),
                list(after.values()).count(None),
                len(after.keys() - before),
                len(before.keys() - after),
            )
            expected.append(
                (
                    night,
                    log.name,
                    *counts,
                    sum(before[key] != after[key] for key in before.keys() & after),
                )
            )
        versions = rows(
            read_versions(warehouse, log), log.key, "valid_from", "valid_to"
        )
        assert_same_rows(
            versions,
            [
                (*key, end)
                for key, end in compute_validity_intervals(log, log_rows).items()
            ],
        )
    assert_same_rows(report, expected)


def test_late_arriving_rows_split_replace_or_merge_versions_idempotently(
    spark, warehouse, tmp_path
):
    before_ts = make_fetch_time(1, 0)
    capture_ts = make_fetch_time(1, 6)
    after_ts = make_fetch_time(2, 0)
    a, b, c = (f'[{{"id":{key}}}]' for key in (10, 11, 12))
    existing_rows = [
        (1, None, a, before_ts),
        (1, None, a, after_ts),
        (2, None, a, capture_ts),
    ]
    existing_rows += [(3, None, b, after_ts), (3, None, c, make_fetch_time(3, 0))]
    pages = [page(1, make_fetch_time(1), (1, [11]), (2, [11]), (3, [11]))]
    folder = write_tables(
        tmp_path / "tables", stg_work_programs=existing_rows, landed_pages=pages
    )

    for _ in range(2):
        report = nightly_history_refresh(spark, folder, warehouse.root).filter(
            f"log_name = '{PLAN_LOG.name}'"
        )
        assert [row[2:] for row in rows(report)] == [(6, 3, 3, 1, 1)]
    assert sorted(
        rows(
            read_versions(warehouse, PLAN_LOG),
            "id",
            "valid_from",
            "wp_in_academic_plan",
        )
    ) == [
        *[(1, before_ts, a), (1, capture_ts, b), (1, after_ts, a)],
        (2, capture_ts, b),
        *[(3, capture_ts, b), (3, make_fetch_time(3, 0), c)],
    ]


def test_unchanged_payload_with_emoji_creates_no_new_version(
    spark, warehouse, tmp_path
):
    programmes_json = r'[{"title":"😀\\uD83D\\uDE00\n"}]'
    existing_rows = [
        (1, None, programmes_json, make_fetch_time(1, 0)),
        (1, None, "[]", make_fetch_time(2, 0)),
    ]
    pages = [
        page(
            1,
            make_fetch_time(1),
            body=f'{{"results":[{{"id":1,"wp_in_academic_plan":{programmes_json}}}]}}',
        )
    ]
    nightly_history_refresh(
        spark,
        write_tables(tmp_path, stg_work_programs=existing_rows, landed_pages=pages),
        warehouse.root,
    )
    assert (
        warehouse.read(PLAN_LOG).count() == 3
        and read_versions(warehouse, PLAN_LOG).count() == 2
    )


def test_markup_checks_run_on_detail_tables_without_staging(
    spark, sample_folder, warehouse, tmp_path
):
    audit_detail_markup(spark, sample_folder, warehouse.root)
    for table in (MARKUP, INTAKES):
        (tmp_path / "warehouse" / f"{table.name}.parquet").symlink_to(
            f"{sample_folder}/{table.name}.parquet"
        )
    assert not warehouse.holds(PLAN_LOG)
    for check in (markup_gap_count, markup_gap_list):
        assert_same_rows(
            rows(check(spark, warehouse.root)),
            fetch_sql_rows(STATEMENTS[check.__name__], sample_folder),
        )
    findings = publish_markup_findings(warehouse, intakes=["2022"], state=99)
    assert set(rows(findings, "selection_year", "to_update")) == {("2022", True)}
