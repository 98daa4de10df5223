"""Report tests on small synthetic datasets, with expected results calculated by hand from each report's rules."""

import json
from datetime import date, datetime

import pytest

from snapmart.catalogue import REPORTS
from tests.support.answers import make_fetch_time
from tests.support.frames import assert_same_rows, rows, write_tables

# A Sunday in week 2022-52, and the Mondays of the next three weeks.
T0, T1, T2, T3 = (datetime(2023, 1, day) for day in (1, 2, 9, 16))


def plan(plan_id, moment, *programmes, fields=(70,)):
    """Make a plan version from `(id, status, description)` triples; a programme's code is its id as text."""
    json_keys = ("id", "status", "description")
    payload = [
        dict(zip(json_keys, programme, strict=False), discipline_code=str(programme[0]))
        for programme in programmes
    ]
    return (
        plan_id,
        json.dumps([{"ap_isu_id": field} for field in fields]),
        json.dumps(payload),
        moment,
    )


def unit(unit_id, moment, editors_by_programme):
    payload = [
        {
            "id": wp_id,
            "discipline_code": str(wp_id),
            "editors": [{"id": editor} for editor in editors],
        }
        for wp_id, editors in editors_by_programme.items()
    ]
    return unit_id, None, json.dumps(payload), moment


def detail(plan_id, moment, on_check, credit_load, *levels):
    payload = [
        {"year": year, "qualification": qualification} for year, qualification in levels
    ]
    return plan_id, 70, on_check, credit_load, json.dumps(payload), moment


def make_programme_row(programme_id, status, moment):
    return programme_id, None, None, None, status, moment


@pytest.fixture
def check(spark, tmp_path):
    def assert_report_rows(name, expected, **tables):
        assert_same_rows(
            rows(REPORTS[name](spark, write_tables(tmp_path, **tables))), expected
        )

    return assert_report_rows


# Programme 10 is approved in plan 1 but in progress in a later plan. 13 was removed from plan 1, and 14 is in no plan.
CURRICULUM = {
    "stg_work_programs": [
        plan(1, None, (13, "AC", "text")),
        plan(1, T0, (10, "AC", "text"), (11, "AC", "")),
        plan(2, T1, (10, "WK", None), (12, "EX", " ")),
    ],
    "stg_su_wp": [
        unit(5, T0, {13: [900]}),
        unit(5, T1, {10: [900], 11: [900, 901]}),
        unit(6, T1, {12: [], 14: [902]}),
    ],
    "stg_up_detail": [
        detail(1, T0, "in_work", 0, (2023, "master")),
        detail(1, T1, "verified", 240, (2023, "bachelor")),
        detail(2, T1, "on_check", 240, (2023, "master"), (2022, "bachelor")),
        detail(3, T1, "verified", None, (2023, None)),
    ],
}

EXPECTED_SLICES = {
    "plan_measures_by_level_and_year": [
        ("year_level", 2023, "bachelor", 1, 1, 0, 1.0, 0.0),
        ("year_level", 2023, "master", 1, 0, 1, 0.0, 1.0),
        ("year_level", 2023, None, 1, 1, 1, 1.0, 1.0),
        ("level", None, "bachelor", 1, 1, 0, 1.0, 0.0),
        ("level", None, "master", 1, 0, 1, 0.0, 1.0),
        ("level", None, None, 1, 1, 1, 1.0, 1.0),
        ("year", 2023, None, 3, 2, 2, 2 / 3, 2 / 3),
        ("all", None, None, 3, 2, 2, 2 / 3, 2 / 3),
    ],
    "plan_measures_by_lead_unit": [(5, 2, 1, 1, 0.5, 0.5), (None, 1, 1, 1, 1.0, 1.0)],
    "measures_by_study_field": [
        (70, 2023, 3, 2, 2, 3, 2, 2, 2 / 3, 2 / 3),
        (70, 2022, 1, 0, 0, 2, 0, 1, 0.0, 0.5),
    ],
    "programme_measures_by_level_and_year": [
        ("year_level", 2023, "bachelor", 2, 2, 1, 1.0, 0.5),
        ("year_level", 2023, "master", 2, 0, 1, 0.0, 0.5),
        ("level", None, "bachelor", 2, 2, 1, 1.0, 0.5),
        ("level", None, "master", 2, 0, 1, 0.0, 0.5),
        ("year", 2023, None, 3, 2, 2, 2 / 3, 2 / 3),
        ("all", None, None, 3, 2, 2, 2 / 3, 2 / 3),
    ],
    "programme_measures_by_editor": [
        (900, 2, 2, 1, 0, 0.5, 0.0),
        (901, 1, 1, 1, 0, 1.0, 0.0),
        (902, 1, 0, 0, 0, None, None),
    ],
    "unit_share_trend": [
        (5, "2022-52", 1, 1, 0, 1.0, 0.0),
        (5, "2023-01", 2, 1, 0, 0.5, 0.0),
        (6, "2023-01", 1, 0, 1, 0.0, 1.0),
        (None, None, 1, 1, 1, 1.0, 1.0),
    ],
    "level_share_trend": [
        (2023, "bachelor", "2022-52", 2, 2, 1, 1.0, 0.5),
        (2023, "master", "2023-01", 2, 0, 1, 0.0, 0.5),
    ],
    "study_field_share_trend": [
        (70, 2023, "2022-52", 1, 1, 0, 1.0, 0.0),
        (70, 2023, "2023-01", 3, 1, 1, 1 / 3, 1 / 3),
        (70, 2022, "2023-01", 2, 0, 1, 0.0, 0.5),
    ],
    "lead_unit_share_trend": [
        (5, "2022-52", 1, 1, 0, 1.0, 0.0),
        (5, "2023-01", 3, 1, 1, 1 / 3, 1 / 3),
    ],
    "editor_share_trend": [
        (900, "2022-52", 1, 1, 0, 1.0, 0.0),
        (900, "2023-01", 2, 1, 0, 0.5, 0.0),
        (900, None, 3, 2, 1, 2 / 3, 1 / 3),
        (901, "2022-52", 1, 1, 0, 1.0, 0.0),
    ],
    "stale_programme_copies": [(1, 10, T0, T1, "status,description", True)],
}


@pytest.mark.parametrize("name", EXPECTED_SLICES)
def test_slice_and_trend_reports_on_small_curriculum(check, name):
    check(name, EXPECTED_SLICES[name], **CURRICULUM)


def test_markup_gaps_match_literal_empty_arrays_across_all_plan_versions(check):
    markup = [(10, "a", "[]", None), (11, "a", "[1]", "[]"), (12, "b", "[ ]", None)]
    markup += [(13, "c", "[]", "[]"), (14, "d", "[]", "[]")]
    tables = {
        **CURRICULUM,
        "dds_wp_markup": markup * 2,
        "dds_up_selection": [(70, "2022"), (71, "2022 ")],
    }
    check("markup_gap_count", [(2,)], **tables)
    worklist = [
        (10, 900, True, False, 2),
        (11, 900, False, True, 1),
        (11, 901, False, True, 1),
    ]
    check(
        "markup_gap_worklist",
        [*worklist, (13, None, True, True, 0), (14, 902, True, True, 0)],
        **tables
    )


def test_status_period_starts_at_first_row_and_ties_resolve_to_max_status(check):
    log = [
        make_programme_row(1, "WK", T0),
        make_programme_row(1, "WK", T1),
        make_programme_row(1, "AC", T2),
        make_programme_row(1, None, T3),
    ]
    log += [
        make_programme_row(2, "WK", T0),
        make_programme_row(2, "AC", T1),
        make_programme_row(2, "AC", T2),
        make_programme_row(2, "WK", T2),
        make_programme_row(2, "AC", T3),
    ]
    check(
        "status_transitions",
        [("WK", "AC", 3, 2, 16 / 3, 8.0), ("AC", "WK", 1, 1, 7.0, 7.0)],
        stg_wp_detail=log,
    )


def test_approval_lead_time_can_be_zero_or_null(check):
    log = [
        make_programme_row(10, "AC", T0),
        make_programme_row(11, "WK", T1),
        make_programme_row(11, "AC", T2),
        make_programme_row(11, "AC", T3),
        make_programme_row(12, "WK", T0),
    ]
    expected = [(5, 2, 2, 3.5, 7.0), (6, 1, 0, None, None)]
    check(
        "approval_lead_time",
        expected,
        stg_wp_detail=log,
        stg_su_wp=CURRICULUM["stg_su_wp"],
    )


def test_failed_request_beyond_last_page_does_not_affect_completeness(check):
    def make_body(count, ids):
        return json.dumps({"count": count, "results": [{"id": key} for key in ids]})

    responses = [
        (1, 1, make_body(99, [])),
        (1, 1, make_body(11, range(10))),
        (1, 2, make_body(11, [9])),
        (1, 3, '{"detail": "none"}'),
    ]
    responses += [(2, 2, make_body(21, range(10))), (3, 1, None)]
    pages = [
        (i, date(2023, 10, 1), *request_key, make_fetch_time(1), body)
        for i, (*request_key, body) in enumerate(responses)
    ]
    expected = [
        (1, 4, 11, 2, 2, 0, 11, 10, True),
        (2, 1, 21, 3, 1, 2, 10, 10, False),
        (3, 1, None, None, 0, None, 0, 0, False),
    ]
    check("page_completeness", expected, landed_pages=pages)


def test_schema_drift_ignores_non_objects_including_json_encoded_strings(check):
    elements = [
        {"id": 1, "b": {"nested": 1}},
        {"b": None, "id": 2},
        json.dumps({"id": 3, "x": 1}),
        4,
        None,
        [{}],
    ]
    day1, day2 = date(2023, 10, 1), date(2023, 10, 2)
    check(
        "landed_schema_drift",
        [
            (source, day1, schema, 1, 0.5, day1)
            for source in ("pages", "units")
            for schema in ("id,b", "b,id")
        ]
        + [("units", day2, "id,b", 1, 0.5, day1), ("units", day2, "", 1, 0.5, day2)],
        landed_pages=[
            (1, day1, 1, 1, make_fetch_time(1), json.dumps({"results": elements}))
        ],
        landed_units=[
            (1, day1, make_fetch_time(1), json.dumps(elements)),
            (2, day2, make_fetch_time(2), json.dumps([elements[0], {}])),
        ],
    )


def test_key_violations_count_exact_duplicates_as_one_variant_and_ignore_null_keys(
    check,
):
    log = [
        *[make_programme_row(1, "WK", T0)] * 2,
        make_programme_row(2, "WK", T0),
        make_programme_row(2, None, T0),
        *[make_programme_row(3, "WK", None)] * 2,
    ]
    expected = [
        ("stg_wp_detail", 1, T0, 2, 1),
        ("stg_wp_detail", 2, T0, 2, 2),
        ("dds_up_selection", 7, None, 2, 2),
    ]
    intakes = [(7, "2022"), (7, "2023"), (None, "2022"), (None, "2022")]
    check(
        "unique_key_violations", expected, stg_wp_detail=log, dds_up_selection=intakes
    )


def test_n_duplicate_rows_produce_n_squared_positional_links(check):
    log = [*[plan(1, T0, (10,), (11,))] * 3, plan(2, T0, (12,), fields=("n/a", 71))]
    check(
        "lockstep_programme_plans",
        [(10, 70, 9), (12, None, 1), (12, 71, 1)],
        stg_work_programs=log,
    )


def test_composition_changes_include_only_added_and_removed_programmes(check):
    log = [
        plan(1, T0, (10,), (11,)),
        plan(1, T1, (11, "AC")),
        plan(1, T1, (10,), (12,)),
    ]
    log += [(1, None, "[", T2), plan(1, T3)]
    removed = [(1, T3, wp_id, "removed", T1) for wp_id in (10, 11, 12)]
    check(
        "plan_composition_changes",
        [(1, T1, 12, "added", T0), *removed],
        stg_work_programs=log,
    )


def test_reassigned_editor_has_two_assignment_periods(check):
    log = [
        unit(5, timestamp, {10: editors})
        for timestamp, editors in ((T0, [900]), (T1, [900]), (T2, []), (T3, [900]))
    ]
    check(
        "editor_assignment_periods",
        [(5, 10, 900, T0, T2, 2), (5, 10, 900, T3, None, 1)],
        stg_su_wp=log,
    )
