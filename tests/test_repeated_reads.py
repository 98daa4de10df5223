"""How often the entry points read their large tables. All rows in here, broken or not, are made up for the tests."""

import json
from datetime import date, datetime

import pytest
from snapmart.plans.history.nightly_merge import (
    nightly_history_refresh,
    read_versions,
    refresh_histories,
)
from snapmart.plans.marts import layer
from snapmart.plans.marts.dashboard import ANNOTATION_CARD, APPROVED_CARD, publish_cards
from snapmart.sources.scratch import compact_writer
from snapmart.sources.warehouse import publish_table
from snapmart.tables import (
    DETAIL_LOG,
    PLAN_LOG,
    PROGRAMMES,
    STATES,
    UNIT_LOG,
)
from tests.support.answers import make_fetch_time, night, page
from tests.support.frames import (
    assert_same_rows,
    create_df,
    rows,
    settings,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("nothing_fits_a_broadcast")

EARLIER = datetime(2023, 5, 1)
LATER = datetime(2023, 6, 1)


@pytest.fixture
def written(monkeypatch):
    """Collect every result that goes into a table or into scratch space."""
    results = []

    def noting_writer(result):
        results.append(result)
        return compact_writer(result)

    for module in ("scratch", "warehouse"):
        monkeypatch.setattr(f"snapmart.sources.{module}.compact_writer", noting_writer)
    return results


def list_scanned_columns(*results):
    """List the columns of each file scan in the results' plans; one behind a shared shuffle counts once."""
    values = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(results[0].sparkSession, values):
        plans = "\n".join(
            result.select("*")._jdf.queryExecution().executedPlan().toString()
            for result in results
        )
    return [
        line.partition("ReadSchema: ")[2]
        for line in plans.splitlines()
        if "FileScan" in line
    ]


def test_a_night_without_late_rows_leaves_the_imported_history_unread(
    warehouse, tmp_path, written
):
    def landed(*days):
        return write_tables(
            tmp_path / str(len(days)),
            stg_work_programs=[(1, None, "[]", EARLIER)],
            stg_su_wp=[(7, None, "[]", EARLIER)],
            stg_up_detail=[(1, None, None, None, None, EARLIER)],
            landed_pages=[page(day, make_fetch_time(day), (1, [day])) for day in days],
            landed_units=[
                (
                    day,
                    date(2023, 10, day),
                    make_fetch_time(day),
                    f'[{{"id":7,"title":{day}}}]',
                )
                for day in days
            ],
            landed_plan_details=[
                (
                    day,
                    date(2023, 10, day),
                    1,
                    make_fetch_time(day),
                    f'{{"id":1,"laboriousness":{day}}}',
                )
                for day in days
            ],
        )

    refresh_histories(warehouse, landed(1))
    written.clear()
    refresh_histories(warehouse, landed(1, 2))

    opened = {
        file.rpartition("/")[0].removeprefix("file://")
        for result in written
        for file in result.inputFiles()
    }
    for log in (PLAN_LOG, UNIT_LOG, DETAIL_LOG):
        imported, _, tonight = warehouse.folders(log)
        assert tonight in opened and imported not in opened
        assert read_versions(warehouse, log).count() == 3


def test_both_trend_cards_come_from_one_scan_of_the_programmes(
    spark, warehouse, written
):
    listings = [
        (1, 1, "old", EARLIER),
        (1, 1, "", LATER),
        (1, 2, None, LATER),
        (2, 1, " ", None),
        (2, 1, " ", LATER),
    ]
    listings += [
        (3, 1, None, EARLIER),
        (3, None, "new", LATER),
        (None, 1, "", LATER),
        (None, 1, "😀", LATER),
    ]
    programmes = [
        (key, "c", "t", state, 7, text, moment)
        for key, state, text, moment in listings * 2
    ]
    publish_table(warehouse, PROGRAMMES, create_df(spark, PROGRAMMES, programmes))
    publish_table(
        warehouse,
        STATES,
        create_df(spark, STATES, [(1, "AC", "approved"), (2, "WK", "in work")]),
    )
    written.clear()
    publish_cards(warehouse)

    approved, annotated = (
        [line[1:4] for line in rows(warehouse.read(card).filter("grain = 'day'"))]
        for card in (APPROVED_CARD, ANNOTATION_CARD)
    )
    assert_same_rows(
        approved, [("2023-05-01", 1, 1), ("2023-06-01", 3, 2), (None, 4, 3)]
    )
    assert_same_rows(annotated, [("2023-06-01", 3, 2), (None, 4, 3)])
    files = set(warehouse.read(PROGRAMMES).inputFiles())
    assert (
        len(
            list_scanned_columns(
                *(result for result in written if files & set(result.inputFiles()))
            )
        )
        == 1
    )


def test_the_mart_layer_searches_the_plan_log_for_latest_listings_once(
    warehouse, tmp_path, written
):
    def version(plan, moment, *listings):
        members = ("id", "status", "description", "discipline_code")
        return (
            plan,
            None,
            json.dumps(
                [dict(zip(members, listed, strict=True)) for listed in listings]
            ),
            moment,
        )

    def unit(number, *listings):
        listed = [
            {"id": key, "discipline_code": code, "editors": [{"id": 5}]}
            for key, code in listings
        ]
        return number, None, json.dumps(listed), None

    plans = [
        version(
            1,
            EARLIER,
            (10, "WK", "old", "a"),
            (11, "AC", "old", "a"),
            (None, "AC", "no id", "a"),
        ),
        version(1, LATER, (10, "AC", "ab", "a"), (11, None, None, "b")),
        version(2, LATER, (10, "AC", "aa", "b"), (11, None, "", None)),
        version(3, None, (10, "WK", None, "b"), (12, "AC", " ", "b")),
        (4, None, None, LATER),
    ]
    units = [unit(7, (10, "a"), (11, None), (13, "a")), unit(8, (12, "b"))]
    folder = write_tables(tmp_path, stg_work_programs=plans * 2, stg_su_wp=units * 2)
    layer.publish_marts(warehouse, folder, grains=["day"])

    def figures(table, *labels):
        return rows(
            warehouse.read(table), *labels, "programmes", "approved", "annotated"
        )

    assert figures(layer.PROGRAMMES_BY_EDITOR, "editor_id", "assigned") == [
        (5, 4, 3, 2, 2)
    ]
    assert_same_rows(
        figures(layer.EDITOR_TREND, "time_interval"),
        [("2023-06-01", 2, 1, 1), (None, 3, 2, 2)],
    )
    assert_same_rows(
        figures(layer.UNIT_TREND, "unit_id", "time_interval"),
        [(7, "2023-06-01", 1, 1, 1), (None, "2023-06-01", 1, 0, 0), (8, None, 1, 1, 1)],
    )

    (from_logs,) = (
        result
        for result in written
        if result.columns == list(layer.PROGRAMME_MART.columns)
    )
    mart = set(warehouse.read(layer.PROGRAMME_MART).inputFiles())
    readers = [
        set(result.inputFiles())
        for result in written
        if mart <= set(result.inputFiles())
    ]
    assert len(readers) == 3 and all(
        files.isdisjoint(from_logs.inputFiles()) for files in readers
    )
