"""Tests that reports without a `.sql` file match their pure Python reference implementations."""

import pytest
from snapmart.plans.detail.named_states import upsert_states_by_name
from snapmart.plans.markup.prerequisites import prerequisite_depth
from snapmart.sql import load_duckdb_statements
from snapmart.tables import MARKUP, PROGRAMME_LOG
from tests.support import models
from tests.support.frames import assert_same_rows, rows, settings, read_stored_rows

STATEMENTS = load_duckdb_statements()


@pytest.fixture(params=["sample_folder", "awkward_folder", "empty_folder"])
def folder(request, spark):
    threshold = "-1" if request.param == "awkward_folder" else "10m"
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        yield request.getfixturevalue(request.param)


def _summarise_captured_records(records):
    for fetch_id, position, (*values, timestamp), is_new in records:
        programmes = models.try_parse_json(values[-1])
        yield fetch_id, position, *values, (
            len(programmes) if isinstance(programmes, list) else None
        ), is_new, timestamp


def test_upsert_states_by_name(spark, folder):
    states = rows(upsert_states_by_name(spark, folder))
    expected = models.build_states_table(read_stored_rows(folder, PROGRAMME_LOG))
    assert_same_rows([(name, *counts) for name, _, *counts in states], expected)
    assert len({state_id for _, state_id, *_ in states if state_id > 0}) == len(states)


def test_prerequisite_depth(spark, folder):
    assert_same_rows(
        rows(prerequisite_depth(spark, folder)),
        models.compute_prerequisite_depth(read_stored_rows(folder, MARKUP)),
    )
