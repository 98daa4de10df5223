from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col
from snapmart.operators.constraints import ConstraintViolation
from snapmart.plans.detail.migration import retype_column
from snapmart.sources import warehouse as warehouses
from snapmart.sources.scratch import ScratchDirectory, new_scratch_path
from snapmart.sources.upserts import UpsertTable
from snapmart.sources.warehouse import (
    ConcurrentWriteError,
    Warehouse,
    append_to_table,
    publish_table,
    read_table,
)
from snapmart.tables import Table
from tests.support.frames import assert_same_rows, create_df, rows

NOTES = Table("notes", {"id": "int", "text": "string"})
NAMES = Table("names", NOTES.columns, unique=("id",), max_lengths={"text": 3})


def append(warehouse, *records):
    append_to_table(warehouse, NOTES, create_df(warehouse.spark, NOTES, records))


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    assert warehouse.read(NOTES).dtypes == [("id", "int"), ("text", "string")]
    assert rows(warehouse.read(NOTES)) == []


def test_columns_are_matched_by_name(spark, warehouse):
    published_df = publish_table(
        warehouse,
        NOTES,
        spark.createDataFrame([("a", 0, 1)], "text string, other int, id long"),
    )
    assert rows(published_df) == [(1, "a")]


def test_reads_have_snapshot_isolation(spark, warehouse):
    append(warehouse, (1, "a"))
    append(warehouse, (2, "b"))
    snapshot_df = warehouse.read(NOTES)
    old_folders = warehouse.folders(NOTES)
    publish_table(warehouse, NOTES, create_df(spark, NOTES, [(3, "c")]))
    assert_same_rows(rows(snapshot_df), [(1, "a"), (2, "b")])
    assert rows(read_table(spark, warehouse.root, NOTES)) == [(3, "c")]
    assert warehouse.superseded_folders() == old_folders


def test_job_interrupted_after_write_is_not_committed(spark, warehouse):
    append(warehouse, (1, "a"))
    with pytest.raises(KeyboardInterrupt), warehouse.job("reload", "tonight") as job:
        job.replace(NOTES, create_df(spark, NOTES, [(2, "b")])).result()
        raise KeyboardInterrupt
    restarted_warehouse = Warehouse(spark, warehouse.root)
    assert not restarted_warehouse.has_finished("reload", "tonight")
    assert rows(restarted_warehouse.read(NOTES)) == [(1, "a")]


@pytest.mark.parametrize(
    ("tuples", "problem"),
    [
        ([(1, "a"), (1, "b")], "repeated_key"),
        ([(1, "😀😀😀"), (2, "four")], "text_too_long"),
    ],
)
def test_constraint_violation_aborts_all_writes_in_job(
    spark, warehouse, tuples, problem
):
    with pytest.raises(ConstraintViolation, match=problem), warehouse.job(
        "both"
    ) as job:
        job.append(NOTES, create_df(spark, NOTES, tuples))
        job.replace(NAMES, create_df(spark, NAMES, tuples))
    assert not warehouse.holds(NOTES) and not warehouse.holds(NAMES)


def test_concurrent_jobs_do_not_overwrite_job_records(spark, warehouse):
    with warehouse.job("slow") as job:
        job.replace(NAMES, create_df(spark, NAMES, [(1, "a")]))
        append(Warehouse(spark, warehouse.root), (2, "b"))
    assert [record.job for record in Warehouse(spark, warehouse.root).records()] == [
        "append_notes",
        "slow",
    ]


def test_overwrite_is_rejected_after_concurrent_append(spark, warehouse):
    append(warehouse, (1, "a"))
    with pytest.raises(ConcurrentWriteError), warehouse.job("rewrite") as job:
        job.replace(NOTES, warehouse.read(NOTES))
        append(Warehouse(spark, warehouse.root), (2, "b"))
    assert_same_rows(rows(warehouse.read(NOTES)), [(1, "a"), (2, "b")])


def test_long_job_history_is_read_in_bundles(spark, warehouse, monkeypatch):
    for run_id in range(2 * warehouses.BUNDLE_SIZE + 3):
        with warehouse.job("nightly", str(run_id)):
            pass
    read_text_spy = Mock(wraps=warehouses.read_text)
    monkeypatch.setattr(warehouses, "read_text", read_text_spy)
    assert Warehouse(spark, warehouse.root).records() == warehouse.records()
    assert read_text_spy.call_count < 10


def test_unread_returns_new_rows_after_append_and_all_rows_after_overwrite(
    spark, warehouse
):
    def consume():
        with warehouse.job("consumer") as job:
            return rows(job.unread(NOTES))

    append(warehouse, (1, "a"))
    assert consume() == [(1, "a")]
    append(warehouse, (2, "b"))
    assert consume() == [(2, "b")]
    assert consume() == []
    publish_table(warehouse, NOTES, warehouse.read(NOTES))
    assert_same_rows(consume(), [(1, "a"), (2, "b")])


def test_upsert_table_compacts_superseded_rows(spark, warehouse):
    notes_table = UpsertTable(NOTES, keys=("id",), order=("text",), max_folders=2)
    for batch in ([(1, "b"), (2, "a")], [(1, "d")], [(1, "c")], [(3, "a")]):
        with warehouse.job("upsert") as job:
            notes_table.upsert(job, create_df(spark, NOTES, batch))
    assert_same_rows(rows(notes_table.read(warehouse)), [(1, "d"), (2, "a"), (3, "a")])
    assert len(warehouse.folders(NOTES)) == 2


def test_retyped_column_accepts_values_of_new_type(spark, warehouse):
    append(warehouse, (7, "a"), (None, "b"))
    retyped_table = retype_column(warehouse, NOTES, "id", "string")
    result_df = append_to_table(
        warehouse, retyped_table, create_df(spark, retyped_table, [("D-007", "c")])
    )
    assert_same_rows(rows(result_df), [("7", "a"), (None, "b"), ("D-007", "c")])


def test_retype_column_rejects_lossy_cast(warehouse):
    append(warehouse, (1, "12"), (2, "a"))
    with pytest.raises(ConstraintViolation):
        retype_column(warehouse, NOTES, "text", "int")
    assert warehouse.read(NOTES).filter(col("text") == "a").count() == 1


def test_scratch_cleanup_removes_only_its_own_directory(spark):
    retained_df = ScratchDirectory(spark).save(spark.range(1))
    with ScratchDirectory(spark) as scratch:
        scratch_file = Path(
            scratch.save(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists()
    assert not scratch_file.exists()
    assert rows(retained_df) == [(0,)]


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_spark).startswith("hdfs:///shared/snapmart-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}))
