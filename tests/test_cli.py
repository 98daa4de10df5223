import pytest

from snapmart import cli
from snapmart.catalogue import REPORTS
from snapmart.streaming.hourly import HOURLY_VERSIONS
from snapmart.tables import PLAN_LOG, PROGRAMMES
from tests.support.answers import make_fetch_time, page
from tests.support.frames import create_df, rows, write_table, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)


def test_list_prints_every_report_with_description(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(REPORTS)


def test_reports_and_sql_run_against_refreshed_warehouse(spark, warehouse, tmp_path):
    tables = write_tables(
        tmp_path / "landed",
        landed_pages=[page(1, make_fetch_time(1), (1, [10, 11]), ("draft", []))],
    )
    cli.main(["refresh", "--tables", tables, "--warehouse", warehouse.root])

    report_path = str(tmp_path / "card")
    result_path = str(tmp_path / "answer")
    cli.main(
        [
            "report",
            "annotation_share_trend",
            "--tables",
            warehouse.root,
            "--grains",
            "day",
            "--output",
            report_path,
        ]
    )
    assert rows(spark.read.parquet(report_path)) == [("day", "2023-10-01", 2, 0, 0.0)]

    for job in ("marts", "histories"):
        cli.main([job, "--warehouse", warehouse.root])
    statement = """
        SELECT reason,
            (SELECT count(*) FROM dds_wp) AS loaded,
            (SELECT programmes FROM cdm_plans) AS in_mart,
            (SELECT count(*) FROM stg_wp_detail_history) AS in_history
        FROM quarantine
    """
    cli.main(["sql", statement, "--warehouse", warehouse.root, "--output", result_path])
    assert rows(spark.read.parquet(result_path)) == [("id_not_integer", 2, 2, 2)]


def test_stream_processes_inbox_and_terminates(warehouse, tmp_path):
    write_table(
        tmp_path / "inbox" / "1.parquet",
        PLAN_LOG,
        [(1, None, None, make_fetch_time(1))],
    )
    cli.main(
        [
            "stream-hourly-versions",
            "--warehouse",
            warehouse.root,
            "--inbox",
            str(tmp_path / "inbox"),
        ]
    )
    assert rows(HOURLY_VERSIONS.read(warehouse), "versions") == [(1,)]


def test_rejects_unsupported_report_option(empty_folder):
    with pytest.raises(SystemExit, match="--grains"):
        cli.main(
            [
                "report",
                "verified_plan_share",
                "--tables",
                empty_folder,
                "--grains",
                "day",
            ]
        )


def test_merges_batches_and_migrates_legacy_column_type(spark, warehouse, tmp_path):
    tables = write_tables(
        tmp_path / "batch",
        stg_work_programs=[(1, None, '[{"id": 10}]', make_fetch_time(1))],
    )
    legacy_table = PROGRAMMES.with_columns(discipline_code="int")
    warehouse.create(
        legacy_table,
        create_df(spark, legacy_table, [(10, 7, None, None, None, None, None)]),
    )
    for command in (
        ["merge-programmes", "first", "--tables", tables],
        ["merge-history", PLAN_LOG.name, "first", "--tables", tables],
        ["retype", PROGRAMMES.name, "discipline_code", "--stored-as", "int"],
    ):
        cli.main([*command, "--warehouse", warehouse.root])

    statement = """
        SELECT dds_wp.discipline_code, (SELECT count(*) FROM stg_work_programs_intervals) AS intervals
        FROM dds_wp JOIN dds_wp_merged USING (wp_id)
    """
    cli.main(
        [
            "sql",
            statement,
            "--warehouse",
            warehouse.root,
            "--output",
            str(tmp_path / "answer"),
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "answer"))) == [("7", 1)]


def test_exports_documents_to_target_path(tmp_path):
    tables = write_tables(
        tmp_path, stg_su_wp=[(3, None, '[{"id": 11, "editors": [{"id": 5}]}]', None)]
    )
    cli.main(
        [
            "report",
            "export_editor_documents",
            "--tables",
            tables,
            "--target",
            str(tmp_path / "export"),
        ]
    )
    exported = "".join(
        file.read_text() for file in (tmp_path / "export").glob("part-*")
    )
    assert exported == '{"id":5,"units":[{"id":3,"programmes":[11]}]}\n'
