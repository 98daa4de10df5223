"""Ingest API responses that a fetcher saved as JSON files, in one `run_date=YYYY-MM-DD` partition per nightly run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    btrim,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode_outer,
    regexp_extract,
    when,
    xxhash64,
)

from snapmart.functions.clock import to_utc_ntz
from snapmart.functions.json_text import JSON_WHITESPACE, integer
from snapmart.sources.answers import classify_body_error, parse_page_summaries
from snapmart.sources.files import exists
from snapmart.sources.quarantine import get_quarantine_table, rejects
from snapmart.sources.warehouse import Warehouse
from snapmart.tables import LANDED_DETAILS, LANDED_PAGES, LANDED_UNITS, Table

LANDING_SUMMARY = Table(
    "landing_summary",
    {
        "run_date": "date",
        "documents": "bigint",
        "unreadable": "bigint",
        "records": "bigint",
        "plans": "bigint",
        "programme_entries": "bigint",
    },
)


def _extract_partition_value(column: str) -> Column:
    return regexp_extract("_metadata.file_path", f".*/{column}=([^/]*)/", 1)


def read_response_files(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read response files as rows of a landed table, one row per file.

    Request parameters come from the partition path, e.g. `run_date=2023-10-01/crawl_id=1/page_no=3/answer.json`.
    The file's modification time is used as the fetch time, and a hash of its path as the fetch id.
    """
    columns = {
        **{name: _extract_partition_value(name) for name in table.columns},
        "fetch_id": xxhash64("_metadata.file_path"),
        "fetched_utc": to_utc_ntz(col("_metadata.file_modification_time")),
        "body": col("value"),
    }
    return table.conform(
        spark.read.text(folder, wholetext=True, recursiveFileLookup=True).withColumns(
            columns
        )
    )


def import_answers(warehouse: Warehouse, landing: str, night: date) -> None:
    """Idempotently append a completed run's files under `<landing>/<table name>/` to the three landed tables.

    At least one of the three feeds must be present for the run date.
    """
    if warehouse.has_finished("import_answers", night.isoformat()):
        return
    spark = warehouse.spark
    tables = (LANDED_PAGES, LANDED_UNITS, LANDED_DETAILS)
    feeds = [(table, f"{landing}/{table.name}/run_date={night}") for table in tables]
    if not any(exists(spark, folder) for _, folder in feeds):
        raise FileNotFoundError(f"{landing} has no answers of {night}")
    with warehouse.job("import_answers", night.isoformat()) as job:
        for table, folder in feeds:
            job.append(
                table,
                (
                    read_response_files(spark, folder, table)
                    if exists(spark, folder)
                    else table.empty(spark)
                ),
            )


def read_page_documents(spark: SparkSession, landing: str) -> DataFrame:
    """Return one row per non-blank line of the page files, with its `run_date` partition, `body` and parsed `results`.

    The lines are read as text and parsed afterwards. Spark's JSON source would drop the document
    `[]` and turn any other top-level array into several rows, so documents couldn't be counted.
    """
    lines = spark.read.text(landing, recursiveFileLookup=True).select(
        _extract_partition_value("run_date").cast("date").alias("run_date"),
        col("value").alias("body"),
    )
    documents = lines.filter(btrim("body", lit(JSON_WHITESPACE)) != "")
    return parse_page_summaries(documents, ["id", "wp_in_academic_plan.id"])


def summarise_landing(warehouse: Warehouse, landing: str) -> DataFrame:
    """Count documents, records, plans and programme entries per run date, and quarantine unreadable documents."""
    is_unreadable = col("results").isNull()
    documents = read_page_documents(warehouse.spark, landing).withColumn(
        "body", when(is_unreadable, col("body"))
    )
    with warehouse.job("summarise_landing") as job:
        documents = job.share(documents)
        unreadable = documents.filter(is_unreadable).withColumns(
            {"fetch_id": lit(None), "update_ts": col("run_date")}
        )
        reason = classify_body_error(col("body"), "no_results_array")
        job.replace(
            get_quarantine_table(job.name),
            rejects(unreadable, LANDED_PAGES, "body", col("body"), reason),
        )

        records = documents.withColumn("unreadable", is_unreadable).select(
            "run_date",
            "unreadable",
            posexplode_outer("results").alias("index", "record"),
        )
        summary = records.groupBy("run_date").agg(
            count_if(coalesce("index", lit(0)) == 0).alias("documents"),
            count_if("unreadable").alias("unreadable"),
            count("index").alias("records"),
            count_distinct(integer(col("record.id"))).alias("plans"),
            F.sum(coalesce(array_size("record.wp_in_academic_plan"), lit(0))).alias(
                "programme_entries"
            ),
        )
        summary_write = job.replace(LANDING_SUMMARY, summary)
    return summary_write.result()
