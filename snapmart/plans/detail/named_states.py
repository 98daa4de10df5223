"""A state table with a unique key on name, although several codes map to the work-in-progress name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from snapmart.functions.measures import STATE_NAMES, state_name
from snapmart.operators.batches import quarter_batches
from snapmart.operators.latest import greatest_per_key, latest_per_key
from snapmart.plans.detail.builders import is_state_code
from snapmart.sources.scratch import ScratchDirectory
from snapmart.sources.warehouse import Warehouse, read_table
from snapmart.tables import PROGRAMME_LOG, Table

JOB = "upsert_named_states"

NAMED_STATES = Table(
    "dds_named_states",
    {
        "state_name": "string",
        "id": "int",
        "cop_state": "string",
        "batches": "bigint",
        "clashes": "bigint",
    },
    unique=("state_name",),
)


def upsert_named_states(warehouse: Warehouse, batch: str, versions: DataFrame) -> None:
    """Idempotently upsert a named batch of programme versions by state name.

    If several codes in the batch map to one name, the latest is kept and the conflict is counted
    instead of failing the load. A name's id is its position in `STATE_NAMES`, so it is stable.
    """
    if warehouse.has_finished(JOB, batch):
        return
    named_states = versions.filter(is_state_code()).select(
        state_name(col("status")).alias("state_name"),
        col("status").alias("cop_state"),
        "update_ts",
    )
    has_conflict = F.min("cop_state") != F.max("cop_state")
    latest_states = latest_per_key(
        named_states, "state_name", clashes=has_conflict.cast("bigint")
    ).drop("update_ts")
    incoming = latest_states.withColumns({"batches": lit(1), "arriving": lit(True)})
    existing = (
        warehouse.read(NAMED_STATES).drop("id").withColumn("arriving", lit(False))
    )
    merged = greatest_per_key(
        existing.unionByName(incoming),
        ["state_name"],
        ["arriving"],
        written=F.sum("batches"),
        clashed=F.sum("clashes"),
    )
    state_id = array_position(lit(list(STATE_NAMES.values())), col("state_name"))
    with warehouse.job(JOB, batch) as job:
        job.replace(
            NAMED_STATES,
            merged.withColumns(
                {"id": state_id, "batches": col("written"), "clashes": col("clashed")}
            ),
        )


def upsert_states_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Build the table of named states from the programme log, one quarter at a time."""
    warehouse = Warehouse(spark)
    versions = read_table(spark, folder, PROGRAMME_LOG).filter(
        col("update_ts").isNotNull()
    )
    with ScratchDirectory(spark) as scratch:
        for batch, (batch_versions,) in quarter_batches(
            scratch, versions.select("status", "update_ts")
        ).items():
            upsert_named_states(warehouse, batch, batch_versions)
    return warehouse.read(NAMED_STATES)
