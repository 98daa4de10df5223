"""Spark session configuration for the CLI and tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streaming queries never drop late rows, so their state keeps growing and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Nightly runs, batches and passes repeat the same query plans; these two settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LARGE_TABLE_SETTINGS = {
    # Stored JSON compresses more than tenfold, so use smaller input partitions than the default 128 MB.
    "spark.sql.files.maxPartitionBytes": "64m",
    # Compression also makes file-based size estimates too low. Let AQE broadcast larger tables using runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
}

_SMALL_TABLE_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.ui.showConsoleProgress": "false",
}


def _create_builder() -> SparkSession.Builder:
    return SparkSession.builder.appName("snapmart").config(map=_COMMON_SETTINGS)


def get_session() -> SparkSession:
    """Return a session for warehouse jobs. The master and size settings passed to `spark-submit` take precedence."""
    spark = _create_builder().getOrCreate()
    submit_conf = spark.sparkContext.getConf()
    for name, value in _LARGE_TABLE_SETTINGS.items():
        spark.conf.set(name, submit_conf.get(name, value))
    return spark


def get_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session tuned for inputs of a few megabytes."""
    return (
        _create_builder()
        .master(f"local[{cores}]")
        .config(map={**_SMALL_TABLE_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
