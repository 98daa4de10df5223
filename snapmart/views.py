"""Expose warehouse tables as SQL views for dashboards and ad hoc queries."""

from __future__ import annotations

from snapmart.plans.detail.feed import feed_table
from snapmart.plans.detail.incremental import read_programmes
from snapmart.plans.history.intervals import history_table, intervals_table
from snapmart.plans.history.nightly_merge import read_versions
from snapmart.plans.markup.audit import MARKUP_FINDINGS
from snapmart.plans.marts.dashboard import CARDS
from snapmart.plans.marts.layer import MART_TABLES
from snapmart.sources.quarantine import read_quarantine
from snapmart.sources.warehouse import Warehouse, read_table
from snapmart.streaming.detail_matches import MATCHES
from snapmart.streaming.editors import LIVE_EDITORS
from snapmart.streaming.hourly import HOURLY_VERSIONS
from snapmart.streaming.programmes import CURRENT_PROGRAMMES
from snapmart.streaming.share_trend import SHARE_TREND
from snapmart.tables import DETAIL_TABLES, INTAKES, LOGS, MARKUP


def create_views(warehouse: Warehouse) -> None:
    """Register each table's current snapshot as a temp view of the same name, plus a combined quarantine view."""
    derived_tables = (*map(history_table, LOGS), *map(feed_table, DETAIL_TABLES))
    for table in (
        *LOGS,
        *DETAIL_TABLES,
        *derived_tables,
        *CARDS,
        *MART_TABLES,
        MARKUP_FINDINGS,
        SHARE_TREND,
    ):
        warehouse.read(table).createOrReplaceTempView(table.name)
    for table in (MARKUP, INTAKES):
        read_table(
            warehouse.spark, warehouse.root, table, missing_ok=True
        ).createOrReplaceTempView(table.name)
    for upsert_table in (
        LIVE_EDITORS,
        CURRENT_PROGRAMMES,
        HOURLY_VERSIONS,
        MATCHES,
        *map(intervals_table, LOGS),
    ):
        upsert_table.read(warehouse).createOrReplaceTempView(upsert_table.table.name)
    for log in LOGS:
        read_versions(warehouse, log).createOrReplaceTempView(f"{log.name}_versions")
    read_programmes(warehouse).createOrReplaceTempView("dds_wp_merged")
    read_quarantine(warehouse).createOrReplaceTempView("quarantine")
