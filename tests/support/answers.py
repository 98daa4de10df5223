"""Builders for landed API responses, and a warehouse that fails a job just before it is published."""

from __future__ import annotations

import json
from datetime import date, datetime

from snapmart.sources.warehouse import Warehouse


def make_fetch_time(day, hour=1, minute=0):
    return datetime(2023, 10, day, hour, minute)


def page(fetch_id, moment, *plans, body=None):
    """Build a landed page row from `(plan id, programme ids)` pairs, or from the given response body."""
    results = [
        {"id": plan_id, "wp_in_academic_plan": [{"id": wp_id} for wp_id in wp_ids]}
        for plan_id, wp_ids in plans
    ]
    return (
        fetch_id,
        moment.date(),
        1,
        1,
        moment,
        body or json.dumps({"count": len(results), "results": results}),
    )


def night(day):
    return date(2023, 10, day).isoformat()


class Stop(Exception):
    pass


class FailBeforePublishWarehouse(Warehouse):
    def __init__(self, warehouse, job, run=None):
        super().__init__(warehouse.spark, warehouse.root)
        self._stopped = (job, run)

    def publish(self, record):
        if (record.job, record.run) == self._stopped:
            raise Stop
        super().publish(record)
