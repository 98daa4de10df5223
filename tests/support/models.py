"""Row-by-row Python reference implementations of the nightly, batch and iterative jobs."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import timedelta

from snapmart.tables import LANDED_DETAILS, LANDED_PAGES, LANDED_UNITS, LOGS
from tests.support.frames import read_stored_rows

UTC_OFFSET = timedelta(hours=5)


def try_parse_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def get_field(value, name):
    return value.get(name) if isinstance(value, dict) else None


def items(value):
    return value if isinstance(value, list) else []


def spelled(value):
    return None if value is None else json.dumps(value)


def normalise_json(text):
    value = try_parse_json(text)
    return text if value is None else json.dumps(value)


def as_text(value):
    return value if isinstance(value, str) else spelled(value)


def as_integer(value, bits=64):
    if value is None or not re.fullmatch("-?[0-9]+", as_text(value)):
        return None
    return int(value) if -(2 ** (bits - 1)) <= int(value) < 2 ** (bits - 1) else None


def nulls_lowest(*values):
    return [(value is not None, value) for value in values]


def parse_plan_records(pages):
    """Yield (run date, fetch id, position, log row) for each plan record with a valid id."""
    for fetch_id, run_date, _, _, fetched_at, body in pages:
        for position, record in enumerate(
            items(get_field(try_parse_json(body), "results")), 1
        ):
            if (key := as_integer(get_field(record, "id"))) is not None:
                payloads = (
                    record.get("academic_plan_in_field_of_study"),
                    record.get("wp_in_academic_plan"),
                )
                yield run_date, fetch_id, position, (
                    key,
                    *map(spelled, payloads),
                    fetched_at + UTC_OFFSET,
                )


def parse_unit_records(unit_lists):
    for fetch_id, run_date, fetched_at, body in unit_lists:
        for position, record in enumerate(items(try_parse_json(body)), 1):
            if (key := as_integer(get_field(record, "id"))) is not None:
                values = (
                    as_text(record.get("title")),
                    spelled(record.get("work_programs")),
                )
                yield run_date, fetch_id, position, (
                    key,
                    *values,
                    fetched_at + UTC_OFFSET,
                )


def parse_detail_records(details, plan_log):
    known_plan_ids = {row[0] for row in plan_log}
    for fetch_id, run_date, plan_id, fetched_at, body in details:
        document = try_parse_json(body)
        study_field, on_check, workload, levels = (
            -1 if get_field(document, name) is None else document[name]
            for name in (
                "ap_isu_id",
                "on_check",
                "laboriousness",
                "academic_plan_in_field_of_study",
            )
        )
        values = (
            as_integer(get_field(document, "id")),
            as_integer(study_field),
            as_text(on_check),
            as_integer(workload, 32),
        )
        if plan_id in known_plan_ids and None not in values and len(values[2]) <= 20:
            yield run_date, fetch_id, 1, (
                *values,
                spelled(levels),
                fetched_at + UTC_OFFSET,
            )


def normalise_json_columns(rows, *positions):
    return [
        tuple(
            normalise_json(value) if index in positions else value
            for index, value in enumerate(row)
        )
        for row in rows
    ]


def capture(log, records):
    """Append changes to the log by run date; return (fetch id, position, log row, is new key) per appended row."""
    appended = []
    records = list(records)
    for run_date in sorted({record[0] for record in records}):
        versions_by_key = defaultdict(list)
        for row in log:
            versions_by_key[row[0]].append(row)
        for _, fetch_id, position, row in (
            record for record in records if record[0] == run_date
        ):
            stored_versions = versions_by_key[row[0]]
            latest_ts = max(
                (version[-1] for version in stored_versions),
                key=nulls_lowest,
                default=None,
            )
            if (*row[:-1], latest_ts) not in stored_versions:
                log.append(row)
                appended.append((fetch_id, position, row, not stored_versions))
    return appended


def get_latest_versions(versions):
    return {
        row[0]: row
        for row in sorted(versions, key=lambda row: nulls_lowest(row[-1], *row[1:-1]))
    }


def extract_programme_listings(plan_log):
    for _, _, payload, update_ts in plan_log:
        for element in items(try_parse_json(payload)):
            texts = (
                as_text(get_field(element, name))
                for name in ("discipline_code", "title", "description", "status")
            )
            yield as_integer(get_field(element, "id")), *texts, update_ts


def capture_programmes(plan_log, programme_log):
    listings = [
        (key, code and code[:20], title, description, status and status[:20], update_ts)
        for key, code, title, description, status, update_ts in extract_programme_listings(
            plan_log
        )
    ]
    latest_stored = get_latest_versions(programme_log)
    for key, row in get_latest_versions(listings).items():
        if row[:-1] != latest_stored.get(key, ())[:-1] and len(row[4] or "") <= 3:
            programme_log.append(row)


def read_initial_logs(folder):
    json_positions = [(1, 2), (2,), (4,), ()]
    return [
        normalise_json_columns(read_stored_rows(folder, log), *positions)
        for log, positions in zip(LOGS, json_positions, strict=True)
    ]


def nightly_capture(folder):
    """Return the growth report and the four logs after processing every run date."""
    plans, units, details, programmes = logs = read_initial_logs(folder)
    landed = [
        read_stored_rows(folder, table)
        for table in (LANDED_PAGES, LANDED_UNITS, LANDED_DETAILS)
    ]
    report = []
    for run_date in sorted(
        {response[1] for responses in landed for response in responses}
    ):
        pages, unit_lists, documents = (
            [response for response in responses if response[1] == run_date]
            for responses in landed
        )
        sizes = [len(log) for log in logs]
        capture(plans, parse_plan_records(pages))
        capture(units, parse_unit_records(unit_lists))
        capture(details, parse_detail_records(documents, plans))
        capture_programmes(plans, programmes)
        for table, log, size in zip(LOGS, logs, sizes, strict=True):
            report.append(
                (
                    run_date,
                    table.name,
                    size,
                    len(log) - size,
                    len(log),
                    len({row[0] for row in log} - {None}),
                )
            )
    return report, {table.name: log for table, log in zip(LOGS, logs, strict=True)}


def compute_prerequisite_depth(markup):
    required = defaultdict(set)
    taught = defaultdict(set)
    for key, _, prerequisites, outcomes in markup:
        if key is not None:
            for topics, text in ((required, prerequisites), (taught, outcomes)):
                topics[key] |= {
                    as_integer(get_field(topic, "id"))
                    for topic in items(try_parse_json(text))
                } - {None}
    all_taught = set().union(*taught.values())
    depths = {}
    for depth in range(1, len(required) + 1):
        covered = set().union(*(taught[key] for key in depths))
        depths |= {
            key: depth
            for key in required
            if key not in depths and required[key] & all_taught <= covered
        }
    return [
        (key, depths.get(key), len(topics), len(topics - all_taught))
        for key, topics in required.items()
    ]


def build_states_table(programme_log):
    state_names = {
        "AC": "одобрено",
        "AR": "архив",
        "EX": "на экспертизе",
        "RE": "на доработке",
    }
    batches_by_state = defaultdict(lambda: defaultdict(list))
    for *_, status, update_ts in programme_log:
        if update_ts is not None and status is not None and len(status) <= 2:
            batches_by_state[state_names.get(status, "в работе")][
                update_ts.year, (update_ts.month - 1) // 3
            ].append((update_ts, status))
    table = []
    for name, batches in batches_by_state.items():
        _, latest_status = max(batches[max(batches)])
        conflict_count = sum(
            len({status for _, status in batch}) > 1 for batch in batches.values()
        )
        table.append((name, latest_status, len(batches), conflict_count))
    return table
