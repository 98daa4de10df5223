"""Tests for approximate aggregates and predictions against exact results and held-out data."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise
from math import ceil, floor
from statistics import mean

import pytest

from snapmart.plans.monitoring.disciplines import approx_distinct_disciplines
from snapmart.plans.monitoring.volume import (
    approx_frequent_programmes,
    approx_version_gap_quantiles,
)
from snapmart.plans.prediction import approval, forecast
from snapmart.sources.warehouse import read_table
from snapmart.tables import LOGS, MARKUP, PLAN_LOG, PROGRAMME_LOG, UNIT_LOG
from tests.support import models
from tests.support.frames import assert_same_rows, rows, read_stored_rows, write_tables


@pytest.fixture(params=["sample_folder", "awkward_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_disciplines_within_five_percent(spark, folder):
    codes_by_period = defaultdict(list)
    for _, code, *_, timestamp in models.extract_programme_listings(
        read_stored_rows(folder, PLAN_LOG)
    ):
        if code is not None and timestamp is not None:
            for period in (
                f"{timestamp:%Y-%m}",
                f"{timestamp.year}-Q{(timestamp.month + 2) // 3}",
                "all",
            ):
                codes_by_period[period].append(code)
    estimates = rows(approx_distinct_disciplines(spark, folder))
    assert sorted(row[:2] for row in estimates) == sorted(
        (period, len(codes)) for period, codes in codes_by_period.items()
    )
    for period, _, estimate in estimates:
        assert estimate == pytest.approx(len(set(codes_by_period[period])), rel=0.05)


def test_gap_quantiles_within_one_percent_rank_error(spark, folder):
    gaps = {}
    for log in LOGS:
        versions = sorted(
            {
                (row[0], row[-1])
                for row in read_stored_rows(folder, log)
                if None not in (row[0], row[-1])
            }
        )
        gaps[log.name] = sorted(
            (b[1] - a[1]).total_seconds() for a, b in pairwise(versions) if a[0] == b[0]
        )
    estimates = rows(approx_version_gap_quantiles(spark, folder))
    expected = [
        (name, percentile, len(exact))
        for name, exact in gaps.items()
        if exact
        for percentile in (25, 50, 90, 99)
    ]
    assert_same_rows([row[:3] for row in estimates], expected)
    for name, percentile, size, estimate in estimates:
        min_rank = max(floor((percentile - 1) * size / 100), 1)
        max_rank = ceil((percentile + 1) * size / 100)
        assert gaps[name][min_rank - 1] <= estimate <= gaps[name][max_rank - 1]


def test_frequent_programme_counts_are_exact(spark, folder):
    counts = Counter(
        key
        for key, *_ in models.extract_programme_listings(
            read_stored_rows(folder, PLAN_LOG)
        )
        if key is not None
    )
    expected = [
        (key, count, counts.total())
        for key, count in counts.items()
        if count >= 0.003 * counts.total()
    ]
    assert_same_rows(rows(approx_frequent_programmes(spark, folder)), expected)


def test_approval_scores_meet_auc_and_calibration_thresholds(
    spark, warehouse, sample_folder
):
    tables = (
        read_table(spark, sample_folder, table)
        for table in (PROGRAMME_LOG, MARKUP, UNIT_LOG)
    )
    approval.score_programmes(warehouse, *tables)
    scores = rows(warehouse.read(approval.SCORES), "approved", "score")
    positives, negatives = (
        [score for label, score in scores if label is target]
        for target in (True, False)
    )
    auc = mean((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
    positive_rate = len(positives) / len(scores)
    mean_score = mean(positives + negatives)

    assert auc >= 0.62
    assert mean_score == pytest.approx(positive_rate, abs=0.05)
    assert rows(warehouse.read(approval.QUALITY_METRICS))[0] == pytest.approx(
        (len(scores), positive_rate, mean_score, auc), abs=1e-3
    )


def test_out_of_fold_scores_have_no_label_leakage(spark, awkward_folder, tmp_path):
    log = read_stored_rows(awkward_folder, PROGRAMME_LOG)
    approved_ids = {row[0] for row in log if row[4] == "AC"}
    flipped_log = [
        (
            (*row[:4], "WK" if row[0] in approved_ids else "AC", row[5])
            if row[0] is not None and row[0] % 5 == 1
            else row
        )
        for row in log
    ]
    other_tables = {
        table.name: read_stored_rows(awkward_folder, table)
        for table in (MARKUP, UNIT_LOG)
    }
    before = sorted(rows(approval.approval_likelihood(spark, awkward_folder)))
    after = sorted(
        rows(
            approval.approval_likelihood(
                spark, write_tables(tmp_path, stg_wp_detail=flipped_log, **other_tables)
            )
        )
    )

    keys = sorted({row[0] for row in log} - {None})
    assert [row[:3] for row in before] == [
        (key, key % 5, key in approved_ids) for key in keys
    ]
    assert [row[3] for row in after if row[1] == 1] == pytest.approx(
        [row[3] for row in before if row[1] == 1]
    )
    assert [row[3] for row in after] != pytest.approx([row[3] for row in before])


@pytest.mark.parametrize("keys", [[], [1], [1, 2, 3]])
def test_programmes_are_scored_with_insufficient_training_data(spark, tmp_path, keys):
    folder = write_tables(
        tmp_path, stg_wp_detail=[(key, None, None, None, "AC", None) for key in keys]
    )
    scores = rows(approval.approval_likelihood(spark, folder), "score")
    assert len(scores) == len(keys) and all(0 < score < 1 for (score,) in scores)


def test_forecasts_are_valid_shares_for_next_academic_year_start(spark, folder):
    result = forecast.approved_share_forecast(spark, folder)
    forecasts = rows(result, "unit_id", "as_of", "target_date", "forecast_share")
    assert len({unit for unit, *_ in forecasts}) == len(forecasts)
    for _, as_of, target_date, share in forecasts:
        assert (target_date.month, target_date.day) == (9, 1) and 0 < (
            target_date - as_of
        ).days <= 366
        assert 0 <= share <= 1


def compute_approved_shares(folder, as_of_date):
    """Compute each unit's share of approved programmes at the end of `as_of_date` in pure Python."""
    versions = [
        row
        for row in read_stored_rows(folder, PROGRAMME_LOG)
        if row[0] is not None and row[5] is not None
    ]
    sorted_versions = sorted(
        versions, key=lambda row: models.nulls_lowest(row[5], row[4])
    )
    is_approved = {
        row[0]: row[4] == "AC" for row in sorted_versions if row[5].date() <= as_of_date
    }
    shares = {}
    for unit, (_, _, programmes_json, _) in models.get_latest_versions(
        read_stored_rows(folder, UNIT_LOG)
    ).items():
        keys = {
            models.as_integer(models.get_field(item, "id"))
            for item in models.items(models.try_parse_json(programmes_json))
        }
        if matched_keys := keys & is_approved.keys():
            shares[unit] = mean(is_approved[key] for key in matched_keys)
    return shares


@pytest.mark.parametrize("cut", [date(2023, 1, 1), date(2023, 3, 8), date(2023, 6, 4)])
def test_backtested_forecast_outperforms_naive_baseline(spark, sample_folder, cut):
    target_date = forecast.get_next_academic_year_start(cut)
    logs = (
        read_table(spark, sample_folder, table) for table in (PROGRAMME_LOG, UNIT_LOG)
    )
    forecasts = forecast.forecast_shares(
        forecast.build_weekly_history(*logs, cut), cut, target_date
    )
    baseline, predicted = (
        dict(rows(forecasts, "unit_id", name))
        for name in ("current_share", "forecast_share")
    )
    actual = compute_approved_shares(sample_folder, target_date)

    def sum_squared_errors(shares):
        return sum((share - actual[unit]) ** 2 for unit, share in shares.items())

    assert baseline == pytest.approx(compute_approved_shares(sample_folder, cut))
    assert sum_squared_errors(predicted) < sum_squared_errors(baseline)


def test_forecast_follows_trend_for_units_with_equal_counts(spark, tmp_path):
    start = datetime(2023, 5, 1)
    transitions = {1: ("WK", "AC"), 2: ("AC", "WK")}
    log, units = [], []
    for unit, (from_status, to_status) in transitions.items():
        keys = range(100 * unit, 100 * unit + 10)
        units.append((unit, None, json.dumps([{"id": key} for key in keys]), start))
        log += [(key, None, None, None, from_status, start) for key in keys]
        log += [
            (key, None, None, None, to_status, start + timedelta(weeks=week))
            for week, key in enumerate(keys[:5], 1)
        ]
    result = forecast.approved_share_forecast(
        spark, write_tables(tmp_path, stg_wp_detail=log, stg_su_wp=units)
    )
    rising, falling = sorted(
        rows(result, "unit_id", "programmes", "current_share", "forecast_share")
    )
    assert rising[1:3] == falling[1:3] == (10, 0.5)
    assert rising[3] > 0.5 > falling[3]
