"""Registry of reports, keyed by name. Each takes `(spark, folder)` and returns a DataFrame."""

from __future__ import annotations

from snapmart.plans import nightly
from snapmart.plans.detail import feed, incremental, loads, lockstep, named_states
from snapmart.plans.history import (
    as_of,
    intervals,
    memberships,
    nightly_merge,
    review_flow,
)
from snapmart.plans.markup import audit, gaps, prerequisites
from snapmart.plans.marts import cards, current, export, layer, slices, trends
from snapmart.plans.monitoring import disciplines, volume
from snapmart.plans.prediction import approval, forecast
from snapmart.plans.quality import identity, keys, landed, stale, stored
from snapmart.plans.staging import capture, compaction, programmes

REPORTS = {
    report.__name__: report
    for report in (
        nightly.nightly_capture,
        nightly.load_detail_layer,
        nightly.nightly_dashboard_refresh,
        layer.load_mart_layer,
        nightly_merge.nightly_history_refresh,
        audit.audit_detail_markup,
        feed.detail_change_feed,
        capture.capture_plans,
        capture.capture_units,
        capture.capture_plan_details,
        programmes.capture_programme_details,
        compaction.compact_plan_log,
        loads.load_editors,
        loads.load_states,
        loads.load_plans,
        loads.load_programmes,
        loads.load_programme_editors,
        loads.load_programme_plans,
        incremental.incremental_programme_load,
        named_states.upsert_states_by_name,
        lockstep.lockstep_unnest,
        lockstep.lockstep_programme_plans,
        cards.verified_plan_share,
        cards.wrong_credit_load_share,
        cards.approved_share_trend,
        cards.annotation_share_trend,
        current.programme_mart,
        current.plan_mart,
        current.current_plan_versions,
        slices.plan_measures_by_level_and_year,
        slices.plan_measures_by_lead_unit,
        slices.measures_by_study_field,
        slices.programme_measures_by_level_and_year,
        slices.programme_measures_by_editor,
        trends.unit_share_trend,
        trends.level_share_trend,
        trends.study_field_share_trend,
        trends.lead_unit_share_trend,
        trends.editor_share_trend,
        export.export_editor_documents,
        intervals.plan_history_scd2,
        intervals.unit_history_scd2,
        intervals.programme_history_scd2,
        as_of.plan_cards_as_of,
        as_of.daily_shares_as_of,
        as_of.plan_versions_with_detail_as_of,
        memberships.plan_composition_changes,
        memberships.editor_assignment_periods,
        review_flow.status_transitions,
        review_flow.approval_lead_time,
        gaps.markup_gap_count,
        gaps.markup_gap_list,
        gaps.markup_gap_worklist,
        gaps.null_aware_status_exclusion,
        gaps.markup_emptiness_profile,
        prerequisites.plan_prerequisite_gaps,
        prerequisites.prerequisite_depth,
        landed.page_completeness,
        landed.plan_detail_coverage,
        landed.landed_schema_drift,
        landed.snapshot_origin_diff,
        landed.editor_upsert_conflicts,
        stored.payload_quarantine,
        stored.integer_field_rejects,
        stored.length_limit_violations,
        keys.unique_key_violations,
        keys.dangling_references,
        keys.discipline_code_fanout,
        stale.stale_programme_copies,
        identity.programme_identity_groups,
        identity.duplicate_editor_accounts,
        volume.capture_volume_daily,
        volume.approx_version_gap_quantiles,
        volume.approx_frequent_programmes,
        disciplines.approx_distinct_disciplines,
        approval.approval_likelihood,
        forecast.approved_share_forecast,
    )
}
