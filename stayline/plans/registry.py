"""Catalogue of the library's jobs by name, for the command line and the tests."""

from __future__ import annotations

from stayline.plans import history_jobs as H
from stayline.plans import lifecycle_jobs as L
from stayline.plans import sample_jobs as S
from stayline.plans import score_jobs as R
from stayline.plans import warehouse_jobs as W

JOBS = {
    "classified_contracts": L.classified_contracts,
    "membership_spells": L.membership_spells,
    "spell_outcomes": L.spell_outcomes,
    "monthly_churn_rate": L.monthly_churn_rate,
    "segment_distribution": L.segment_distribution,
    "contract_reconciliation": L.contract_reconciliation,
    "evidence_only_contracts": L.evidence_only_contracts,
    "multi_segment_contracts": L.multi_segment_contracts,
    "effective_end_violations": L.effective_end_violations,
    "spell_summary": L.spell_summary,
    "contract_spell_integrity": L.contract_spell_integrity,
    "multi_segment_spells": L.multi_segment_spells,
    "overlapping_spells": L.overlapping_spells,
    "event_distribution": L.event_distribution,
    "spell_event_integrity": L.spell_event_integrity,
    "monthly_churns": L.monthly_churns,
    "migration_flows": L.migration_flows,
    "churn_drilldown": L.churn_drilldown,
    "top_plan_names": L.top_plan_names,
    "sample_size_estimate": L.sample_size_estimate,
    "approx_spell_quantiles": L.approx_spell_quantiles,
    "data_freshness": L.data_freshness,
    "warehouse_build": W.warehouse_build,
    "member_spell_metrics": W.member_spell_metrics,
    "member_revenue_metrics": W.member_revenue_metrics,
    "member_age_bands": W.member_age_bands,
    "branch_kpi_summary": W.branch_kpi_summary,
    "inactivity_alerts": W.inactivity_alerts,
    "status_crosscheck": W.status_crosscheck,
    "active_members_by_branch": W.active_members_by_branch,
    "receivable_coverage": W.receivable_coverage,
    "kpi_null_profile": W.kpi_null_profile,
    "absence_buckets": W.absence_buckets,
    "visit_coverage": W.visit_coverage,
    "entry_type_profile": W.entry_type_profile,
    "top_block_reasons": W.top_block_reasons,
    "calendar_gaps": W.calendar_gaps,
    "hourly_visits": W.hourly_visits,
    "approx_branch_visitors": W.approx_branch_visitors,
    "training_sample_build": S.training_sample_build,
    "sample_visit_features": S.sample_visit_features,
    "sample_visit_habits": S.sample_visit_habits,
    "sample_tenure_features": S.sample_tenure_features,
    "sample_payment_features": S.sample_payment_features,
    "sample_context_features": S.sample_context_features,
    "sample_distribution": S.sample_distribution,
    "feature_completeness": S.feature_completeness,
    "horizon_activity": S.horizon_activity,
    "future_sample_count": S.future_sample_count,
    "leakage_checks": S.leakage_checks,
    "walk_forward_folds": S.walk_forward_folds,
    "holdout_split": S.holdout_split,
    "class_weights": S.class_weights,
    "adaptive_folds": S.adaptive_folds,
    "branch_baselines": S.branch_baselines,
    "feature_drift": S.feature_drift,
    "score_average_precision": R.score_average_precision,
    "score_roc_auc": R.score_roc_auc,
    "score_brier": R.score_brier,
    "precision_top_fraction": R.precision_top_fraction,
    "reliability_table": R.reliability_table,
    "threshold_sweep": R.threshold_sweep,
    "risk_tier_assignment": R.risk_tier_assignment,
    "playbook_assignment": R.playbook_assignment,
    "playbook_steps": R.playbook_steps,
    "scoring_summary": R.scoring_summary,
    "shadow_comparison": R.shadow_comparison,
    "risk_worklist": R.risk_worklist,
    "outcome_verification": R.outcome_verification,
    "monthly_outcome_report": R.monthly_outcome_report,
    "concept_drift": R.concept_drift,
    "hit_rate_by_tier": R.hit_rate_by_tier,
    "model_health_check": R.model_health_check,
    "execution_log_ingest": R.execution_log_ingest,
    "raw_input_load": R.raw_input_load,
    "scoring_population": R.scoring_population,
    "churn_type_assignment": R.churn_type_assignment,
    "null_rate_gate": R.null_rate_gate,
    "scoring_day_drift": R.scoring_day_drift,
    "contract_history": H.contract_history,
    "contract_feed_gaps": H.contract_feed_gaps,
    "scoring_backtest": H.scoring_backtest,
    "monthly_member_flow": H.monthly_member_flow,
    "cohort_retention_curve": H.cohort_retention_curve,
    "branch_transfer_visits": H.branch_transfer_visits,
    "playbook_effectiveness": H.playbook_effectiveness,
    "default_periods": H.default_periods,
}
