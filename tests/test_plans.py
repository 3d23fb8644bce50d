"""Physical plans of the fact-level jobs stay distributed.

No Cartesian product, no row-at-a-time Python UDF, and no exchange into a
single partition (an unpartitioned window or sort over a fact table).
"""

import pytest

from stayline.plans import lifecycle_jobs, sample_jobs, score_jobs, warehouse_jobs

JOBS = [lifecycle_jobs.classified_contracts, lifecycle_jobs.membership_spells,
        lifecycle_jobs.spell_outcomes, lifecycle_jobs.monthly_churn_rate,
        warehouse_jobs.member_spell_metrics, warehouse_jobs.member_revenue_metrics,
        warehouse_jobs.visit_coverage, sample_jobs.sample_visit_features,
        sample_jobs.sample_visit_habits, sample_jobs.sample_tenure_features,
        sample_jobs.sample_payment_features, sample_jobs.sample_context_features,
        score_jobs.score_roc_auc, score_jobs.score_average_precision,
        score_jobs.monthly_outcome_report, score_jobs.risk_worklist,
        score_jobs.churn_type_assignment]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_stays_distributed(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_scans_read_only_needed_columns_and_push_filters(spark, sf0001):
    plan = _plan(lifecycle_jobs.classified_contracts(spark, sf0001))
    members_scan = [line for line in plan.splitlines() if "gympass_id" in line and "FileScan" in line]
    assert members_scan and all("email" not in line for line in members_scan)
    assert any("PushedFilters: [In(branch_id" in line for line in members_scan)
