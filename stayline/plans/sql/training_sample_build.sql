-- with: lifecycle, sample_base, feature_base
SELECT sample_id, member_id, reference_date, branch_id, prediction_horizon, days_to_event, churned_in_30d, label_type
FROM spine
