-- with: lifecycle, sample_base, feature_base
SELECT branch_id, count(*) AS n_samples,
       coalesce(avg(days_since_last_checkin), 0) AS avg_days_since_last_checkin,
       coalesce(avg(checkins_last_30d), 0) AS avg_checkins_last_30d,
       coalesce(avg(avg_weekly_checkins_90d), 0) AS avg_weekly_checkins,
       coalesce(avg(CAST(avg_monthly_payment_90d AS DOUBLE)), 0) AS avg_monthly_payment,
       coalesce(avg(checkin_consistency), 0) AS avg_checkin_consistency
FROM samples WHERE label_type = 'ACTIVE' AND reference_date >= DATE '2026-02-10' - 90
GROUP BY branch_id
