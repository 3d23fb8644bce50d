-- with: lifecycle, sample_base, feature_base
SELECT label_type, prediction_horizon, count(*) AS rows, count(DISTINCT member_id) AS members,
       CAST(CAST((2 * count(*) FILTER (WHERE churned_in_30d) * 10000 + count(*)) // (2 * count(*)) AS DECIMAL(18, 2)) * 0.01 AS DECIMAL(5, 2)) AS churn_pct
FROM spine GROUP BY label_type, prediction_horizon
