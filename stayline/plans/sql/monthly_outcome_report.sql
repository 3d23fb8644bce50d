-- with: lifecycle, score_base
, f AS (SELECT * FROM (SELECT *, date_trunc('month', score_date) AS m,
                              row_number() OVER (PARTITION BY member_id, date_trunc('month', score_date)
                                                 ORDER BY score_date, scored_at, prediction_id) AS rn
                       FROM categorized) WHERE rn = 1 AND score_date <= DATE '2026-01-11')
SELECT branch_id, CAST(m AS DATE) AS month, risk_tier, count(*) AS total,
       count(*) FILTER (WHERE actual_churned) AS churned,
       count(*) FILTER (WHERE outcome_category = 'TRUE_POSITIVE') AS true_positive,
       count(*) FILTER (WHERE outcome_category = 'FALSE_POSITIVE') AS false_positive,
       count(*) FILTER (WHERE outcome_category = 'RECOVERED') AS recovered,
       count(*) FILTER (WHERE outcome_category = 'FALSE_NEGATIVE') AS false_negative,
       count(*) FILTER (WHERE outcome_category = 'TRUE_NEGATIVE') AS true_negative,
       count(*) FILTER (WHERE tier_movement = 'IMPROVED') AS improved,
       count(*) FILTER (WHERE tier_movement = 'WORSENED') AS worsened,
       count(*) FILTER (WHERE tier_movement = 'STABLE') AS stable,
       CAST(CAST((2 * (count(*) FILTER (WHERE actual_churned) + count(*) FILTER (WHERE outcome_category = 'RECOVERED')) * 1000 + count(*))
                 // (2 * count(*)) AS DECIMAL(18, 1)) * 0.1 AS DECIMAL(5, 1)) AS success_pct
FROM f GROUP BY ALL
