-- with: lifecycle, sample_base, feature_base
, s AS (SELECT 'train' AS split, DATE '2024-03-01' AS a, DATE '2025-07-01' AS b
        UNION ALL SELECT 'test', DATE '2025-07-01', DATE '2026-01-01')
SELECT s.split, count(x.member_id) AS rows, count(x.member_id) FILTER (WHERE x.churned_in_30d) AS positives,
       CASE WHEN count(x.member_id) > 0 THEN count(x.member_id) FILTER (WHERE x.churned_in_30d) / count(x.member_id) END AS positive_rate
FROM s LEFT JOIN spine x ON x.reference_date >= s.a AND x.reference_date < s.b
GROUP BY s.split
