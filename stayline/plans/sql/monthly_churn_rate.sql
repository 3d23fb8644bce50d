-- with: lifecycle
, month_starts AS (
    SELECT CAST(m AS DATE) AS m FROM range(DATE '2025-01-01', DATE '2026-01-02', INTERVAL 1 MONTH) t(m)
),
active AS (
    SELECT s.branch_id, ms.m AS month, count(DISTINCT s.member_id) AS active
    FROM spells s JOIN month_starts ms ON s.spell_start < ms.m AND ms.m <= s.spell_end
    WHERE s.segmento = 'REGULAR'
    GROUP BY s.branch_id, ms.m
),
churns AS (
    SELECT branch_id, CAST(date_trunc('month', churn_confirmed_date) AS DATE) AS month, count(*) AS churns
    FROM outcomes WHERE segmento = 'REGULAR' AND evento = 'CHURN'
    GROUP BY ALL
),
rates AS (
    SELECT a.branch_id, a.month, a.active, coalesce(c.churns, 0) AS churns,
           CAST(CAST((2 * coalesce(c.churns, 0) * 10000 + a.active) // (2 * a.active) AS DECIMAL(18, 2)) * 0.01
                AS DECIMAL(7, 2)) AS churn_rate_pct
    FROM active a LEFT JOIN churns c USING (branch_id, month)
)
SELECT branch_id, month, active, churns, churn_rate_pct,
       CASE WHEN churn_rate_pct > 20 THEN 'HIGH' WHEN churn_rate_pct < 2 THEN 'LOW' ELSE 'OK' END AS flag
FROM rates
