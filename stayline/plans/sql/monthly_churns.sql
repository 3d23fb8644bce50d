-- with: lifecycle
SELECT CAST(date_trunc('month', churn_confirmed_date) AS DATE) AS month, count(*) AS churns,
       count(DISTINCT member_id) AS members, avg(duration_days) AS mean_duration_days
FROM outcomes WHERE segmento = 'REGULAR' AND evento = 'CHURN'
  AND churn_confirmed_date >= DATE '2025-01-01' AND churn_confirmed_date < DATE '2026-02-01'
GROUP BY 1
