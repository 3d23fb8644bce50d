-- with: lifecycle, score_base
, r AS (SELECT * FROM verified WHERE score_date >= DATE '2025-11-10' AND score_date < DATE '2026-02-10'),
g AS (SELECT CAST(date_trunc('month', score_date) AS DATE) AS month, count(*) AS n,
             avg(CAST(churn_probability AS DOUBLE)) AS mean_probability, avg(CAST(y AS DOUBLE)) AS actual_rate
      FROM r GROUP BY ALL)
SELECT *, abs(mean_probability - actual_rate) / greatest(actual_rate, 0.01) AS relative_error,
       abs(mean_probability - actual_rate) / greatest(actual_rate, 0.01) > 0.30 AS warning
FROM g
