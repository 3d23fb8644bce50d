-- with: lifecycle, score_base
, t AS (SELECT CAST(i * 5 AS DECIMAL(3, 0)) / 100 AS threshold FROM range(1, 20) r(i))
SELECT v.model_version, CAST(t.threshold AS DECIMAL(3, 2)) AS threshold,
       count(*) FILTER (WHERE v.churn_probability >= t.threshold) AS flagged,
       CASE WHEN count(*) FILTER (WHERE v.churn_probability >= t.threshold) > 0 THEN
            count(*) FILTER (WHERE v.churn_probability >= t.threshold AND v.y = 1) / count(*) FILTER (WHERE v.churn_probability >= t.threshold) END AS precision,
       CASE WHEN sum(v.y) > 0 THEN count(*) FILTER (WHERE v.churn_probability >= t.threshold AND v.y = 1) / sum(v.y) END AS recall
FROM verified v, t GROUP BY v.model_version, t.threshold
