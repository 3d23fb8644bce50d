-- with: lifecycle, score_base
, c AS (
    SELECT model_version, churn_probability, y,
           sum(y) OVER (PARTITION BY model_version ORDER BY churn_probability DESC) AS cum_pos,
           count(*) OVER (PARTITION BY model_version ORDER BY churn_probability DESC) AS cum_n,
           sum(y) OVER (PARTITION BY model_version) AS p
    FROM verified
),
per_score AS (
    SELECT model_version, churn_probability, any_value(cum_pos) AS cum_pos, any_value(cum_n) AS cum_n,
           sum(y) AS pos, any_value(p) AS p
    FROM c GROUP BY model_version, churn_probability
)
SELECT v.model_version, v.n_rows,
       CASE WHEN max(ps.p) > 0 THEN sum(ps.cum_pos / ps.cum_n * ps.pos / ps.p) END AS average_precision
FROM (SELECT model_version, count(*) AS n_rows FROM verified GROUP BY model_version) v
JOIN per_score ps USING (model_version)
GROUP BY v.model_version, v.n_rows
