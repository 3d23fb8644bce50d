-- with: lifecycle, score_base
, r AS (SELECT model_version, y, row_number() OVER (PARTITION BY model_version ORDER BY churn_probability DESC, prediction_id) AS rn,
               count(*) OVER (PARTITION BY model_version) AS n FROM verified)
SELECT model_version, CAST(floor(0.2 * any_value(n)) AS BIGINT) AS k,
       CASE WHEN any_value(n) >= 5 THEN sum(y) FILTER (WHERE rn <= floor(0.2 * n)) / floor(0.2 * any_value(n)) END AS precision
FROM r GROUP BY model_version
