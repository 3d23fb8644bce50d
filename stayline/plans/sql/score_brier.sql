-- with: lifecycle, score_base
SELECT model_version, avg(power(CAST(churn_probability AS DOUBLE) - y, 2)) AS brier FROM verified GROUP BY model_version
