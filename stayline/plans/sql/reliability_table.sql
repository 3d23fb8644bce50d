-- with: lifecycle, score_base
SELECT model_version, CAST(least(floor(churn_probability * 10) + 1, 10) AS INTEGER) AS bin, count(*) AS n,
       avg(CAST(churn_probability AS DOUBLE)) AS mean_probability, avg(CAST(y AS DOUBLE)) AS observed_rate
FROM verified GROUP BY ALL
