-- with: lifecycle, score_base
, pos AS (SELECT model_version, churn_probability AS p FROM verified WHERE y = 1),
neg AS (SELECT model_version, churn_probability AS p FROM verified WHERE y = 0),
pairs AS (
    SELECT pos.model_version, sum(CASE WHEN pos.p > neg.p THEN 1.0 WHEN pos.p = neg.p THEN 0.5 ELSE 0 END) AS s,
           count(*) AS n
    FROM pos JOIN neg USING (model_version) GROUP BY pos.model_version
)
SELECT v.model_version, pairs.s / pairs.n AS roc_auc
FROM (SELECT DISTINCT model_version FROM verified) v LEFT JOIN pairs USING (model_version)
