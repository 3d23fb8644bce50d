-- with: lifecycle, score_base
, k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_version, member_id ORDER BY scored_at DESC, prediction_id DESC) AS rn
                       FROM tiered WHERE score_date = DATE '2026-02-09') WHERE rn = 1),
kp AS (SELECT *, CASE WHEN risk_tier = 'HIGH' AND churn_type IN ('BEHAVIORAL', 'FINANCIAL', 'FULL') THEN 'PB_HIGH_' || churn_type
                      WHEN risk_tier = 'MEDIUM' AND churn_type IN ('BEHAVIORAL', 'FINANCIAL') THEN 'PB_MEDIUM_' || churn_type
                      WHEN risk_tier IN ('HIGH', 'MEDIUM') AND churn_type = 'DEFAULT' THEN 'PB_' || risk_tier || '_FINANCIAL'
                      ELSE 'PB_LOW_ACTIVE' END AS playbook_id FROM k),
l AS (SELECT model_version, 'risk_tier' AS dimension, risk_tier AS value FROM kp
      UNION ALL SELECT model_version, 'churn_type', churn_type FROM kp
      UNION ALL SELECT model_version, 'playbook_id', playbook_id FROM kp),
tot AS (SELECT model_version, count(*) AS n FROM kp GROUP BY model_version)
SELECT l.model_version, dimension, value, count(*) AS members, count(*) / any_value(tot.n) AS share
FROM l JOIN tot USING (model_version) GROUP BY l.model_version, dimension, value
