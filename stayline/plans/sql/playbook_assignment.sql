-- with: lifecycle, score_base
, a AS (SELECT prediction_id, risk_tier, churn_type,
               CASE WHEN risk_tier = 'HIGH' AND churn_type IN ('BEHAVIORAL', 'FINANCIAL', 'FULL') THEN 'PB_HIGH_' || churn_type
                    WHEN risk_tier = 'MEDIUM' AND churn_type IN ('BEHAVIORAL', 'FINANCIAL') THEN 'PB_MEDIUM_' || churn_type
                    WHEN risk_tier IN ('HIGH', 'MEDIUM') AND churn_type = 'DEFAULT' THEN 'PB_' || risk_tier || '_FINANCIAL'
                    ELSE 'PB_LOW_ACTIVE' END AS playbook_id
        FROM tiered)
SELECT a.*, p.priority FROM a LEFT JOIN playbooks p USING (playbook_id)
