-- with: lifecycle, score_base
, k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY score_date DESC, scored_at DESC, prediction_id DESC) AS rn
                       FROM tiered WHERE model_version <> 'v20260104_120301') WHERE rn = 1 AND risk_tier IN ('HIGH', 'MEDIUM')),
kp AS (SELECT *, CASE WHEN risk_tier = 'HIGH' AND churn_type IN ('BEHAVIORAL', 'FINANCIAL', 'FULL') THEN 'PB_HIGH_' || churn_type
                      WHEN risk_tier = 'MEDIUM' AND churn_type IN ('BEHAVIORAL', 'FINANCIAL') THEN 'PB_MEDIUM_' || churn_type
                      WHEN risk_tier IN ('HIGH', 'MEDIUM') AND churn_type = 'DEFAULT' THEN 'PB_' || risk_tier || '_FINANCIAL'
                      ELSE 'PB_LOW_ACTIVE' END AS playbook_id FROM k),
steps AS (SELECT playbook_id, min(a.type) AS first_step_type
          FROM (SELECT playbook_id, unnest(actions) AS a FROM playbooks) WHERE a.step = 1 GROUP BY playbook_id),
last_ev AS (SELECT member_id, first(evento ORDER BY spell_end DESC NULLS FIRST, segmento) AS ev FROM outcomes GROUP BY member_id)
SELECT kp.member_id, kp.branch_id, kp.score_date, kp.churn_probability, kp.risk_tier, kp.playbook_id, s.first_step_type,
       CASE WHEN le.ev = 'MIGRACAO' THEN 'MIGRADO' ELSE 'EM_RISCO' END AS member_state
FROM kp LEFT JOIN steps s USING (playbook_id) LEFT JOIN last_ev le USING (member_id)
