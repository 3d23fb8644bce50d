-- with: lifecycle, score_base
, pop AS (SELECT DISTINCT member_id FROM contracts WHERE segmento = 'REGULAR' AND membership_status = 'active'),
f AS (
    SELECT p.member_id,
           DATE '2026-02-10' - (SELECT max(CAST(v.entry_date AS DATE)) FROM visits v WHERE v.member_id = p.member_id
                 AND CAST(v.entry_date AS DATE) BETWEEN DATE '2026-02-10' - 90 AND DATE '2026-02-10') AS dsl,
           (SELECT max(r.receiving_date) FROM receivables r WHERE r.member_id = p.member_id
                 AND r.status_conciliado = 'RECEBIDO' AND r.receiving_date <= DATE '2026-02-10') AS last_pay,
           EXISTS (SELECT 1 FROM receivables r WHERE r.member_id = p.member_id AND r.status_conciliado = 'EM ABERTO'
                 AND r.reference_date <= DATE '2026-02-10') AS has_open
    FROM pop p
),
t AS (
    SELECT f.*, coalesce((SELECT x.risk_tier FROM tiered x WHERE x.member_id = f.member_id
                          ORDER BY x.scored_at DESC, x.prediction_id DESC LIMIT 1), 'LOW') AS risk_tier,
           has_open AND coalesce(DATE '2026-02-10' - last_pay > 30, false) AS is_defaulter
    FROM f
)
SELECT member_id, risk_tier,
       CASE WHEN risk_tier = 'LOW' THEN 'NONE' WHEN is_defaulter THEN 'DEFAULT'
            WHEN (dsl IS NULL OR dsl >= 10) AND has_open THEN 'FULL'
            WHEN dsl IS NULL OR dsl >= 10 THEN 'BEHAVIORAL'
            WHEN has_open THEN 'FINANCIAL' ELSE 'NONE' END AS churn_type
FROM t
