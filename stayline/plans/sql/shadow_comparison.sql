-- with: lifecycle, score_base
, k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_version, member_id, score_date ORDER BY scored_at DESC, prediction_id DESC) AS rn
                       FROM tiered WHERE model_version IN ('v20251102_230947', 'v20260104_120301')) WHERE rn = 1),
p AS (SELECT a.member_id, a.score_date, a.churn_probability AS pa, b.churn_probability AS pb, a.risk_tier AS ta, b.risk_tier AS tb,
             CAST(EXISTS (SELECT 1 FROM outcomes o WHERE o.member_id = a.member_id AND o.segmento = 'REGULAR' AND o.evento = 'CHURN'
                     AND o.churn_confirmed_date > a.score_date AND o.churn_confirmed_date <= a.score_date + 60) AS DOUBLE) AS y
      FROM k a JOIN k b ON a.member_id = b.member_id AND a.score_date = b.score_date
      WHERE a.model_version = 'v20251102_230947' AND b.model_version = 'v20260104_120301')
SELECT count(*) AS pairs, avg(CASE WHEN ta = tb THEN 1.0 ELSE 0.0 END) AS tier_agreement,
       avg(abs(CAST(pa AS DOUBLE) - CAST(pb AS DOUBLE))) AS mean_abs_diff,
       count(*) FILTER (WHERE score_date <= DATE '2026-01-11') AS verified_pairs,
       avg(power(CAST(pa AS DOUBLE) - y, 2)) FILTER (WHERE score_date <= DATE '2026-01-11') AS brier_a,
       avg(power(CAST(pb AS DOUBLE) - y, 2)) FILTER (WHERE score_date <= DATE '2026-01-11') AS brier_b
FROM p
