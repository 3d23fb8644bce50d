-- with: lifecycle, score_base
, r AS (SELECT v.*, CASE WHEN churn_probability >= 0.70 THEN 'HIGH' WHEN churn_probability >= 0.40 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier,
               EXISTS (SELECT 1 FROM contacts c WHERE c.member_id = v.member_id AND c.score_date = v.score_date) AS contacted
        FROM verified v WHERE score_date >= DATE '2025-11-10' AND score_date < DATE '2026-02-10')
SELECT risk_tier, count(*) AS total, count(*) FILTER (WHERE y = 1) AS churned,
       count(*) FILTER (WHERE y = 0 AND contacted) AS recovered,
       (count(*) FILTER (WHERE y = 1) + count(*) FILTER (WHERE y = 0 AND contacted)) / count(*) AS hit_rate
FROM r GROUP BY risk_tier
