-- with: lifecycle, sample_base, feature_base, drift_base, score_base
, d AS (SELECT count(*) FILTER (WHERE psi > 0.20) AS drift_alerts FROM out),
recent AS (SELECT v.*, CASE WHEN churn_probability >= 0.70 THEN 'HIGH' WHEN churn_probability >= 0.40 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier,
                  EXISTS (SELECT 1 FROM contacts c WHERE c.member_id = v.member_id AND c.score_date = v.score_date) AS contacted
           FROM verified v WHERE score_date >= DATE '2025-11-10' AND score_date < DATE '2026-02-10'),
h AS (SELECT risk_tier, (count(*) FILTER (WHERE y = 1) + count(*) FILTER (WHERE y = 0 AND contacted)) / count(*) AS hit_rate
      FROM recent GROUP BY risk_tier),
c AS (SELECT max(abs(mp - ar) / greatest(ar, 0.01)) AS max_calibration_error FROM (
          SELECT avg(CAST(churn_probability AS DOUBLE)) AS mp, avg(CAST(y AS DOUBLE)) AS ar
          FROM recent GROUP BY date_trunc('month', score_date))),
j AS (SELECT d.drift_alerts,
             (SELECT hit_rate FROM h WHERE risk_tier = 'HIGH') AS high_hit_rate,
             (SELECT hit_rate FROM h WHERE risk_tier = 'MEDIUM') AS medium_hit_rate,
             c.max_calibration_error
      FROM d, c)
SELECT DATE '2026-02-10' AS as_of, drift_alerts, high_hit_rate, medium_hit_rate, max_calibration_error,
       CASE WHEN drift_alerts > 0 OR coalesce(high_hit_rate < 0.5, false) OR coalesce(medium_hit_rate < 0.5, false)
            THEN 'RETRAIN_RECOMMENDED' ELSE 'HEALTHY' END AS status
FROM j
