-- with: lifecycle, sample_base, feature_base, drift_base
SELECT feature, psi, baseline_mean, current_mean,
       CASE WHEN psi > 0.20 THEN 'ALERT' WHEN psi > 0.10 THEN 'WARNING' ELSE 'OK' END AS status
FROM out
