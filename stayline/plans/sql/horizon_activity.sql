-- with: lifecycle, sample_base, feature_base
SELECT prediction_horizon, label_type, count(*) AS rows, avg(checkins_last_7d) AS mean_7d,
       avg(checkins_last_30d) AS mean_30d, avg(days_since_last_checkin) AS mean_days_since
FROM samples GROUP BY ALL
