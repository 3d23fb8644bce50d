-- with: lifecycle, scoring_spine_base, feature_base
, t AS (SELECT count(*) AS n,
           count(*) FILTER (WHERE checkins_last_7d IS NULL) AS c1, count(*) FILTER (WHERE checkins_last_14d IS NULL) AS c2,
           count(*) FILTER (WHERE checkins_last_30d IS NULL) AS c3, count(*) FILTER (WHERE checkins_last_90d IS NULL) AS c4,
           count(*) FILTER (WHERE days_since_last_checkin IS NULL) AS c5, count(*) FILTER (WHERE checkin_trend IS NULL) AS c6,
           count(*) FILTER (WHERE avg_weekly_checkins_90d IS NULL) AS c7, count(*) FILTER (WHERE checkin_consistency IS NULL) AS c8,
           count(*) FILTER (WHERE weekend_ratio IS NULL) AS c9, count(*) FILTER (WHERE peak_hour_ratio IS NULL) AS c10,
           count(*) FILTER (WHERE days_until_contract_end IS NULL) AS c11, count(*) FILTER (WHERE days_since_last_payment IS NULL) AS c12,
           count(*) FILTER (WHERE payment_regularity IS NULL) AS c13, count(*) FILTER (WHERE tenure_days IS NULL) AS c14
    FROM samples),
l AS (SELECT n, unnest(['checkins_last_7d', 'checkins_last_14d', 'checkins_last_30d', 'checkins_last_90d',
                        'days_since_last_checkin', 'checkin_trend', 'avg_weekly_checkins_90d', 'checkin_consistency',
                        'weekend_ratio', 'peak_hour_ratio', 'days_until_contract_end', 'days_since_last_payment',
                        'payment_regularity', 'tenure_days']) AS feature,
             unnest([c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11, c12, c13, c14]) AS k,
             unnest([0.45, 0.45, 0.45, 0.45, 0.45, 0.45, 0.45, 0.45, 0.05, 0.05, 0.05, 0.05, 0.05, 0.05]) AS max_share
      FROM t)
SELECT feature, CASE WHEN n > 0 THEN k / n ELSE 0.0 END AS null_share, CAST(max_share AS DOUBLE) AS max_share,
       CASE WHEN n > 0 THEN k / n ELSE 0.0 END <= max_share AS passed
FROM l
