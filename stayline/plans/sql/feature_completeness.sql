-- with: lifecycle, sample_base, feature_base
, t AS (SELECT count(*) AS n,
           count(*) FILTER (WHERE days_since_last_checkin IS NULL) AS a,
           count(*) FILTER (WHERE checkin_trend IS NULL) AS b,
           count(*) FILTER (WHERE weekend_ratio IS NULL) AS c,
           count(*) FILTER (WHERE checkin_consistency IS NULL) AS d,
           count(*) FILTER (WHERE days_until_contract_end IS NULL) AS e,
           count(*) FILTER (WHERE days_since_last_payment IS NULL) AS f
    FROM samples),
l AS (SELECT n, unnest(['days_since_last_checkin', 'checkin_trend', 'weekend_ratio', 'checkin_consistency',
                        'days_until_contract_end', 'days_since_last_payment']) AS feature,
             unnest([a, b, c, d, e, f]) AS k FROM t)
SELECT feature, CASE WHEN n > 0 THEN CAST(CAST((2 * k * 10000 + n) // (2 * n) AS DECIMAL(18, 2)) * 0.01 AS DECIMAL(5, 2))
                     ELSE CAST(0 AS DECIMAL(5, 2)) END AS null_pct
FROM l
