-- with: lifecycle, sample_base, feature_base
, t AS (SELECT count(*) FILTER (WHERE churned_in_30d) AS n_pos, count(*) FILTER (WHERE NOT churned_in_30d) AS n_neg
        FROM spine WHERE reference_date >= DATE '2024-03-01' AND reference_date < DATE '2025-07-01')
SELECT n_pos, n_neg, n_neg / greatest(n_pos, 1) AS pos_weight FROM t
