-- with: lifecycle, sample_base, feature_base
, t AS (SELECT avg(checkins_last_7d) FILTER (WHERE prediction_horizon = 'at_spell_end') AS pos_end_mean_7d,
               count(*) FILTER (WHERE reference_date > DATE '2026-02-10') AS future_samples,
               avg(checkins_last_7d) FILTER (WHERE is_defaulter) AS defaulter_mean_7d
        FROM samples)
SELECT pos_end_mean_7d, coalesce(pos_end_mean_7d > 3, false) AS pos_end_warning, future_samples,
       defaulter_mean_7d, future_samples > 0 AS failed FROM t
