-- with: lifecycle, sample_base, feature_base
SELECT count(*) FILTER (WHERE reference_date > DATE '2026-02-10') AS future_samples FROM spine
