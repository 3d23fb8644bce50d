-- with: lifecycle, sample_base, feature_base
SELECT * FROM f_context
