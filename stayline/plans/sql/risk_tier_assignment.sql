-- with: lifecycle, score_base
SELECT prediction_id, churn_probability, risk_tier FROM tiered
