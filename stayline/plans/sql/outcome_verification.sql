-- with: lifecycle, score_base
SELECT prediction_id, member_id, score_date, model_version, risk_tier, actual_churned, outcome_category, tier_movement,
       DATE '2026-02-10' AS outcome_verified_at
FROM categorized WHERE score_date BETWEEN DATE '2026-02-10' - 35 AND DATE '2026-02-10' - 30
