-- Shared CTEs: verified scores with their churn label, tiers and contacts (needs lifecycle).
verified AS (
    SELECT h.*, CAST(EXISTS (SELECT 1 FROM outcomes o WHERE o.member_id = h.member_id AND o.segmento = 'REGULAR'
                        AND o.evento = 'CHURN' AND o.churn_confirmed_date > h.score_date
                        AND o.churn_confirmed_date <= h.score_date + 60) AS INTEGER) AS y
    FROM score_history h WHERE h.score_date <= DATE '2026-01-11'
),
tiered AS (
    SELECT *, CASE WHEN churn_probability >= 0.70 THEN 'HIGH' WHEN churn_probability >= 0.40 THEN 'MEDIUM'
                   ELSE 'LOW' END AS risk_tier
    FROM score_history
),
contacts AS (
    SELECT DISTINCT member_id, prediction_date AS score_date FROM executions WHERE prediction_date IS NOT NULL
),
version_last AS (
    SELECT model_version, max(score_date) AS last_day FROM score_history GROUP BY model_version
),
latest_tier AS (
    SELECT t.model_version, t.member_id, t.risk_tier AS latest_tier FROM (
        SELECT tiered.*, row_number() OVER (PARTITION BY tiered.model_version, member_id
                                            ORDER BY scored_at DESC, prediction_id DESC) AS rn
        FROM tiered JOIN version_last v ON v.model_version = tiered.model_version AND tiered.score_date = v.last_day) t
    WHERE rn = 1
),
labelled AS (
    SELECT t.*,
           EXISTS (SELECT 1 FROM outcomes o WHERE o.member_id = t.member_id AND o.segmento = 'REGULAR'
                   AND o.evento = 'CHURN' AND o.churn_confirmed_date > t.score_date
                   AND o.churn_confirmed_date <= t.score_date + 60) AS actual_churned,
           EXISTS (SELECT 1 FROM contacts c WHERE c.member_id = t.member_id AND c.score_date = t.score_date) AS contacted,
           lt.latest_tier
    FROM tiered t LEFT JOIN latest_tier lt ON lt.model_version = t.model_version AND lt.member_id = t.member_id
),
categorized AS (
    SELECT *,
           CASE WHEN risk_tier IN ('HIGH', 'MEDIUM') AND actual_churned THEN 'TRUE_POSITIVE'
                WHEN risk_tier IN ('HIGH', 'MEDIUM') AND contacted THEN 'RECOVERED'
                WHEN risk_tier IN ('HIGH', 'MEDIUM') THEN 'FALSE_POSITIVE'
                WHEN actual_churned THEN 'FALSE_NEGATIVE' ELSE 'TRUE_NEGATIVE' END AS outcome_category,
           CASE WHEN latest_tier IS NULL THEN 'CHURNED'
                WHEN (CASE latest_tier WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 1 ELSE 0 END)
                   < (CASE risk_tier WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 1 ELSE 0 END) THEN 'IMPROVED'
                WHEN (CASE latest_tier WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 1 ELSE 0 END)
                   > (CASE risk_tier WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 1 ELSE 0 END) THEN 'WORSENED'
                ELSE 'STABLE' END AS tier_movement
    FROM labelled
)
