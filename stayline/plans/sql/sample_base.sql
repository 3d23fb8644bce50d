-- Shared CTEs: the training spine (needs lifecycle).
month_grid AS (
    SELECT CAST(m AS DATE) AS r FROM range(DATE '2024-03-01', DATE '2026-01-12', INTERVAL 1 MONTH) t(m)
),
spine_candidates AS (
    SELECT o.member_id, o.branch_id, o.spell_start, o.spell_end - h.d AS reference_date,
           h.h AS prediction_horizon, CAST(h.d AS INTEGER) AS days_to_event,
           true AS churned_in_30d, 'CHURN' AS label_type, 0 AS rk, h.d AS hr
    FROM outcomes o,
         (VALUES ('at_spell_end', 0), ('15d_before', 15), ('30d_before', 30)) h(h, d)
    WHERE o.segmento = 'REGULAR' AND o.evento = 'CHURN' AND o.spell_end >= DATE '2024-03-01'
      AND (h.d = 0 OR o.spell_end - h.d >= o.spell_start)
    UNION ALL
    SELECT s.member_id, s.branch_id, s.spell_start, g.r, 'active_snapshot', CAST(NULL AS INTEGER),
           false, 'ACTIVE', 1, 0
    FROM spells s JOIN month_grid g ON s.spell_start <= g.r AND s.spell_end >= g.r + 30
    JOIN members m ON m.member_id = s.member_id
    WHERE s.segmento = 'REGULAR' AND CAST(m.register_date AS DATE) + 30 <= g.r
),
spine AS (
    SELECT CAST(member_id AS VARCHAR) || '_' || strftime(reference_date, '%Y-%m-%d') AS sample_id,
           member_id, reference_date, branch_id, prediction_horizon, days_to_event,
           churned_in_30d, label_type, spell_start
    FROM (SELECT *, row_number() OVER (PARTITION BY member_id, reference_date
                                       ORDER BY rk, hr, spell_start DESC) AS pick
          FROM spine_candidates) WHERE pick = 1
)
