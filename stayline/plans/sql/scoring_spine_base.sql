-- Shared CTEs: the scoring population at 2026-02-10 as a spine (needs lifecycle).
spine AS (
    SELECT CAST(c.member_id AS VARCHAR) || '_2026-02-10' AS sample_id, c.member_id,
           DATE '2026-02-10' AS reference_date, any_value(c.branch_id) AS branch_id,
           (SELECT max(s.spell_start) FROM spells s WHERE s.member_id = c.member_id AND s.segmento = 'REGULAR'
              AND s.spell_status = 'active') AS spell_start
    FROM contracts c WHERE c.segmento = 'REGULAR' AND c.membership_status = 'active'
    GROUP BY c.member_id
)
