-- with: lifecycle
, c AS (SELECT * FROM outcomes WHERE segmento = 'REGULAR' AND evento = 'CHURN'
          AND churn_confirmed_date >= DATE '2026-01-01' AND churn_confirmed_date < DATE '2026-02-01'
        ORDER BY spell_end DESC, member_id, spell_num LIMIT 20)
SELECT c.member_id, c.spell_num, m.full_name, m.branch_id, c.spell_start, c.spell_end, c.churn_confirmed_date
FROM c JOIN members m USING (member_id)
