-- with: lifecycle
SELECT member_id, segmento, spell_num, spell_start, spell_end, spell_status FROM spells
WHERE member_id IN (SELECT member_id FROM spells GROUP BY member_id HAVING count(DISTINCT segmento) = 2)
