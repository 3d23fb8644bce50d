-- with: lifecycle
SELECT a.member_id, a.segmento, a.spell_num AS spell_num_a, b.spell_num AS spell_num_b, a.spell_end AS end_a, b.spell_start AS start_b
FROM spells a JOIN spells b ON a.member_id = b.member_id AND a.segmento = b.segmento
WHERE a.spell_num < b.spell_num AND a.spell_end >= b.spell_start
