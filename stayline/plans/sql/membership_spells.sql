-- with: lifecycle
SELECT member_id, segmento, spell_num, branch_id, spell_start, spell_end, duration_days,
       contracts_in_spell, spell_status
FROM spells
