-- with: lifecycle
SELECT member_id, segmento, spell_num, spell_end, next_spell_segmento, gap_any_days, evento,
       evento_mes, churn_confirmed_date
FROM outcomes
