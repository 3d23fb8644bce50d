-- with: lifecycle
SELECT segmento AS from_segmento, next_spell_segmento AS to_segmento, count(*) AS migrations,
       avg(gap_any_days) AS mean_gap_days, min(spell_end) AS first_end, max(spell_end) AS last_end
FROM outcomes WHERE evento = 'MIGRACAO' GROUP BY 1, 2
