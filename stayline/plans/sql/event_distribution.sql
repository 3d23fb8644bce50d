-- with: lifecycle
SELECT segmento, evento, count(*) AS spells, count(DISTINCT member_id) AS members,
       avg(duration_days) AS mean_duration_days, avg(gap_any_days) AS mean_gap_days,
       min(spell_end) AS first_end, max(spell_end) AS last_end
FROM outcomes GROUP BY segmento, evento
