-- with: lifecycle
SELECT member_id, count(*) AS total_spells, coalesce(sum(duration_days), 0) AS total_days_active,
       sum(contracts_in_spell) AS total_contracts, min(spell_start) AS first_spell_start,
       max(spell_end) AS last_spell_end,
       count(*) FILTER (WHERE segmento = 'REGULAR') AS spells_regular,
       count(*) FILTER (WHERE segmento = 'AGREGADOR') AS spells_agregador,
       coalesce(sum(duration_days) FILTER (WHERE segmento = 'REGULAR'), 0) AS days_regular,
       coalesce(sum(duration_days) FILTER (WHERE segmento = 'AGREGADOR'), 0) AS days_agregador
FROM spells GROUP BY member_id
