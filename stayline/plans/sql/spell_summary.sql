-- with: lifecycle
, m AS (SELECT *, CASE WHEN duration_days IS NULL THEN NULL
                       WHEN duration_days >= 0 THEN CAST((2 * duration_days * 1000 + 3044) // 6088 AS DOUBLE) / 10
                       ELSE -CAST((2 * (-duration_days) * 1000 + 3044) // 6088 AS DOUBLE) / 10 END AS months
        FROM spells)
SELECT branch_id, segmento, count(*) AS spells, count(DISTINCT member_id) AS members,
       avg(months) AS mean_months, quantile_cont(months, 0.5) AS median_months,
       avg(contracts_in_spell) AS mean_contracts,
       count(*) FILTER (WHERE spell_status = 'active') AS active,
       count(*) FILTER (WHERE spell_status = 'ended') AS ended
FROM m GROUP BY branch_id, segmento
