-- with: lifecycle
SELECT branch_id, count(*) AS members, count(*) FILTER (WHERE is_active) AS active_members,
       avg(CAST(avg_checkins_per_week AS DOUBLE)) FILTER (WHERE is_active AND avg_checkins_per_week > 0) AS mean_weekly_active,
       avg(CAST(receita_total_paga AS DOUBLE)) FILTER (WHERE segmento_atual = 'REGULAR' AND receita_total_paga > 0) AS mean_revenue_regular,
       avg(total_churns) AS mean_churns
FROM kpis GROUP BY branch_id
