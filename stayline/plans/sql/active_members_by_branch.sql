-- with: lifecycle
SELECT branch_id, count(*) AS members, avg(dias_sem_checkin) AS mean_days_absent,
       avg(CAST(avg_checkins_per_week AS DOUBLE)) AS mean_weekly
FROM kpis WHERE is_active AND segmento_atual = 'REGULAR' GROUP BY branch_id
