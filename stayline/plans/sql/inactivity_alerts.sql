-- with: lifecycle
SELECT member_id, dias_sem_checkin, segmento_atual FROM kpis WHERE is_active AND dias_sem_checkin > 15
ORDER BY dias_sem_checkin DESC, member_id LIMIT 30
