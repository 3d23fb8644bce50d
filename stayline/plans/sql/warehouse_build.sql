-- with: lifecycle
SELECT member_id, segmento_atual, is_active, total_spells, total_churns, total_migracoes,
       total_checkins_2025, avg_checkins_per_week, dias_sem_checkin, receita_total_paga
FROM kpis
