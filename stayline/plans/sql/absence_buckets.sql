-- with: lifecycle
, pop AS (SELECT * FROM kpis WHERE is_active AND segmento_atual = 'REGULAR'),
b AS (
    SELECT CASE WHEN dias_sem_checkin IS NULL THEN 1 WHEN dias_sem_checkin <= 3 THEN 2
                WHEN dias_sem_checkin <= 7 THEN 3 WHEN dias_sem_checkin <= 10 THEN 4
                WHEN dias_sem_checkin <= 15 THEN 5 WHEN dias_sem_checkin <= 30 THEN 6 ELSE 7 END AS bucket,
           count(*) AS members
    FROM pop GROUP BY 1
)
SELECT bucket, members,
       CAST(CAST((2 * members * 10000 + t.n) // (2 * t.n) AS DECIMAL(18, 2)) * 0.01 AS DECIMAL(5, 2)) AS pct
FROM b, (SELECT count(*) AS n FROM pop) t
