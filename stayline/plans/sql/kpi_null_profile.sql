-- with: lifecycle
, t AS (SELECT count(*) AS n,
               count(*) FILTER (WHERE dias_sem_checkin IS NULL) AS a, count(*) FILTER (WHERE birth_date IS NULL) AS b,
               count(*) FILTER (WHERE gender IS NULL) AS c,
               count(*) FILTER (WHERE total_checkins_2025 IS NULL OR total_checkins_2025 = 0) AS d,
               count(*) FILTER (WHERE avg_checkins_per_week IS NULL OR avg_checkins_per_week = 0) AS e,
               count(*) FILTER (WHERE receita_total_paga IS NULL OR receita_total_paga = 0) AS f
        FROM kpis WHERE segmento_atual = 'REGULAR'),
l AS (SELECT n, unnest(['dias_sem_checkin', 'birth_date', 'gender', 'total_checkins_2025', 'avg_checkins_per_week', 'receita_total_paga']) AS column_name,
             unnest(['null', 'null', 'null', 'null_or_zero', 'null_or_zero', 'null_or_zero']) AS measure,
             unnest([a, b, c, d, e, f]) AS k FROM t)
SELECT column_name, measure, CASE WHEN n > 0 THEN CAST(CAST((2 * k * 10000 + n) // (2 * n) AS DECIMAL(18, 2)) * 0.01 AS DECIMAL(5, 2))
                                  ELSE CAST(0 AS DECIMAL(5, 2)) END AS pct
FROM l
