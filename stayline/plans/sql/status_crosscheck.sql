-- with: lifecycle
, g AS (SELECT is_active, status, count(*) AS members FROM kpis GROUP BY ALL)
SELECT is_active, status, members,
       CAST(CAST((2 * members * 10000 + t.n) // (2 * t.n) AS DECIMAL(18, 2)) * 0.01 AS DECIMAL(5, 2)) AS pct
FROM g, (SELECT count(*) AS n FROM kpis) t
