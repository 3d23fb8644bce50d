-- with: lifecycle
, pop AS (SELECT member_id, branch_id FROM kpis WHERE is_active AND segmento_atual = 'REGULAR'),
r AS (SELECT * FROM receivables WHERE reference_date >= DATE '2025-01-01')
SELECT p.branch_id, count(DISTINCT p.member_id) AS members,
       count(DISTINCT p.member_id) FILTER (WHERE r.member_id IS NOT NULL) AS with_receivables,
       count(DISTINCT p.member_id) FILTER (WHERE r.member_id IS NOT NULL) / count(DISTINCT p.member_id) AS coverage,
       avg(CAST(r.amount_paid AS DOUBLE)) FILTER (WHERE r.status_conciliado = 'RECEBIDO') AS mean_paid,
       count(r.member_id) FILTER (WHERE r.status_conciliado = 'EM ABERTO') AS open_rows
FROM pop p LEFT JOIN r ON r.member_id = p.member_id GROUP BY p.branch_id
