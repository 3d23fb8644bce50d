-- with: lifecycle
SELECT membership_name, segmento, count(*) AS contracts, count(DISTINCT member_id) AS members,
       count(*) FILTER (WHERE membership_status = 'active') AS active
FROM contracts GROUP BY membership_name, segmento
ORDER BY contracts DESC, membership_name ASC NULLS FIRST, segmento LIMIT 40
