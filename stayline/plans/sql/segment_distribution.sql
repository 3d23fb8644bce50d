-- with: lifecycle
SELECT branch_id, segmento, count(*) AS contracts, count(DISTINCT member_id) AS members,
       count(*) FILTER (WHERE membership_status = 'active') AS active,
       count(*) FILTER (WHERE membership_status = 'expired') AS expired,
       count(*) FILTER (WHERE membership_status = 'canceled') AS canceled
FROM contracts GROUP BY branch_id, segmento
