-- with: lifecycle
SELECT member_membership_id, member_id, start_date, data_efetiva_fim, segmento FROM contracts
WHERE member_id IN (SELECT member_id FROM contracts GROUP BY member_id HAVING count(DISTINCT segmento) = 2)
