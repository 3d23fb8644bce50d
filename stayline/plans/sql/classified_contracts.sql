-- with: lifecycle
SELECT member_membership_id, member_id, branch_id, start_date, end_date, data_efetiva_fim, segmento
FROM contracts
