-- with: lifecycle
, e AS (SELECT member_membership_id, data_efetiva_fim,
               CASE WHEN CAST(cancel_date AS DATE) < end_date THEN CAST(cancel_date AS DATE) ELSE end_date END AS expected_end
        FROM contracts)
SELECT * FROM e WHERE data_efetiva_fim IS DISTINCT FROM expected_end
