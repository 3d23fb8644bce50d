-- with: lifecycle
, e AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY entry_id) AS rn FROM entries
        WHERE branch_id IN (345, 181, 59, 233, 401, 166, 33, 6, 149) AND entry_date >= TIMESTAMP '2025-01-01') WHERE rn = 1)
SELECT entry_type, count(*) AS entries, count(DISTINCT member_id) AS members, min(entry_date) AS first_entry,
       max(entry_date) AS last_entry
FROM e GROUP BY entry_type
