WITH e AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY entry_id) AS rn FROM entries
        WHERE branch_id IN (345, 181, 59, 233, 401, 166, 33, 6, 149)
          AND entry_date >= TIMESTAMP '2025-01-01') WHERE rn = 1
)
SELECT block_reason, count(*) AS entries FROM e WHERE block_reason IS NOT NULL
GROUP BY block_reason ORDER BY entries DESC, block_reason LIMIT 30
