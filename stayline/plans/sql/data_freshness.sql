-- with: lifecycle
, l AS (
    SELECT 'entries' AS source, (SELECT max(CAST(entry_date AS DATE)) FROM entries
                                 WHERE branch_id IN (345, 181, 59, 233, 401, 166, 33, 6, 149)) AS latest_date
    UNION ALL SELECT 'contracts', (SELECT max(greatest(start_date, CAST(cancel_date AS DATE))) FROM contracts)
    UNION ALL SELECT 'receivables', (SELECT max(receiving_date) FROM receivables
                                     WHERE branch_id IN (345, 181, 59, 233, 401, 166, 33, 6, 149)))
SELECT source, latest_date, CAST(DATE '2026-02-10' - latest_date AS INTEGER) AS days_stale,
       DATE '2026-02-10' - latest_date > 3 AS concern
FROM l
