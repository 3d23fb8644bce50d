-- with: lifecycle
SELECT branch_id, CAST(hour(entry_date) AS INTEGER) AS hour, count(*) AS visits
FROM recent_visits GROUP BY ALL
