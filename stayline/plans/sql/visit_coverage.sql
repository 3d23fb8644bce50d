-- with: lifecycle
, per_branch AS (
    SELECT branch_id, count(*) AS visits, count(DISTINCT member_id) AS members,
           min(CAST(entry_date AS DATE)) AS first_day, max(CAST(entry_date AS DATE)) AS last_day,
           count(DISTINCT CAST(entry_date AS DATE)) AS visit_days
    FROM recent_visits GROUP BY branch_id
)
SELECT branch_id, visits, members, first_day, last_day, visit_days,
       CAST(CAST((2 * visit_days * 10000 + greatest(last_day - first_day, 1))
                 // (2 * greatest(last_day - first_day, 1)) AS DECIMAL(18, 2)) * 0.01 AS DECIMAL(9, 2)) AS coverage_pct
FROM per_branch
