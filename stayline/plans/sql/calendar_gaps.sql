-- with: lifecycle
, cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2026-02-11', INTERVAL 1 DAY) t(d)),
daily AS (SELECT CAST(entry_date AS DATE) AS day, count(*) AS visits FROM recent_visits GROUP BY 1),
j AS (SELECT cal.day, coalesce(daily.visits, 0) AS visits FROM cal LEFT JOIN daily USING (day))
SELECT day, visits,
       CASE WHEN visits = 0 AND dayofweek(day) <> 0 THEN 'MISSING'
            WHEN visits = 0 THEN 'EMPTY_SUNDAY' ELSE 'LOW' END AS flag
FROM j WHERE visits < 50
