-- with: lifecycle, sample_base, feature_base
, v AS (SELECT CAST(m AS DATE) AS val_start, CAST(m + INTERVAL 1 MONTH AS DATE) AS val_end
        FROM range(DATE '2024-09-01', DATE '2025-06-02', INTERVAL 1 MONTH) t(m)),
f AS (
    SELECT v.val_start, v.val_end,
           count(*) FILTER (WHERE s.reference_date >= DATE '2024-03-01' AND s.reference_date < v.val_start) AS train_rows,
           count(*) FILTER (WHERE s.reference_date >= DATE '2024-03-01' AND s.reference_date < v.val_start AND s.churned_in_30d) AS train_pos,
           count(*) FILTER (WHERE s.reference_date >= v.val_start AND s.reference_date < v.val_end) AS val_rows,
           count(*) FILTER (WHERE s.reference_date >= v.val_start AND s.reference_date < v.val_end AND s.churned_in_30d) AS val_pos
    FROM v, spine s GROUP BY v.val_start, v.val_end
)
SELECT CAST(row_number() OVER (ORDER BY val_start) AS INTEGER) AS fold, val_start, val_end,
       train_rows, train_pos, val_rows, val_pos, val_pos < 50 AS low_positives
FROM f WHERE train_rows > 0 AND val_rows > 0
