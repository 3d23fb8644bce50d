WITH RECURSIVE o AS (
    SELECT *, row_number() OVER (PARTITION BY member_id, playbook_id, step_number, action_type, prediction_date
                                 ORDER BY executed_at, execution_id) AS rn
    FROM executions
),
g AS (
    SELECT member_id, playbook_id, step_number, action_type, prediction_date, rn, executed_at AS start,
           execution_id AS first_id, true AS opens
    FROM o WHERE rn = 1
    UNION ALL
    SELECT o.member_id, o.playbook_id, o.step_number, o.action_type, o.prediction_date, o.rn,
           CASE WHEN o.executed_at > g.start + INTERVAL 10 MINUTE THEN o.executed_at ELSE g.start END,
           CASE WHEN o.executed_at > g.start + INTERVAL 10 MINUTE THEN o.execution_id ELSE g.first_id END,
           o.executed_at > g.start + INTERVAL 10 MINUTE
    FROM g JOIN o ON o.member_id = g.member_id AND o.playbook_id = g.playbook_id AND o.step_number = g.step_number
        AND o.action_type = g.action_type AND o.prediction_date IS NOT DISTINCT FROM g.prediction_date AND o.rn = g.rn + 1
),
groups AS (SELECT first_id AS execution_id, member_id, playbook_id, step_number, prediction_date, start AS executed_at
           FROM g WHERE opens),
lv AS (SELECT member_id, score_date, count(DISTINCT model_version) AS n FROM score_history GROUP BY ALL)
SELECT g.execution_id, g.member_id, g.playbook_id, g.step_number, g.prediction_date, g.executed_at,
       coalesce(lv.n, 0) > 0 AS linked, coalesce(lv.n, 0) AS linked_versions
FROM groups g LEFT JOIN lv ON lv.member_id = g.member_id AND lv.score_date = g.prediction_date
