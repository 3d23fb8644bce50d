SELECT playbook_id, a.step AS step, a.type AS type, a.delay_days AS delay_days, a.assigned_to AS assigned_to, priority, is_active
FROM (SELECT playbook_id, priority, is_active, unnest(actions) AS a FROM playbooks) WHERE a IS NOT NULL
