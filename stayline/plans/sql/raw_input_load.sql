WITH r AS (
    SELECT 'members_key_repeated' AS rule, (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM members GROUP BY member_id HAVING count(*) > 1)) AS violations
    UNION ALL SELECT 'memberships_key_repeated', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM memberships GROUP BY member_membership_id HAVING count(*) > 1))
    UNION ALL SELECT 'memberships_unknown_member', (SELECT count(*) FROM memberships WHERE member_id NOT IN (SELECT member_id FROM members))
    UNION ALL SELECT 'memberships_end_before_start', (SELECT count(*) FROM memberships WHERE end_date < start_date)
    UNION ALL SELECT 'memberships_bad_status', (SELECT count(*) FROM memberships WHERE membership_status IS NULL OR membership_status NOT IN ('active', 'expired', 'canceled'))
    UNION ALL SELECT 'entries_repeated', (SELECT count(*) - count(DISTINCT entry_id) FROM entries)
    UNION ALL SELECT 'entries_unknown_member', (SELECT count(*) FROM entries WHERE member_id NOT IN (SELECT member_id FROM members))
    UNION ALL SELECT 'entries_after_cutoff', (SELECT count(*) FROM entries WHERE entry_date >= TIMESTAMP '2026-02-11')
    UNION ALL SELECT 'receivables_unknown_member', (SELECT count(*) FROM receivables WHERE member_id IS NULL OR member_id NOT IN (SELECT member_id FROM members))
    UNION ALL SELECT 'receivables_bad_status', (SELECT count(*) FROM receivables WHERE status_conciliado IS NULL OR status_conciliado NOT IN ('RECEBIDO', 'EM ABERTO'))
)
SELECT split_part(rule, '_', 1) AS tbl, rule, CAST(violations AS BIGINT) AS violations FROM r WHERE violations > 0
