-- with: lifecycle
SELECT 'memberships_in_scope' AS source, (SELECT count(*) FROM memberships m JOIN members s USING (member_id)
        WHERE s.branch_id IN (345, 181, 59, 233, 401, 166, 33, 6, 149)) AS row_count
UNION ALL SELECT 'contracts', (SELECT count(*) FROM contracts)
