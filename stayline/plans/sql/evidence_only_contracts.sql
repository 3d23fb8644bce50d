-- with: lifecycle
SELECT member_membership_id, member_id, membership_name, gympass_id IS NOT NULL AS has_gympass,
       code_totalpass IS NOT NULL AS has_totalpass
FROM contracts WHERE segmento = 'AGREGADOR'
  AND NOT regexp_matches(lower(coalesce(membership_name, '')), 'gympass|totalpass|wellhub')
