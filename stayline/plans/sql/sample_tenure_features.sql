-- with: lifecycle, sample_base, feature_base
SELECT member_id, reference_date, tenure_days, current_spell_duration_days, CAST(contracts_in_current_spell AS BIGINT) AS contracts_in_current_spell, CAST(total_previous_spells AS BIGINT) AS total_previous_spells, CAST(total_previous_churns AS BIGINT) AS total_previous_churns, days_until_contract_end, contract_expiring_30d
FROM f_tenure2
