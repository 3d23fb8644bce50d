-- with: lifecycle
SELECT c.n AS contracts, s.n AS in_spells, c.n = s.n AS equal
FROM (SELECT count(*) AS n FROM contracts) c, (SELECT CAST(coalesce(sum(contracts_in_spell), 0) AS BIGINT) AS n FROM spells) s
