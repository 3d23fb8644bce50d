-- with: lifecycle
SELECT s.n AS spells, e.n AS events, s.n = e.n AS equal
FROM (SELECT count(*) AS n FROM spells) s, (SELECT count(*) AS n FROM outcomes) e
