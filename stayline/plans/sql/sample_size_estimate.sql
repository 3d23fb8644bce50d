-- with: lifecycle
, g AS (SELECT CAST(m AS DATE) AS m FROM range(DATE '2025-03-01', DATE '2025-12-02', INTERVAL 1 MONTH) t(m)),
ch AS (SELECT count(*) AS churns FROM outcomes WHERE segmento = 'REGULAR' AND evento = 'CHURN'
         AND churn_confirmed_date >= DATE '2025-03-01'),
ng AS (SELECT count(*) AS est_negatives FROM (SELECT DISTINCT s.member_id, g.m FROM spells s JOIN g
         ON s.spell_start <= g.m AND s.spell_end >= g.m + 30 WHERE s.segmento = 'REGULAR'))
SELECT churns, 3 * churns AS est_positives, est_negatives,
       CASE WHEN 3 * churns + est_negatives > 0 THEN 3 * churns / (3 * churns + est_negatives) END AS positive_share
FROM ch, ng
