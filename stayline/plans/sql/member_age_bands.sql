WITH scoped AS (SELECT * FROM members WHERE branch_id IN (345, 181, 59, 233, 401, 166, 33, 6, 149)),
aged AS (
    SELECT member_id,
           CAST(trunc(((year(DATE '2026-02-10') * 10000 + month(DATE '2026-02-10') * 100 + day(DATE '2026-02-10'))
                 - (year(birth_date) * 10000 + month(birth_date) * 100 + day(birth_date))) / 10000) AS INTEGER) AS idade
    FROM scoped
)
SELECT member_id, idade,
       CASE WHEN idade < 18 THEN '<18' WHEN idade <= 24 THEN '18-24' WHEN idade <= 34 THEN '25-34'
            WHEN idade <= 44 THEN '35-44' WHEN idade <= 54 THEN '45-54' WHEN idade <= 64 THEN '55-64'
            ELSE '65+' END AS faixa_etaria
FROM aged
