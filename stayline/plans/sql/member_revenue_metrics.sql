-- with: lifecycle
, base AS (
    SELECT member_id, receita_total_paga AS paid, parcelas_pagas, open_amount, last_payment_date, total_days_active AS days FROM kpis
)
SELECT member_id, paid AS receita_total_paga, parcelas_pagas, open_amount AS receita_em_aberto,
       last_payment_date,
       CASE WHEN paid > 0 AND days > 0 THEN CAST(CAST(
            (2 * CAST(paid * 100 AS BIGINT) * 3044 * 100 + days * 10000) // (2 * days * 10000)
            AS DECIMAL(18, 2)) * 0.01 AS DECIMAL(18, 2))
            ELSE CAST(0 AS DECIMAL(18, 2)) END AS ticket_medio_mensal,
       paid AS ltv
FROM base
