-- Shared CTEs: the five feature groups of a spine named spine (needs lifecycle).
spine_visits AS (
    SELECT sp.member_id, sp.reference_date, sp.branch_id AS home, v.branch_id AS vb,
           v.entry_date, CAST(v.entry_date AS DATE) AS day
    FROM spine sp JOIN visits v ON v.member_id = sp.member_id
     AND CAST(v.entry_date AS DATE) BETWEEN sp.reference_date - 90 AND sp.reference_date
),
window_stats AS (
    SELECT member_id, reference_date,
           count(*) FILTER (WHERE day >= reference_date - 7) AS n7,
           count(*) FILTER (WHERE day >= reference_date - 14) AS n14,
           count(*) FILTER (WHERE day >= reference_date - 30) AS n30,
           count(*) AS n90,
           count(*) FILTER (WHERE day BETWEEN reference_date - 28 AND reference_date - 15) AS nprev,
           max(day) AS last_day,
           count(*) FILTER (WHERE dayofweek(day) IN (0, 6)) AS nwe,
           count(*) FILTER (WHERE hour(entry_date) IN (17, 18, 19)) AS npeak,
           bool_or(vb <> home) AS other
    FROM spine_visits GROUP BY member_id, reference_date
),
visit_gaps AS (
    SELECT member_id, reference_date,
           day - lag(day) OVER (PARTITION BY member_id, reference_date ORDER BY entry_date) AS g
    FROM spine_visits
),
gap_sd AS (
    SELECT member_id, reference_date, stddev_samp(g) AS sd FROM visit_gaps GROUP BY ALL
),
f_visit AS (
    SELECT sp.member_id, sp.reference_date,
           CAST(coalesce(w.n7, 0) AS BIGINT) AS checkins_last_7d,
           CAST(coalesce(w.n14, 0) AS BIGINT) AS checkins_last_14d,
           CAST(coalesce(w.n30, 0) AS BIGINT) AS checkins_last_30d,
           CAST(coalesce(w.n90, 0) AS BIGINT) AS checkins_last_90d,
           CAST(sp.reference_date - w.last_day AS INTEGER) AS days_since_last_checkin,
           CASE WHEN coalesce(w.nprev, 0) > 0 THEN w.n14 / w.nprev END AS checkin_trend,
           CAST((2 * coalesce(w.n90, 0) * 700 + 90) // 180 AS DOUBLE) / 100 AS avg_weekly_checkins_90d
    FROM spine sp LEFT JOIN window_stats w USING (member_id, reference_date)
),
f_habits AS (
    SELECT sp.member_id, sp.reference_date,
           CASE WHEN w.n90 > 0 THEN CAST((2 * w.nwe * 1000 + w.n90) // (2 * w.n90) AS DOUBLE) / 1000 END AS weekend_ratio,
           CASE WHEN w.n90 > 0 THEN CAST((2 * w.npeak * 1000 + w.n90) // (2 * w.n90) AS DOUBLE) / 1000 ELSE 0.0 END AS peak_hour_ratio,
           coalesce(w.other, false) AS visited_other_branch,
           CASE WHEN w.n90 >= 3 THEN round(g.sd, 2) END AS checkin_consistency
    FROM spine sp LEFT JOIN window_stats w USING (member_id, reference_date)
    LEFT JOIN gap_sd g USING (member_id, reference_date)
),
f_tenure AS (
    SELECT sp.member_id, sp.reference_date,
           CAST(sp.reference_date - CAST(m.register_date AS DATE) AS INTEGER) AS tenure_days,
           CAST(sp.reference_date - sp.spell_start AS INTEGER) AS current_spell_duration_days,
           (SELECT count(*) FROM contracts c WHERE c.member_id = sp.member_id AND c.segmento = 'REGULAR'
              AND c.start_date <= sp.reference_date AND c.data_efetiva_fim >= sp.spell_start) AS contracts_in_current_spell,
           (SELECT count(*) FROM spells s WHERE s.member_id = sp.member_id
              AND s.spell_end < sp.spell_start) AS total_previous_spells,
           (SELECT count(*) FROM outcomes o WHERE o.member_id = sp.member_id AND o.evento = 'CHURN'
              AND o.churn_confirmed_date < sp.reference_date) AS total_previous_churns,
           (SELECT CAST(min(c.end_date - sp.reference_date) AS INTEGER) FROM contracts c
             WHERE c.member_id = sp.member_id AND c.start_date <= sp.reference_date
               AND sp.reference_date <= c.end_date) AS days_until_contract_end
    FROM spine sp LEFT JOIN members m USING (member_id)
),
f_tenure2 AS (
    SELECT *, coalesce(days_until_contract_end <= 30, false) AS contract_expiring_30d FROM f_tenure
),
pay_raw AS (
    SELECT sp.member_id, sp.reference_date,
           (SELECT max(r.receiving_date) FROM receivables r WHERE r.member_id = sp.member_id
              AND r.status_conciliado = 'RECEBIDO' AND r.receiving_date <= sp.reference_date) AS last_pay,
           (SELECT sum(CAST(r.amount_paid * 100 AS BIGINT)) FROM receivables r
             WHERE r.member_id = sp.member_id AND r.branch_id = sp.branch_id
               AND r.status_conciliado = 'RECEBIDO'
               AND r.receiving_date BETWEEN sp.reference_date - 90 AND sp.reference_date) AS cents90,
           (SELECT count(*) FROM receivables r WHERE r.member_id = sp.member_id AND r.branch_id = sp.branch_id
               AND r.reference_date BETWEEN sp.reference_date - 90 AND sp.reference_date) AS rows90,
           (SELECT count(*) FROM receivables r WHERE r.member_id = sp.member_id AND r.branch_id = sp.branch_id
               AND r.status_conciliado = 'RECEBIDO'
               AND r.reference_date BETWEEN sp.reference_date - 90 AND sp.reference_date) AS paid90,
           EXISTS (SELECT 1 FROM receivables r WHERE r.member_id = sp.member_id
               AND r.status_conciliado = 'EM ABERTO' AND r.reference_date <= sp.reference_date) AS has_open
    FROM spine sp
),
f_payment AS (
    SELECT member_id, reference_date,
           CAST(reference_date - last_pay AS INTEGER) AS days_since_last_payment,
           CAST(CAST((2 * coalesce(cents90, 0) + 3) // 6 AS DECIMAL(18, 2)) * 0.01 AS DECIMAL(18, 2)) AS avg_monthly_payment_90d,
           CASE WHEN rows90 > 0 THEN CAST((2 * paid90 * 1000 + rows90) // (2 * rows90) AS DOUBLE) / 1000 END AS payment_regularity,
           has_open AS has_open_receivable,
           has_open AND coalesce(reference_date - last_pay > 30, false) AS is_defaulter
    FROM pay_raw
),
f_context AS (
    SELECT sp.member_id, sp.reference_date,
           CAST(month(sp.reference_date) AS INTEGER) AS month_of_year,
           coalesce(month(m.register_date) IN (1, 2), false) AS is_resolution_signup,
           CAST(CASE WHEN d.x < 0 THEN -((-d.x) // 10000) ELSE d.x // 10000 END AS INTEGER) AS idade,
           CASE WHEN m.gender = 'M' THEN 0.0 WHEN m.gender = 'F' THEN 1.0 ELSE 0.5 END AS gender_code,
           EXISTS (SELECT 1 FROM outcomes o WHERE o.member_id = sp.member_id AND o.evento = 'MIGRACAO'
                   AND o.spell_end < sp.reference_date) AS had_segment_migration,
           v.days_since_last_checkin IS NOT NULL AS has_ever_checked_in
    FROM spine sp LEFT JOIN members m USING (member_id)
    LEFT JOIN f_visit v USING (member_id, reference_date)
    CROSS JOIN LATERAL (SELECT (year(sp.reference_date) * 10000 + month(sp.reference_date) * 100 + day(sp.reference_date))
                             - (year(m.birth_date) * 10000 + month(m.birth_date) * 100 + day(m.birth_date)) AS x) d
),
samples AS (
    SELECT sp.*, v.* EXCLUDE (member_id, reference_date), h.* EXCLUDE (member_id, reference_date),
           t.* EXCLUDE (member_id, reference_date), p.* EXCLUDE (member_id, reference_date),
           c.* EXCLUDE (member_id, reference_date)
    FROM spine sp
    LEFT JOIN f_visit v USING (member_id, reference_date)
    LEFT JOIN f_habits h USING (member_id, reference_date)
    LEFT JOIN f_tenure2 t USING (member_id, reference_date)
    LEFT JOIN f_payment p USING (member_id, reference_date)
    LEFT JOIN f_context c USING (member_id, reference_date)
)
