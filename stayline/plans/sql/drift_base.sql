-- Shared CTEs: per-feature PSI between the baseline and current sample windows (needs sample CTEs).
wide AS (
    SELECT reference_date,
           CAST(checkins_last_7d AS DOUBLE) AS checkins_last_7d, CAST(checkins_last_14d AS DOUBLE) AS checkins_last_14d,
           CAST(checkins_last_30d AS DOUBLE) AS checkins_last_30d, CAST(checkins_last_90d AS DOUBLE) AS checkins_last_90d,
           CAST(days_since_last_checkin AS DOUBLE) AS days_since_last_checkin, CAST(checkin_trend AS DOUBLE) AS checkin_trend,
           CAST(avg_weekly_checkins_90d AS DOUBLE) AS avg_weekly_checkins_90d, CAST(weekend_ratio AS DOUBLE) AS weekend_ratio,
           CAST(peak_hour_ratio AS DOUBLE) AS peak_hour_ratio, CAST(CAST(visited_other_branch AS INTEGER) AS DOUBLE) AS visited_other_branch,
           CAST(checkin_consistency AS DOUBLE) AS checkin_consistency, CAST(tenure_days AS DOUBLE) AS tenure_days,
           CAST(current_spell_duration_days AS DOUBLE) AS current_spell_duration_days,
           CAST(contracts_in_current_spell AS DOUBLE) AS contracts_in_current_spell,
           CAST(total_previous_spells AS DOUBLE) AS total_previous_spells, CAST(total_previous_churns AS DOUBLE) AS total_previous_churns,
           CAST(days_until_contract_end AS DOUBLE) AS days_until_contract_end,
           CAST(CAST(contract_expiring_30d AS INTEGER) AS DOUBLE) AS contract_expiring_30d,
           CAST(days_since_last_payment AS DOUBLE) AS days_since_last_payment,
           CAST(avg_monthly_payment_90d AS DOUBLE) AS avg_monthly_payment_90d,
           CAST(payment_regularity AS DOUBLE) AS payment_regularity,
           CAST(CAST(has_open_receivable AS INTEGER) AS DOUBLE) AS has_open_receivable,
           CAST(CAST(is_defaulter AS INTEGER) AS DOUBLE) AS is_defaulter, CAST(month_of_year AS DOUBLE) AS month_of_year,
           CAST(CAST(is_resolution_signup AS INTEGER) AS DOUBLE) AS is_resolution_signup, CAST(idade AS DOUBLE) AS idade,
           CAST(gender_code AS DOUBLE) AS gender_code, CAST(CAST(had_segment_migration AS INTEGER) AS DOUBLE) AS had_segment_migration,
           CAST(CAST(has_ever_checked_in AS INTEGER) AS DOUBLE) AS has_ever_checked_in
    FROM samples
),
long AS (
    SELECT CASE WHEN reference_date >= DATE '2025-06-01' AND reference_date < DATE '2025-12-01' THEN 'b'
                WHEN reference_date >= DATE '2025-12-01' AND reference_date < DATE '2026-02-10' THEN 'c' END AS side,
           feature, value
    FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (reference_date)) INTO NAME feature VALUE value)
    WHERE value IS NOT NULL
),
sides AS (SELECT * FROM long WHERE side IS NOT NULL),
edges AS (
    SELECT feature, list_sort(list_distinct(quantile_cont(value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e
    FROM sides WHERE side = 'b' GROUP BY feature
),
binned AS (
    SELECT s.feature, s.side,
           CASE WHEN s.value = e[len(e)] THEN len(e) - 2 ELSE len(list_filter(e, lambda x: x <= s.value)) - 1 END AS bin
    FROM sides s JOIN edges USING (feature)
    WHERE len(e) >= 2 AND s.value >= e[1] AND s.value <= e[len(e)]
),
grid AS (SELECT feature, len(e) - 1 AS bins, unnest(range(len(e) - 1)) AS bin FROM edges WHERE len(e) >= 2),
cnt AS (
    SELECT g.feature, g.bins, g.bin,
           (SELECT count(*) FROM binned b WHERE b.feature = g.feature AND b.bin = g.bin AND b.side = 'b') AS bc,
           (SELECT count(*) FROM binned b WHERE b.feature = g.feature AND b.bin = g.bin AND b.side = 'c') AS cc
    FROM grid g
),
shares AS (
    SELECT feature, (bc + 1e-6) / (sum(bc) OVER (PARTITION BY feature) + 1e-6 * bins) AS sb,
           (cc + 1e-6) / (sum(cc) OVER (PARTITION BY feature) + 1e-6 * bins) AS sc
    FROM cnt
),
psi AS (SELECT feature, sum((sc - sb) * ln(sc / sb)) AS p FROM shares GROUP BY feature),
stats AS (
    SELECT feature, count(*) FILTER (WHERE side = 'b') AS nb, count(*) FILTER (WHERE side = 'c') AS nc,
           avg(value) FILTER (WHERE side = 'b') AS baseline_mean, avg(value) FILTER (WHERE side = 'c') AS current_mean
    FROM sides GROUP BY feature
),
feats AS (SELECT unnest(['checkins_last_7d', 'checkins_last_14d', 'checkins_last_30d', 'checkins_last_90d',
        'days_since_last_checkin', 'checkin_trend', 'avg_weekly_checkins_90d', 'weekend_ratio', 'peak_hour_ratio',
        'visited_other_branch', 'checkin_consistency', 'tenure_days', 'current_spell_duration_days',
        'contracts_in_current_spell', 'total_previous_spells', 'total_previous_churns', 'days_until_contract_end',
        'contract_expiring_30d', 'days_since_last_payment', 'avg_monthly_payment_90d', 'payment_regularity',
        'has_open_receivable', 'is_defaulter', 'month_of_year', 'is_resolution_signup', 'idade', 'gender_code',
        'had_segment_migration', 'has_ever_checked_in']) AS feature),
out AS (
    SELECT f.feature,
           round(CASE WHEN coalesce(st.nb, 0) >= 10 AND coalesce(st.nc, 0) >= 10 THEN coalesce(psi.p, 0.0) ELSE 0.0 END, 4) AS psi,
           st.baseline_mean, st.current_mean
    FROM feats f LEFT JOIN stats st USING (feature) LEFT JOIN psi USING (feature)
)
