"""Approximate reports stay inside their error bounds; adaptive folds follow the greedy rule."""

import datetime as dt

from compare import duck
from lifecycle_scan import lifecycle_tables
from stayline.plans import lifecycle_jobs, sample_jobs, warehouse_jobs
from stayline.plans.reference_sql import reference_sql


def test_branch_visitors_within_five_percent(spark, sf001):
    got = {(r["branch_id"], r["month"]): r["visitors"]
           for r in warehouse_jobs.approx_branch_visitors(spark, sf001).collect()}
    _, exact = duck(sf001, """
        SELECT branch_id, CAST(date_trunc('month', entry_date) AS DATE), count(DISTINCT member_id)
        FROM entries WHERE entry_type = 'Controle de acesso' GROUP BY 1, 2""")
    assert set(got) == {(b, m) for b, m, _ in exact}
    for b, m, n in exact:
        assert abs(got[(b, m)] - n) <= 0.05 * n


def test_spell_quantiles_are_actual_durations_near_their_rank(spark, sf001):
    rows = lifecycle_jobs.approx_spell_quantiles(spark, sf001).collect()
    sql = f"SELECT duration_days, segmento FROM ({reference_sql('membership_spells')}) t"
    _, spells = duck(sf001, sql, lifecycle_tables(sf001))
    by_seg = {}
    for d, seg in spells:
        if d is not None:
            by_seg.setdefault(seg, []).append(d)
    for r in rows:
        vals = sorted(by_seg[r["segmento"]])
        n = len(vals)
        assert r["spells"] == n
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
            v = r[name]
            assert v in vals
            lo = vals.index(v)
            hi = n - 1 - vals[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_adaptive_folds_follow_the_greedy_rule(spark, sf001):
    got = [(r["val_start"], r["val_end"], r["positives"], r["rows"])
           for r in sample_jobs.adaptive_folds(spark, sf001).orderBy("fold").collect()]
    sql = ("SELECT CAST(date_trunc('month', reference_date) AS DATE) AS m, count(*) AS n, "
           "count(*) FILTER (WHERE churned_in_30d) AS p "
           f"FROM ({reference_sql('training_sample_build')}) t GROUP BY 1")
    _, monthly = duck(sf001, sql, lifecycle_tables(sf001))
    rows = {m: (n, p) for m, n, p in monthly}
    windows, a, stop = [], dt.date(2024, 9, 1), dt.date(2025, 7, 1)
    while a < stop:
        b, pos, n = a, 0, 0
        while b < stop:
            n += rows.get(b, (0, 0))[0]
            pos += rows.get(b, (0, 0))[1]
            b = dt.date(b.year + (b.month == 12), b.month % 12 + 1, 1)
            if pos >= 200:
                break
        if n:
            windows.append((a, b, pos, n))
        a = b
    assert got == windows


def test_adaptive_windows_edge_cases():
    from stayline.operators.sample_reports import adaptive_windows
    start, stop = dt.date(2024, 9, 1), dt.date(2025, 1, 1)
    # no positives anywhere: one window runs to the stop
    assert adaptive_windows({}, start, stop, 200) == [(start, stop)]
    # one month reaches the threshold on its own, the rest never does
    got = adaptive_windows({dt.date(2024, 10, 1): 250, dt.date(2024, 11, 1): 5}, start, stop, 200)
    assert got == [(start, dt.date(2024, 11, 1)), (dt.date(2024, 11, 1), stop)]
