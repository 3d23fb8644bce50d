import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pandas as pd

from stayline.config import DEFAULT, IN_SCOPE_BRANCHES
from stayline.operators import member_flow
from stayline.operators.scoring import scoring_population
from stayline.plans import history_jobs
from stayline.plans.layers import Layers
from stayline.sources.raw import SCHEMAS

D = dt.date
SPELL = "member_id long, branch_id long, segmento string, spell_start date, spell_end date, spell_status string"


def months(first, last):
    return [d.date() for d in pd.date_range(first, last, freq="MS")]


def later(day, n):
    return (pd.Timestamp(day) + pd.DateOffset(months=n)).date()


def inside(spell, day):
    return spell["spell_start"] <= day and (spell["spell_status"] == "active" or (spell["spell_end"] is not None and day <= spell["spell_end"]))


def flows(spells, first, as_of):
    of_member, found = defaultdict(list), defaultdict(Counter)
    for s in spells:
        of_member[s["member_id"]].append(s)
    for own in of_member.values():
        for m, n in zip(months(first, as_of), months(first, as_of)[1:]):
            here = lambda segment, day: any(s["segmento"] == segment and inside(s, day) for s in own)
            for segment, other in (("REGULAR", "AGREGADOR"), ("AGREGADOR", "REGULAR")):
                opening, closing = here(segment, m), here(segment, n)
                count = found[own[0]["branch_id"], segment, m]
                count["opening"] += opening
                count["closing"] += closing
                if closing and not opening:
                    count["moved_in" if here(other, m) else "returned" if min(s["spell_start"] for s in own) < m else "joined"] += 1
                if opening and not closing:
                    count["moved_out" if here(other, n) else "departed"] += 1
    return {key: dict(+count) for key, count in found.items() if +count}


def test_flows_add_up_and_equal_a_scan(spark, sf0001):
    spells = Layers(spark, sf0001).spells.collect()
    found = {(r["branch_id"], r["segmento"], r["month"]): r.asDict() for r in history_jobs.monthly_member_flow(spark, sf0001).collect()}
    names = ("opening", "joined", "returned", "moved_in", "moved_out", "departed", "closing")
    assert {key: {n: r[n] for n in names if r[n]} for key, r in found.items()} == flows(spells, DEFAULT.analysis_start, DEFAULT.cutoff)
    for (branch, segment, month), r in found.items():
        assert r["opening"] + r["joined"] + r["returned"] + r["moved_in"] - r["moved_out"] - r["departed"] == r["closing"]
        if month < D(2026, 1, 1):
            assert r["closing"] == found.get((branch, segment, later(month, 1)), {"opening": 0})["opening"]


def test_members_who_return_raise_the_share_again(spark):
    spells = [(1, 5, "REGULAR", D(2025, 1, 31), D(2025, 3, 1), "ended"), (1, 5, "REGULAR", D(2025, 5, 31), None, "active"),
              (2, 5, "REGULAR", D(2025, 1, 1), D(2025, 1, 20), "ended"), (3, 5, "REGULAR", D(2025, 1, 5), None, "ended"),
              (4, 5, "AGREGADOR", D(2025, 1, 1), None, "active"), (5, 5, "REGULAR", D(2025, 7, 1), None, "active")]
    found = member_flow.cohort_retention_curve(spark.createDataFrame(spells, SPELL), D(2025, 7, 10)).collect()
    # Member 1: 28 February is in the first spell, 31 March and 30 April in none, 31 May in the second.
    assert [(r["months_since_start"], r["cohort_members"], r["retained_members"]) for r in sorted(found, key=lambda r: r[2])] == [
        (0, 3, 2), (1, 3, 1), (2, 3, 0), (3, 3, 0), (4, 3, 1), (5, 3, 1)]


def test_retention_equals_a_scan(spark, sf0001):
    spells, want, size = defaultdict(list), Counter(), Counter()
    for s in Layers(spark, sf0001).spells.where("segmento = 'REGULAR'").collect():
        spells[s["member_id"]].append(s)
    for own in spells.values():
        start = min(s["spell_start"] for s in own)
        cohort, n = (own[0]["branch_id"], start.replace(day=1)), 0
        size[cohort] += 1
        while later(cohort[1], n + 1) <= DEFAULT.cutoff:
            want[*cohort, n] += any(inside(s, later(start, n)) for s in own)
            n += 1
    found = history_jobs.cohort_retention_curve(spark, sf0001).collect()
    assert {tuple(r)[:3]: (r["cohort_members"], r["retained_members"], r["retention_share"]) for r in found} == {
        key: (size[key[:2]], n, n / size[key[:2]]) for key, n in want.items()}


def test_visits_mostly_at_another_branch(spark):
    home, other = IN_SCOPE_BRANCHES[:2]
    entry = lambda i, member, branch, day, kind="Controle de acesso": (str(i), member, branch, dt.datetime(2026, 2, day), kind, None)
    entries = [entry(1, 1, other, 3), entry(1, 1, other, 3), entry(2, 1, home, 2), entry(3, 2, other, 3), entry(4, 2, home, 3),
               entry(5, 3, 777, 9), entry(6, 1, home, 5, "Acesso manual"), entry(7, 1, home, 12)]
    offline = spark.createDataFrame([entry(1, 1, other, 4), entry(8, 9, other, 4)], SCHEMAS["offline_entries"])
    online = spark.createDataFrame([(*e[:5], None, None) for e in entries], SCHEMAS["entries"])
    population = spark.createDataFrame([(m, home) for m in (1, 2, 3, 4)], "member_id long, branch_id long")
    found = member_flow.branch_transfer_visits(population, online, offline, D(2026, 2, 10)).collect()
    assert sorted(map(tuple, found)) == [(1, home, other, 3, 2, 2 / 3, D(2026, 2, 2)), (3, home, 777, 1, 1, 1.0, None)]


def test_payments_count_after_the_score_through_the_window(spark):
    paid = lambda member, day, amount, status="RECEBIDO": (member, 1, None, amount if amount is None else Decimal(amount), status, None, day)
    rows = [paid(1, D(2025, 1, 1), 5), paid(1, D(2025, 1, 2), 7), paid(1, D(2025, 1, 2), 7), paid(1, D(2025, 3, 2), 100), paid(1, D(2025, 3, 3), 1000),
            paid(1, D(2025, 2, 1), 9, "EM ABERTO"), paid(1, None, 9), paid(None, D(2025, 2, 1), 9), paid(2, D(2025, 2, 1), None)]
    receivables = spark.createDataFrame(rows, SCHEMAS["receivables"])
    scores = spark.createDataFrame([(1, D(2025, 1, 1), "A", True, True), (2, D(2025, 1, 1), "A", True, False), (3, D(2025, 1, 1), "A", False, False)],
                                   "member_id long, score_date date, playbook_id string, contacted boolean, churned boolean")
    found = sorted(map(tuple, member_flow.playbook_effectiveness(scores, receivables, 60).collect()))
    assert found == [("A", False, 1, 0, 0.0, 0.0), ("A", True, 2, 1, 0.5, 57.0)]


def test_effect_of_playbooks_counts_first_scores_once(spark, sf0001):
    found = history_jobs.playbook_effectiveness(spark, sf0001).collect()
    issued = Layers(spark, sf0001).src.score_history.where("score_date <= '2025-12-12'")
    assert found and sum(r["scores"] for r in found) <= issued.selectExpr("member_id", "month(score_date)").distinct().count()
    assert all(r["playbook_id"] != "PB_LOW_ACTIVE" and r["churn_rate"] == r["churned"] / r["scores"] for r in found)


def test_backtest_scores_each_day_and_changes_no_production_table(spark, sf0001):
    days = (D(2025, 7, 1), D(2025, 12, 1))
    found = history_jobs.scoring_backtest(spark, sf0001, days=days)
    assert {r[0] for r in found.select("score_date").distinct().collect()} == set(days)
    assert found.count() == found.select("score_date", "member_id").distinct().count()
    assert found.where("churn_probability < 0 or churn_probability > 1 or actual_churned is null").count() == 0
    versions = history_jobs.contract_history(spark, sf0001)
    then = Layers(spark, sf0001, DEFAULT.with_(cutoff=days[0]), sources=history_jobs.PastSources(spark, sf0001, versions, days[0]))
    population = scoring_population(then.contracts, then.spells, days[0]).count()
    assert found.where("score_date = '2025-07-01'").count() == population
