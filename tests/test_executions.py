"""Double-logged retention steps collapse into groups measured from each group's first row."""

import datetime as dt
import random

from stayline.operators.executions import collapse_double_logs

SCHEMA = ("execution_id long, member_id long, branch_id long, playbook_id string, "
          "step_number int, action_type string, executed_at timestamp_ntz, executed_by string, "
          "notes string, prediction_date date")


def _sequential(rows, minutes=10):
    groups = {}
    for r in sorted(rows, key=lambda r: (r[6], r[0])):
        key = (r[1], r[3], r[4], r[5], r[9])
        groups.setdefault(key, []).append(r)
    firsts = set()
    for rs in groups.values():
        start = None
        for r in rs:
            if start is None or r[6] > start + dt.timedelta(minutes=minutes):
                start = r[6]
                firsts.add(r[0])
    return firsts


def test_chains_measure_from_the_first_row(spark):
    t0 = dt.datetime(2026, 1, 5, 9, 0)
    # made-up log rows: copies 6 and 12 minutes after the first; the second stays in
    # the group (6 <= 10) and the third starts a new one (12 > 10 from the first)
    rows = [(1, 7, 6, "PB_X", 1, "call", t0, None, None, dt.date(2026, 1, 5)),
            (2, 7, 6, "PB_X", 1, "call", t0 + dt.timedelta(minutes=6), None, None, dt.date(2026, 1, 5)),
            (3, 7, 6, "PB_X", 1, "call", t0 + dt.timedelta(minutes=12), None, None, dt.date(2026, 1, 5)),
            (4, 7, 6, "PB_X", 1, "call", t0, None, None, None),
            (5, 7, 6, "PB_X", 1, "call", t0 + dt.timedelta(minutes=1), None, None, None)]
    got = {r["execution_id"] for r in collapse_double_logs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1, 3, 4}


def test_matches_a_sequential_scan_on_random_logs(spark):
    rnd = random.Random(11)
    t0 = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(400):
        rows.append((i, rnd.randint(1, 5), 6, rnd.choice(["PB_A", "PB_B"]), rnd.randint(1, 2),
                     "email", t0 + dt.timedelta(minutes=rnd.randint(0, 120)), None, None,
                     rnd.choice([dt.date(2026, 1, 1), None])))
    got = {r["execution_id"] for r in collapse_double_logs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == _sequential(rows)
