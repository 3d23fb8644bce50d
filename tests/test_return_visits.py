import datetime as dt
import random

from stayline.sources.raw import SCHEMAS
from stayline.sources.received import ReceivedRows
from stayline.streaming.return_visits import ReturnVisitTables


def entry(number, member, day, branch=5, hour=9, kind="Controle de acesso"):
    return (str(number), member, branch, dt.datetime(2025, 1, 1, hour) + dt.timedelta(day), kind, None, None)


def test_late_visits_correct_and_withdraw_flags(spark, tmp_path):
    tables, members = ReturnVisitTables(spark, str(tmp_path), merge_after=1), spark.createDataFrame([(1,), (2,)], "member_id long")
    flags = lambda: sorted((r[0], r[1].toordinal() - dt.date(2025, 1, 1).toordinal(), r[3], r[4]) for r in tables.result().collect())
    batches = [([entry(1, 1, 0), entry(2, 1, 50), entry(3, 2, 0), entry(4, 9, 0), entry(5, 9, 60)], [(1, 50, 50, 5)]),
               ([entry(6, 1, 10), entry(7, 1, 50, branch=7, hour=8), entry(8, 2, 19)], [(1, 50, 40, 7)]),
               ([entry(9, 1, 31), entry(10, 2, 60, kind="Acesso manual")], [(1, 31, 21, 5)]),
               ([entry(11, 1, 20)], [])]
    for number, (rows, want) in enumerate(batches):
        for _ in range(2):  # a repeated batch changes nothing
            tables.merge(spark.createDataFrame(rows + rows[:1], SCHEMAS["entries"]), members, number)
            assert flags() == want
    notices = sorted((r["batch"], r["notice"]) for r in tables.notices().collect())
    assert notices == [(0, "new"), (1, "changed"), (2, "new"), (2, "withdrawn"), (3, "withdrawn")]


def test_arrival_order_does_not_matter(spark, tmp_path):
    rng, members = random.Random(7), spark.createDataFrame([(m,) for m in range(5)], "member_id long")
    rows = [entry(i, rng.randrange(5), rng.randrange(400), rng.randrange(3), rng.randrange(3)) for i in range(90)]
    found = []
    for order in range(2):
        tables = ReturnVisitTables(spark, f"{tmp_path}/{order}")
        rng.shuffle(rows)
        for batch in range(3):
            tables.merge(spark.createDataFrame(rows[batch::3], SCHEMAS["entries"]), members, batch)
        found.append(sorted(map(tuple, tables.result().collect())))
    assert found[0] == found[1] and found[0]


def test_the_last_of_several_changes_in_a_batch_counts(spark, tmp_path):
    contract = lambda status: (1, 7, 70, "Plan", status, dt.date(2025, 1, 1), None, None, None, None)
    received = ReceivedRows(spark, str(tmp_path))
    received.add("memberships", spark.createDataFrame([contract(s) for s in ("active", "expired", "canceled")], SCHEMAS["memberships"]).coalesce(1), 3)
    found = received.of_members(spark.createDataFrame([(7,)], "member_id long")).memberships.collect()
    assert [r["membership_status"] for r in found] == ["canceled"]
