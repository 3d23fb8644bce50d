"""Default periods equal a day-by-day reading of every member's receivables."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from stayline.config import DEFAULT
from stayline.operators.defaults import default_periods as periods
from stayline.plans.history_jobs import default_periods
from stayline.sources.raw import SCHEMAS

DAY = dt.timedelta(1)


def scan(receivables, entries, as_of):
    """The periods, one member and one day at a time."""
    rows, visits, found = defaultdict(list), Counter(), set()
    for r in receivables:
        if r["member_id"] is not None and r["status_conciliado"] in ("EM ABERTO", "RECEBIDO"):
            rows[r["member_id"]].append((r["status_conciliado"] == "RECEBIDO", r["reference_date"], r["receiving_date"], r["amount"]))
    for member, day in {e["entry_id"]: (e["member_id"], e["entry_date"].date()) for e in entries
                        if e["entry_type"] == "Controle de acesso"}.values():
        visits[member, day] += 1
    for member, mine in rows.items():
        payments = sorted(received for paid, _, received, _ in mine if paid and received)
        day, start, owed, seen = min((due for _, due, _, _ in mine if due), default=as_of), None, 0, 0
        while payments and day <= as_of + DAY:
            unpaid = [amount for paid, due, received, amount in mine if due and due <= day and (not paid or received and received > day)]
            last = max((p for p in payments if p <= day), default=None)
            if day <= as_of and unpaid and last and (day - last).days > 30:
                start, owed, seen = start or day, sum(unpaid), seen + visits[member, day]
            elif start:
                found.add((member, start, None if day > as_of else day - DAY, owed, seen))
                start, seen = None, 0
            day += DAY
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_periods_of_all_members(spark, data_root, folder):
    read = lambda name, columns: pq.read_table(f"{data_root}/{folder}/{name}.parquet", columns=columns).to_pylist()
    want = scan(read("receivables", ["member_id", "status_conciliado", "reference_date", "receiving_date", "amount"]),
                read("entries", ["entry_id", "member_id", "entry_date", "entry_type"]), DEFAULT.cutoff)
    got = [tuple(r) for r in default_periods(spark, f"{data_root}/{folder}").collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_hand_worked_periods(spark):
    # made-up receivables for the test
    d = lambda month, day: dt.date(2025, month, day)
    rows = [(1, "RECEBIDO", d(1, 1), d(1, 1), 10), (1, "RECEBIDO", d(1, 20), d(3, 1), 20), (1, "EM ABERTO", d(2, 10), None, 30),
            (2, "EM ABERTO", d(1, 1), None, 5),                                            # never paid anything
            (3, "RECEBIDO", d(1, 1), d(1, 1), 5), (3, "RECEBIDO", d(1, 2), None, 5),       # paid, but nobody knows when
            (None, "RECEBIDO", d(1, 1), d(1, 1), 5), (None, "EM ABERTO", d(1, 2), None, 5)]
    bills = spark.createDataFrame([(m, 1, Decimal(a), None, s, due, got) for m, s, due, got, a in rows], SCHEMAS["receivables"])
    visits = spark.createDataFrame([(1, dt.datetime(2025, 2, day, 9)) for day in (1, 5, 28)], "member_id long, entry_date timestamp_ntz")
    assert {tuple(r) for r in periods(bills, visits, d(4, 5)).collect()} == {
        (1, d(2, 1), d(2, 28), Decimal(50), 3), (1, d(4, 1), None, Decimal(30), 0)}
    assert periods(bills.limit(0), visits, d(4, 5)).isEmpty()
