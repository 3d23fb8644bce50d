import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from stayline.operators import contract_history
from stayline.operators.contract_history import ContractHistory, contract_versions, contracts_at, feed_differences
from stayline.sources.keyed_table import KeyedTable
from stayline.sources.raw import SCHEMAS, read_table

CHANGES = SCHEMAS["membership_changes"]


def at(day):
    return dt.datetime(2025, 1, day)


def change(number, operation, day, contract=1, status="active"):
    return (number, operation, at(day), None, contract, 7, 70, "Plan", status, dt.date(2025, 1, 1), None, None)


def rows(df):
    return sorted((r["member_membership_id"], r["valid_from"], r["valid_to"], r["membership_status"]) for r in df.collect())


def scanned(changes):
    """Versions by one scan of every contract's changes in order."""
    last = {}
    for r in {r["change_id"]: r for r in changes}.values():
        key = (r["member_membership_id"], r["changed_at"])
        last[key] = max(last.get(key, r), r, key=lambda x: x["change_id"])
    found = []
    for contract, of_one in itertools.groupby(sorted(last), key=lambda k: k[0]):
        open_version = None
        for key in of_one:
            r = last[key]
            state = None if r["operation"] == "delete" else tuple(r[c] for c in (
                "member_id", "membership_name", "membership_status", "start_date", "end_date", "cancel_date"))
            if open_version and open_version[1] != state:
                found.append((contract, open_version[0], key[1], open_version[1]))
                open_version = None
            if state and not open_version:
                open_version = (key[1], state)
        if open_version:
            found.append((contract, open_version[0], None, open_version[1]))
    return sorted(found, key=str)


def test_versions_of_a_contract(spark):
    feed = [change(1, "insert", 1), change(2, "update", 3), change(3, "update", 5, status="canceled"), change(4, "update", 5),
            change(5, "delete", 8), change(6, "insert", 9), change(7, "update", 12, status="expired"), change(7, "update", 12, status="expired"),
            change(8, "delete", 2, contract=2), change(9, "insert", 4, contract=2)]
    versions = contract_versions(spark.createDataFrame(feed, CHANGES))
    assert rows(versions) == [(1, at(1), at(8), "active"), (1, at(9), at(12), "active"), (1, at(12), None, "expired"), (2, at(4), None, "active")]
    there = lambda day: sorted(r["member_membership_id"] for r in contracts_at(versions, dt.date(2025, 1, day)).collect())
    assert (there(3), there(4), there(8), there(11)) == ([1], [1, 2], [2], [1, 2])
    assert contracts_at(versions, dt.date(2025, 1, 9)).schema.names == SCHEMAS["memberships"].names


def test_late_changes_give_the_same_table_as_a_rebuild(spark, sf0001, tmp_path):
    feed = read_table(spark, sf0001, "membership_changes").collect()
    random.Random(3).shuffle(feed)
    history = ContractHistory(spark, str(tmp_path), merge_after=2)
    for part in range(5):
        history.add(spark.createDataFrame(feed[: (part + 1) * len(feed) // 5] if part == 4 else feed[part::5], CHANGES))
    found = sorted(((r[0], r[1], r[2], tuple(r)[3:]) for r in history.versions.read().collect()), key=str)
    assert found == scanned(feed)
    before = history.versions.last_update()
    history.add(spark.createDataFrame(feed, CHANGES))
    assert history.versions.last_update() == before


def test_differences_from_the_contracts(spark):
    versions = contract_versions(spark.createDataFrame([change(n, "insert", 1, contract=n) for n in (1, 2, 3)], CHANGES))
    held = contracts_at(versions, dt.date(2025, 2, 1)).collect()
    held = [r for r in held if r[0] == 1] + [(2, 7, 70, "Plan", "expired", dt.date(2025, 1, 1), None, at(3), None, None), (4, *held[0][1:])]
    found = {r[0]: (r[1], r[2]) for r in feed_differences(versions, spark.createDataFrame(held, SCHEMAS["memberships"])).collect()}
    assert found == {2: ("differs", ["membership_status", "cancel_date"]), 3: ("not in memberships", None), 4: ("not in feed", None)}


def test_keyed_table_replaces_all_rows_of_a_key(spark, tmp_path):
    frame = lambda *rows: spark.createDataFrame(rows, "k long, v string")
    table = KeyedTable(spark, str(tmp_path), "k", frame().schema, merge_after=2)
    assert table.read().count() == 0
    for number, (keys, new) in enumerate([((1, 2, 3), ((1, "a"), (1, "b"), (2, "c"), (3, "d"))), ((1, 2), ((1, "e"),)), ((3,), ((3, "f"),)), ((2, 1), ((2, "g"),))]):
        table.replace(frame(*[(k, None) for k in keys]), frame(*new), number)
        table.replace(frame(*[(k, None) for k in keys]), frame(*new), number)
    assert sorted(map(tuple, table.read().collect())) == [(2, "g"), (3, "f")]
    assert sorted(map(tuple, table.read(before=2).collect())) == [(1, "e"), (3, "d")]


def test_tasks_hold_a_bounded_number_of_changes(spark, monkeypatch):
    monkeypatch.setattr(contract_history, "CHANGES_PER_TASK", 100)
    changes = spark.range(1000).withColumnRenamed("id", "change_id")
    sizes = contract_history.dealt_out(changes, 1000, "change_id").groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 11 and max(r["count"] for r in sizes) < 200


def test_comparing_the_feed_deals_contracts_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(contract_history, "CHANGES_PER_TASK", 100)
    contracts = spark.range(2000).select(*[(F.col("id") if f.name == contract_history.CONTRACT else F.lit(None)).cast(f.dataType).alias(f.name)
                                           for f in contract_history.VERSION])
    gaps = contract_history.feed_differences(contracts, contracts.withColumn("membership_status", F.lit("active")))
    sizes = [r["count"] for r in gaps.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and max(sizes) < 200
