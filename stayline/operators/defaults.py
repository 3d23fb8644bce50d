"""When members were in default, rebuilt from the dates of their payments.

A receivable's status says how things stand today.  Its dates tell since when
an instalment was open and when it was paid, so the past can be told without
projecting today's status into it.

Each table is first reduced to one row per member and day.  A single pass over
a member's days then keeps running totals of what is open, so an account
that holds a large share of all rows is no more work than its days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.functions.exprs import lit_date

#: A member who paid within so many days isn't in default.
GRACE_DAYS = 30


def account_changes(receivables: DataFrame, as_of: dt.date,
                    grace_days: int = GRACE_DAYS) -> DataFrame:
    """Per member and day up to ``as_of``: change in open instalments and in what they
    amount to, and whether a payment came in.

    The day on which a payment's grace ends has a row too, as default may begin there.
    """
    paid = F.col("status_conciliado") == "RECEBIDO"
    due, received = F.col("reference_date"), F.col("receiving_date")
    was_open = (F.col("status_conciliado") == "EM ABERTO") | (paid & (received > due))
    amount = F.coalesce("amount", F.lit(0))

    def change(applies, day, sign, payment=False):
        return F.when(applies, F.struct(
            day.alias("day"), F.lit(sign).alias("opened"), (amount * sign).alias("owed"),
            F.lit(payment).alias("payment")))

    changes = F.array_compact(F.array(
        change(was_open, due, 1), change(paid & (received > due), received, -1),
        change(paid, received, 0, True), change(paid, F.date_add(received, grace_days + 1), 0)))
    return (receivables.where(F.col("member_id").isNotNull())
            .select("member_id", F.inline(changes)).where(F.col("day") <= lit_date(as_of))
            .groupBy("member_id", "day")
            .agg(F.sum("opened").alias("opened"), F.sum("owed").alias("owed"),
                 F.max("payment").alias("payment")))


def default_periods(receivables: DataFrame, visits: DataFrame, as_of: dt.date,
                    grace_days: int = GRACE_DAYS) -> DataFrame:
    """One row per member and unbroken run of days in default, up to ``as_of``.

    A member is in default while an instalment is open and the last payment lies
    more than ``grace_days`` back; who has never paid isn't.  ``default_until`` is
    NULL for a run that still goes on.  ``owed`` is what was open on the run's last
    day, repeated receivables as they are.  ``visits`` has one row per visit; those
    on the run's days are counted.  Rows without a member don't count.
    """
    changes = account_changes(receivables, as_of, grace_days)
    trained = (visits.select("member_id", F.to_date("entry_date").alias("day"))
               .where(F.col("member_id").isNotNull() & (F.col("day") <= lit_date(as_of)))
               .groupBy("member_id", "day").agg(F.count(F.lit(1)).alias("visits")))
    by_day = Window.partitionBy("member_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (changes.join(trained, ["member_id", "day"], "full")
            .withColumns({"open": F.sum("opened").over(so_far), "owed": F.sum("owed").over(so_far),
                          "last_paid": F.max(F.when(F.col("payment"), F.col("day"))).over(so_far),
                          "next_day": F.lead("day").over(by_day)})
            .withColumn("in_default", F.coalesce(
                (F.col("open") > 0) & (F.datediff("day", "last_paid") > grace_days), F.lit(False)))
            .withColumn("run", F.count_if(~F.col("in_default")).over(so_far)))
    last = F.max_by(F.struct("next_day", "owed"), "day")
    return (days.where("in_default").groupBy("member_id", "run")
            .agg(F.min("day").alias("default_from"), last.alias("last"),
                 F.coalesce(F.sum("visits"), F.lit(0)).alias("visits"))
            .select("member_id", "default_from", F.date_sub("last.next_day", 1).alias("default_until"),
                    F.col("last.owed").cast("decimal(18,2)").alias("owed"), "visits"))
