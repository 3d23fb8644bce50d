"""Members' whereabouts over time: monthly balances, cohort retention, visits away from home, and what contacts led to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayline.config import AGGREGATOR, PAID, REGULAR
from stayline.functions.exprs import first_month_start_on_or_after, is_visit, lit_date, month_start, month_starts_between

SEGMENTS = (REGULAR, AGGREGATOR)


def with_last_day(spells: DataFrame, last: dt.date) -> DataFrame:
    """``spells`` with ``last_day``, up to ``last``: an active spell never ends, another without an end never counts."""
    end = F.when(F.col("spell_status") == "active", lit_date(last)).otherwise(F.col("spell_end"))
    return spells.withColumn("last_day", end).where("last_day is not null").withColumn("last_day", F.least("last_day", lit_date(last)))


def monthly_member_flow(spells: DataFrame, first: dt.date, as_of: dt.date) -> DataFrame:
    """Membership balance per branch, segment and month from ``first`` on, for months that end by ``as_of``.

    A spell is turned into the month starts it covers; each counts as the end of
    one month and the start of the next.
    """
    last = as_of.replace(day=1)
    covered = month_starts_between(F.greatest(first_month_start_on_or_after(F.col("spell_start")), lit_date(first)),
                                   month_start(F.col("last_day")))
    there = with_last_day(spells, last).select("member_id", "branch_id", "segmento", F.explode(covered).alias("on"))
    sides = there.select("member_id", "branch_id", "segmento", F.inline(F.array(
        F.struct(F.col("on").alias("month"), F.lit("start").alias("side")),
        F.struct(F.add_months("on", -1).alias("month"), F.lit("end").alias("side")))))
    present = lambda segment, side: F.bool_or((F.col("segmento") == segment) & (F.col("side") == side))
    months = (sides.where((F.col("month") >= lit_date(first)) & (F.col("month") < lit_date(last)))
              .groupBy("member_id", "branch_id", "month")
              .agg(*[present(segment, side).alias(f"{segment}_{side}") for segment in SEGMENTS for side in ("start", "end")]))
    known = months.join(spells.groupBy("member_id").agg(F.min("spell_start").alias("since")), "member_id")
    states = known.select("branch_id", "month", (F.col("since") < F.col("month")).alias("before"), F.inline(F.array(*[
        F.struct(F.lit(own).alias("segmento"), F.col(f"{own}_start").alias("start"), F.col(f"{own}_end").alias("end"),
                 F.col(f"{other}_start").alias("other_start"), F.col(f"{other}_end").alias("other_end"))
        for own, other in (SEGMENTS, SEGMENTS[::-1])]))).where("start or end")
    came, went = F.expr("end and not start"), F.expr("start and not end")
    return states.groupBy("branch_id", "segmento", "month").agg(
        F.count_if("start").alias("opening"),
        F.count_if(came & ~F.col("other_start") & ~F.col("before")).alias("joined"),
        F.count_if(came & ~F.col("other_start") & F.col("before")).alias("returned"),
        F.count_if(came & F.col("other_start")).alias("moved_in"), F.count_if(went & F.col("other_end")).alias("moved_out"),
        F.count_if(went & ~F.col("other_end")).alias("departed"), F.count_if("end").alias("closing"))


def cohort_retention_curve(spells: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of each branch's and start month's members in a REGULAR spell N months after their first one began.

    N runs while the whole cohort can be observed by ``as_of``.
    """
    regular = spells.where(F.col("segmento") == REGULAR)
    starts = regular.groupBy("member_id", "branch_id").agg(F.min("spell_start").alias("start"))
    starts = starts.withColumn("cohort_month", month_start(F.col("start")))
    after = F.explode(F.sequence(F.lit(0), F.floor(F.months_between(lit_date(as_of), "cohort_month")).cast("int") - 1)).alias("months_since_start")
    observed = F.add_months("cohort_month", 1) <= lit_date(as_of)
    grid = (starts.where(observed).groupBy("branch_id", "cohort_month").agg(F.count("*").alias("cohort_members"))
            .select("branch_id", "cohort_month", "cohort_members", after))
    # Month N of a member can fall into a spell only if N lies between both ends, give or take a shortened month.
    whole_months = lambda day: F.floor(F.months_between(day, F.col("start"))).cast("int")
    inside = (with_last_day(regular, as_of).join(starts.drop("branch_id"), "member_id").where("last_day >= spell_start")
              .select("member_id", "branch_id", "cohort_month", "start", "spell_start", "last_day", F.explode(F.sequence(
                  F.greatest(whole_months(F.col("spell_start")) - 1, F.lit(0)), whole_months(F.col("last_day")) + 1)).alias("months_since_start")))
    then = F.add_months("start", F.col("months_since_start"))
    retained = (inside.where(then.between(F.col("spell_start"), F.col("last_day"))).select("member_id", "branch_id", "cohort_month", "months_since_start")
                .distinct().groupBy("branch_id", "cohort_month", "months_since_start").agg(F.count("*").alias("retained")))
    members = F.coalesce("retained", F.lit(0))
    return (grid.join(retained, ["branch_id", "cohort_month", "months_since_start"], "left")
            .select("branch_id", "cohort_month", "months_since_start", "cohort_members", members.alias("retained_members"),
                    (members / F.col("cohort_members")).alias("retention_share")))


def branch_transfer_visits(population: DataFrame, entries: DataFrame, offline: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Members with more than half of their latest visits at one branch other than their own."""
    day = F.to_date("entry_date")
    visits = lambda table: (table.where(is_visit(F.col("entry_type")) & day.between(lit_date(as_of - dt.timedelta(days)), lit_date(as_of)))
                            .dropDuplicates(["entry_id"]).select("member_id", F.col("branch_id").alias("visited_branch_id"), day.alias("day")))
    per_branch = (visits(entries).union(visits(offline)).groupBy("member_id", "visited_branch_id")
                  .agg(F.count("*").alias("visits_there"), F.max("day").alias("last_visit")))
    home = F.col("visited_branch_id") == F.col("home_branch_id")
    member = Window.partitionBy("member_id")
    return (per_branch.join(population.select("member_id", F.col("branch_id").alias("home_branch_id")), "member_id")
            .withColumn("visits", F.sum("visits_there").over(member))
            .withColumn("last_home_visit", F.max(F.when(home, F.col("last_visit"))).over(member))
            .where(~home & (2 * F.col("visits_there") > F.col("visits")))
            .select("member_id", "home_branch_id", "visited_branch_id", "visits", "visits_there",
                    (F.col("visits_there") / F.col("visits")).alias("share_there"), "last_home_visit"))


def paid_between(periods: DataFrame, receivables: DataFrame) -> DataFrame:
    """``periods`` (``member_id``, ``after``, ``through`` and more) with the amount ``paid`` in each.

    A running total per member is read at both ends of a period, so no payment is joined with the periods around it.
    """
    amount = F.coalesce("amount_paid", F.lit(0)).cast("decimal(38,2)")
    payments = (receivables.where((F.col("status_conciliado") == PAID) & F.col("member_id").isNotNull() & F.col("receiving_date").isNotNull())
                .groupBy("member_id", F.col("receiving_date").alias("day")).agg(F.sum(amount).cast("decimal(38,2)").alias("amount")))
    ends = periods.select("member_id", F.explode(F.array("after", "through")).alias("day")).distinct().withColumn("asked", F.lit(True))
    running = F.sum("amount").over(Window.partitionBy("member_id").orderBy("day").rangeBetween(Window.unboundedPreceding, 0))
    totals = (payments.unionByName(ends, allowMissingColumns=True).withColumn("total", F.coalesce(running, F.lit(0))).where("asked")
              .select("member_id", "day", "total"))
    at = lambda end: totals.select("member_id", F.col("day").alias(end), F.col("total").alias(f"total_{end}"))
    return (periods.join(at("after"), ["member_id", "after"]).join(at("through"), ["member_id", "through"])
            .withColumn("paid", F.col("total_through") - F.col("total_after")).drop("total_after", "total_through"))


def playbook_effectiveness(scores: DataFrame, receivables: DataFrame, window_days: int) -> DataFrame:
    """Later churn and payments per playbook, of contacted and other members.

    ``scores`` has ``member_id``, ``score_date``, ``playbook_id``, ``contacted`` and ``churned``.
    """
    periods = scores.withColumn("after", F.col("score_date")).withColumn("through", F.date_add("score_date", window_days))
    return paid_between(periods, receivables).groupBy("playbook_id", "contacted").agg(
        F.count("*").alias("scores"), F.count_if("churned").alias("churned"), (F.count_if("churned") / F.count("*")).alias("churn_rate"),
        (F.sum("paid").cast("double") / F.count("*")).alias("mean_paid"))
