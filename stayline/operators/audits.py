"""Audits and reports over contracts, spells and spell outcomes.

Each is a grouped aggregate with map-side partial aggregation.  Distinct
counts over few groups are written as an explicit ``distinct`` on the full
tuple followed by a count, so the distinct work is spread by the whole tuple
rather than funnelled into one task per report group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.config import AGGREGATOR, DEFAULT, REGULAR, Settings
from stayline.functions.joins import one_row
from stayline.functions.exprs import (first_month_start_on_or_after, lit_date,
                                      month_starts_between, names_aggregator,
                                      ratio_half_up)


def distinct_count(df: DataFrame, keys: list[str], col: str, name: str) -> DataFrame:
    """Exact count of distinct non-NULL ``col`` per ``keys``, spread by the whole tuple."""
    return (df.where(F.col(col).isNotNull()).select(*keys, col).distinct()
            .groupBy(*keys).agg(F.count(F.lit(1)).alias(name)))


def segment_distribution(contracts: DataFrame) -> DataFrame:
    keys = ["branch_id", "segmento"]
    counts = contracts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_if(F.col("membership_status") == "active").alias("active"),
        F.count_if(F.col("membership_status") == "expired").alias("expired"),
        F.count_if(F.col("membership_status") == "canceled").alias("canceled"))
    members = distinct_count(contracts, keys, "member_id", "members")
    return counts.join(members, keys, "left").select(
        *keys, "contracts", F.coalesce("members", F.lit(0)).alias("members"),
        "active", "expired", "canceled")


def contract_reconciliation(scoped_memberships: DataFrame, contracts: DataFrame) -> DataFrame:
    a = scoped_memberships.agg(F.count(F.lit(1)).alias("row_count")) \
        .select(F.lit("memberships_in_scope").alias("source"), "row_count")
    b = contracts.agg(F.count(F.lit(1)).alias("row_count")) \
        .select(F.lit("contracts").alias("source"), "row_count")
    return a.unionByName(b)


def evidence_only_contracts(contracts: DataFrame) -> DataFrame:
    return contracts.where((F.col("segmento") == AGGREGATOR)
                           & ~names_aggregator(F.col("membership_name"))).select(
        "member_membership_id", "member_id", "membership_name",
        F.col("gympass_id").isNotNull().alias("has_gympass"),
        F.col("code_totalpass").isNotNull().alias("has_totalpass"))


def members_in_both_segments(df: DataFrame) -> DataFrame:
    return (df.groupBy("member_id")
            .agg(F.count_distinct("segmento").alias("_n"))
            .where(F.col("_n") >= 2).select("member_id"))


def multi_segment_contracts(contracts: DataFrame) -> DataFrame:
    both = members_in_both_segments(contracts)
    return contracts.join(both, "member_id", "left_semi").select(
        "member_membership_id", "member_id", "start_date", "data_efetiva_fim", "segmento")


def effective_end_violations(contracts: DataFrame) -> DataFrame:
    cancel_day = F.to_date("cancel_date")
    expected = F.when(cancel_day < F.col("end_date"), cancel_day).otherwise(F.col("end_date"))
    return (contracts.withColumn("expected_end", expected)
            .where(~F.col("data_efetiva_fim").eqNullSafe(F.col("expected_end")))
            .select("member_membership_id", "data_efetiva_fim", "expected_end"))


def spell_months(spells: DataFrame):
    return ratio_half_up(F.col("duration_days"), F.lit(3044), 1, scale=100, precision=10)


def spell_summary(spells: DataFrame) -> DataFrame:
    keys = ["branch_id", "segmento"]
    months = spell_months(spells).cast("double")
    g = spells.withColumn("_months", months).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("spells"),
        F.avg("_months").alias("mean_months"),
        F.percentile("_months", 0.5).alias("median_months"),
        F.avg("contracts_in_spell").cast("double").alias("mean_contracts"),
        F.count_if(F.col("spell_status") == "active").alias("active"),
        F.count_if(F.col("spell_status") == "ended").alias("ended"))
    members = distinct_count(spells, keys, "member_id", "members")
    return g.join(members, keys, "left").select(
        *keys, "spells", F.coalesce("members", F.lit(0)).alias("members"),
        "mean_months", "median_months", "mean_contracts", "active", "ended")


def contract_spell_integrity(contracts: DataFrame, spells: DataFrame) -> DataFrame:
    a = contracts.agg(F.count(F.lit(1)).alias("contracts"))
    b = spells.agg(F.coalesce(F.sum("contracts_in_spell"), F.lit(0)).cast("long").alias("in_spells"))
    return one_row(a, b).select("contracts", "in_spells",
                                 (F.col("contracts") == F.col("in_spells")).alias("equal"))


def multi_segment_spells(spells: DataFrame) -> DataFrame:
    both = members_in_both_segments(spells)
    return spells.join(both, "member_id", "left_semi").select(
        "member_id", "segmento", "spell_num", "spell_start", "spell_end", "spell_status")


def overlapping_spells(spells: DataFrame) -> DataFrame:
    """Same-segment spell pairs of a member that overlap; expected empty.

    Spells of a member and segment are sorted by number; each spell is compared
    with the running maximum end of the spells numbered before it, and only
    candidate pairs that pass that test are expanded by a join, so clean data
    costs one sort and no pairs.
    """
    w = (Window.partitionBy("member_id", "segmento").orderBy("spell_num")
         .rowsBetween(Window.unboundedPreceding, -1))
    flagged = spells.withColumn("_prev_max_end", F.max("spell_end").over(w)) \
        .where(F.col("_prev_max_end") >= F.col("spell_start"))
    b = flagged.select("member_id", "segmento", F.col("spell_num").alias("spell_num_b"),
                       F.col("spell_start").alias("start_b"))
    a = spells.select("member_id", "segmento", F.col("spell_num").alias("spell_num_a"),
                      F.col("spell_end").alias("end_a"))
    return (a.join(b, ["member_id", "segmento"])
            .where((F.col("spell_num_a") < F.col("spell_num_b"))
                   & (F.col("end_a") >= F.col("start_b")))
            .select("member_id", "segmento", "spell_num_a", "spell_num_b", "end_a", "start_b"))


def event_distribution(events: DataFrame) -> DataFrame:
    keys = ["segmento", "evento"]
    g = events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("spells"),
        F.avg("duration_days").alias("mean_duration_days"),
        F.avg("gap_any_days").alias("mean_gap_days"),
        F.min("spell_end").alias("first_end"),
        F.max("spell_end").alias("last_end"))
    members = distinct_count(events, keys, "member_id", "members")
    return g.join(members, keys, "left").select(
        *keys, "spells", F.coalesce("members", F.lit(0)).alias("members"),
        "mean_duration_days", "mean_gap_days", "first_end", "last_end")


def spell_event_integrity(spells: DataFrame, events: DataFrame) -> DataFrame:
    a = spells.agg(F.count(F.lit(1)).alias("spells"))
    b = events.agg(F.count(F.lit(1)).alias("events"))
    return one_row(a, b).select("spells", "events",
                                 (F.col("spells") == F.col("events")).alias("equal"))


def regular_churns(events: DataFrame) -> DataFrame:
    return events.where((F.col("segmento") == REGULAR) & (F.col("evento") == "CHURN"))


def monthly_churns(events: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    c = regular_churns(events).withColumn("month", F.trunc("churn_confirmed_date", "month")) \
        .where(F.col("month").between(lit_date(first_month), lit_date(last_month)))
    g = c.groupBy("month").agg(F.count(F.lit(1)).alias("churns"),
                               F.avg("duration_days").alias("mean_duration_days"))
    members = distinct_count(c, ["month"], "member_id", "members")
    return g.join(members, "month", "left").select(
        "month", "churns", F.coalesce("members", F.lit(0)).alias("members"),
        "mean_duration_days")


def migration_flows(events: DataFrame) -> DataFrame:
    return (events.where(F.col("evento") == "MIGRACAO")
            .groupBy(F.col("segmento").alias("from_segmento"),
                     F.col("next_spell_segmento").alias("to_segmento"))
            .agg(F.count(F.lit(1)).alias("migrations"),
                 F.avg("gap_any_days").alias("mean_gap_days"),
                 F.min("spell_end").alias("first_end"),
                 F.max("spell_end").alias("last_end")))


def monthly_churn_rate(spells: DataFrame, events: DataFrame, first_month: dt.date,
                       last_month: dt.date, high_pct: float = 20.0,
                       low_pct: float = 2.0) -> DataFrame:
    """REGULAR churns confirmed in a month over members active at its start, per branch.

    A spell is active at month start ``m`` when ``spell_start < m <= spell_end``.
    One pass over the outcome rows (which carry every spell column): each
    REGULAR spell emits the month starts it covers as "active" rows and, if it
    ended in churn, one "churn" row for its confirmation month, all in a single
    ``explode``; one aggregate then counts distinct active members and churns
    per branch and month.  ``spells`` is accepted for symmetry and not read.
    """
    reg = events.where(F.col("segmento") == REGULAR)
    lo, hi = lit_date(first_month), lit_date(last_month)
    first = F.greatest(F.add_months(F.trunc("spell_start", "month"), 1), lo)
    last = F.least(F.trunc("spell_end", "month"), hi)
    covered = F.when(F.col("spell_end").isNotNull(), month_starts_between(first, last)) \
        .otherwise(F.array().cast("array<date>"))
    active_rows = F.transform(covered, lambda m: F.struct(m.alias("month"), F.lit(False).alias("churn")))
    churn_month = F.trunc("churn_confirmed_date", "month")
    churn_row = F.when((F.col("evento") == "CHURN") & churn_month.between(lo, hi),
                       F.array(F.struct(churn_month.alias("month"), F.lit(True).alias("churn")))) \
        .otherwise(F.array().cast("array<struct<month:date,churn:boolean>>"))
    rows = reg.select("branch_id", "member_id",
                      F.explode(F.concat(active_rows, churn_row)).alias("r"))
    g = rows.groupBy("branch_id", F.col("r.month").alias("month")).agg(
        F.count_distinct(F.when(~F.col("r.churn"), F.col("member_id"))).alias("active"),
        F.count_if(F.col("r.churn")).alias("churns"))
    j = g.where(F.col("active") > 0)
    rate = ratio_half_up(F.col("churns"), F.col("active"), 2, scale=100, precision=7)
    return j.select(
        "branch_id", "month", "active", "churns", rate.alias("churn_rate_pct"),
        F.when(rate > high_pct, "HIGH").when(rate < low_pct, "LOW").otherwise("OK").alias("flag"))


def churn_drilldown(events: DataFrame, members: DataFrame, month: dt.date,
                    limit: int = 20) -> DataFrame:
    """The latest-ending REGULAR churns confirmed in ``month`` (a top-k report)."""
    c = regular_churns(events).where(F.trunc("churn_confirmed_date", "month") == lit_date(month))
    top = c.orderBy(F.col("spell_end").desc(), "member_id", "spell_num").limit(limit)
    m = members.select("member_id", "full_name", F.col("branch_id").alias("_home"))
    return top.join(m, "member_id", "left").select(
        "member_id", "spell_num", "full_name", F.coalesce("_home", "branch_id").alias("branch_id"),
        "spell_start", "spell_end", "churn_confirmed_date")


def top_plan_names(contracts: DataFrame, limit: int = 40) -> DataFrame:
    keys = ["membership_name", "segmento"]
    g = contracts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_if(F.col("membership_status") == "active").alias("active"))
    members = (contracts.select(*keys, "member_id").distinct()
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("members")))
    j = g.join(members, [g[k].eqNullSafe(members[k]) for k in keys], "left").select(
        g["membership_name"], g["segmento"], "contracts",
        F.coalesce("members", F.lit(0)).alias("members"), "active")
    return j.orderBy(F.col("contracts").desc(), F.col("membership_name").asc_nulls_first(),
                     "segmento").limit(limit)


def sample_size_estimate(spells: DataFrame, events: DataFrame, churn_from: dt.date,
                         month_from: dt.date, month_to: dt.date) -> DataFrame:
    churns = regular_churns(events).where(F.col("churn_confirmed_date") >= lit_date(churn_from)) \
        .agg(F.count(F.lit(1)).alias("churns"))
    reg = spells.where((F.col("segmento") == REGULAR) & F.col("spell_end").isNotNull())
    first = F.greatest(first_month_start_on_or_after(F.col("spell_start")), lit_date(month_from))
    last = F.least(F.trunc(F.date_sub("spell_end", 30), "month"), lit_date(month_to))
    neg = (reg.select("member_id", F.explode(month_starts_between(first, last)).alias("m"))
           .distinct().agg(F.count(F.lit(1)).alias("est_negatives")))
    j = one_row(churns, neg)
    pos = F.col("churns") * 3
    return j.select("churns", pos.alias("est_positives"), "est_negatives",
                    F.when((pos + F.col("est_negatives")) > 0,
                           pos / (pos + F.col("est_negatives"))).alias("positive_share"))


def approx_spell_quantiles(spells: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of spell length per segment.

    ``percentile_approx`` keeps a bounded summary per group, so it scales to
    any number of spells; its rank error is at most 1/accuracy of the count.
    """
    s = spells.where(F.col("duration_days").isNotNull())
    q = F.percentile_approx("duration_days", [0.25, 0.5, 0.75, 0.9], accuracy)
    return s.groupBy("segmento").agg(F.count(F.lit(1)).alias("spells"), q.alias("_q")).select(
        "segmento", "spells", *[F.col("_q")[i].cast("int").alias(n)
                                for i, n in enumerate(["q25", "q50", "q75", "q90"])])
