"""Membership lifecycle: classified contracts, spells and spell outcomes.

Everything is keyed by ``member_id``: one hash shuffle of contracts (plus the
member's aggregator evidence days) feeds the evidence lookup, the spell
numbering, the spell aggregate and the look-ahead windows, because a
partitioning on ``member_id`` satisfies every later clustering on
``(member_id, ...)``.  A member's partition holds their contracts and distinct
evidence days, which are bounded by the calendar, not by raw visit volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.config import AGGREGATOR, DEFAULT, REGULAR, Settings
from stayline.functions.exprs import (is_aggregator_evidence, lit_date, month_start,
                                      names_aggregator, ratio_half_up)

MEMBER_ATTRS = ("branch_id", "branch_name", "gympass_id", "code_totalpass",
                "register_date", "gender", "birth_date")


def scoped_members(members: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Members whose home branch is in scope, one row per member_id."""
    return (members.where(F.col("branch_id").isin(list(settings.branches)))
            .dropDuplicates(["member_id"]))


def effective_end(end_date, cancel_date):
    """Scheduled end, or the cancellation day when that comes first; NULL end stays NULL."""
    cancel_day = F.to_date(cancel_date)
    return F.when(cancel_day.isNotNull() & (cancel_day < end_date), cancel_day).otherwise(end_date)


def aggregator_evidence_days(entries: DataFrame) -> DataFrame:
    """Distinct (member_id, day) with a turnstile message proving an aggregator visit.

    Reduced map-side before the shuffle, so a member with many visits sends at
    most one row per day per input split.
    """
    return (entries.where(is_aggregator_evidence(F.col("block_reason")))
            .select("member_id", F.to_date("entry_date").alias("day"))
            .distinct())


def classify_contracts(memberships: DataFrame, members: DataFrame, entries: DataFrame,
                       settings: Settings = DEFAULT) -> DataFrame:
    """Contracts of in-scope members with effective end and segment.

    A contract is AGREGADOR when its plan name names an aggregator, or when the
    member holds a pass id and has an aggregator evidence day inside
    ``[start_date, end_date]``; otherwise REGULAR.

    The evidence test is a backward as-of lookup, not a range join: contract
    starts and evidence days of a member are sorted together (latest first) and
    a running minimum gives the earliest evidence day on or after each start.
    """
    m = scoped_members(members, settings).select("member_id", *MEMBER_ATTRS)
    c = (memberships.join(m, "member_id", "inner")
         .withColumn("data_efetiva_fim", effective_end(F.col("end_date"), F.col("cancel_date")))
         .withColumn("_by_name", names_aggregator(F.col("membership_name")))
         .withColumn("_has_pass", F.col("gympass_id").isNotNull() | F.col("code_totalpass").isNotNull()))
    cols = c.columns
    ev = aggregator_evidence_days(entries)
    ev_rows = ev.select(
        *[F.lit(None).cast(c.schema[x].dataType).alias(x) for x in cols if x != "member_id"],
        "member_id", F.col("day").alias("_ev_day"), F.col("day").alias("_at"), F.lit(1).alias("_kind"))
    c_rows = c.select(*[x for x in cols if x != "member_id"], "member_id",
                      F.lit(None).cast("date").alias("_ev_day"),
                      F.col("start_date").alias("_at"), F.lit(0).alias("_kind"))
    both = c_rows.unionByName(ev_rows)
    w = (Window.partitionBy("member_id").orderBy(F.col("_at").desc(), F.col("_kind").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    next_ev = F.min("_ev_day").over(w)
    out = (both.withColumn("_next_ev", next_ev).where(F.col("_kind") == 0)
           .withColumn("segmento", F.when(
               F.col("_by_name") | (F.col("_has_pass") & F.col("_next_ev").isNotNull()
                                    & (F.col("_next_ev") <= F.col("end_date"))),
               F.lit(AGGREGATOR)).otherwise(F.lit(REGULAR))))
    return out.select(*[x for x in cols if not x.startswith("_")], "segmento")


def number_spells(contracts: DataFrame, gap_days: int = 30) -> DataFrame:
    """Gaps-and-islands: tag each contract with its spell number within (member, segment).

    A contract opens a new spell when no earlier contract (in start, end, id
    order) has an effective end, or when it starts more than ``gap_days`` after
    the running maximum of earlier ends.  The running maximum, not the previous
    row, is what lets a long contract absorb shorter ones nested inside it.
    """
    w = (Window.partitionBy("member_id", "segmento")
         .orderBy(F.col("start_date"), F.col("data_efetiva_fim").asc_nulls_last(),
                  F.col("member_membership_id")))
    prev_max = F.max("data_efetiva_fim").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = contracts.withColumn(
        "_new", (prev_max.isNull()
                 | (F.datediff(F.col("start_date"), prev_max) > gap_days)).cast("int"))
    return flagged.withColumn(
        "spell_num", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding,
                                                      Window.currentRow)).cast("long")
    ).drop("_new")


def sorted_distinct(col: str):
    """Sorted distinct values of a column within a group, keeping NULL (last)."""
    return F.array_sort(F.array_distinct(
        F.transform(F.collect_list(F.struct(F.col(col).alias("v"))), lambda s: s["v"])))


def build_spells(numbered: DataFrame) -> DataFrame:
    """One row per (member, segment, spell) with dates, duration, contracts and status."""
    g = numbered.groupBy("member_id", "segmento", "spell_num").agg(
        F.first("branch_id").alias("branch_id"),
        F.first("branch_name").alias("branch_name"),
        F.min("start_date").alias("spell_start"),
        F.max("data_efetiva_fim").alias("spell_end"),
        F.count(F.lit(1)).alias("contracts_in_spell"),
        sorted_distinct("membership_name").alias("membership_names"),
        sorted_distinct("membership_id").alias("membership_ids"),
        F.bool_or(F.col("membership_status") == "active").alias("_any_active"),
    )
    days = F.datediff("spell_end", "spell_start")
    return g.select(
        "member_id", "segmento", "spell_num", "branch_id", "branch_name",
        "spell_start", "spell_end", days.alias("duration_days"),
        ratio_half_up(days, F.lit(3044), 1, scale=100, precision=10).alias("duration_months"),
        "contracts_in_spell", "membership_names", "membership_ids",
        F.when(F.col("_any_active"), "active").otherwise("ended").alias("spell_status"))


def spells_from_contracts(contracts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return build_spells(number_spells(contracts, settings.spell_gap_days))


def spell_outcomes(spells: DataFrame, settings: Settings = DEFAULT,
                   cutoff=None) -> DataFrame:
    """Label each spell ATIVO, INDETERMINADO, CHURN, MIGRACAO or RENOVACAO.

    "Next spell" is the member's next spell in any segment by start date
    (ties by segment, then number); the same-segment successor is tracked too.
    """
    cutoff_col = lit_date(cutoff or settings.cutoff)
    grace = settings.churn_grace_days
    w_any = Window.partitionBy("member_id").orderBy("spell_start", "segmento", "spell_num")
    w_same = Window.partitionBy("member_id", "segmento").orderBy("spell_start", "spell_num")
    s = (spells
         .withColumn("next_spell_start", F.lead("spell_start").over(w_any))
         .withColumn("next_spell_segmento", F.lead("segmento").over(w_any))
         .withColumn("next_spell_num", F.lead("spell_num").over(w_any))
         .withColumn("next_same_start", F.lead("spell_start").over(w_same)))
    gap_any = F.datediff("next_spell_start", "spell_end")
    gap_same = F.datediff("next_same_start", "spell_end")
    no_next = F.col("next_spell_segmento").isNull()
    evento = (F.when(F.col("spell_status") == "active", "ATIVO")
              .when(no_next & (F.col("spell_end") > F.date_sub(cutoff_col, grace)), "INDETERMINADO")
              .when(no_next & (F.datediff(cutoff_col, F.col("spell_end")) > grace), "CHURN")
              .when((F.col("next_spell_segmento") != F.col("segmento")) & (gap_any <= grace),
                    "MIGRACAO")
              .when((gap_same > grace) & (no_next | (gap_any > grace)), "CHURN")
              .when(gap_any > grace, "CHURN")
              .otherwise("RENOVACAO"))
    out = (s.withColumn("gap_any_days", gap_any)
           .withColumn("gap_same_seg_days", gap_same)
           .withColumn("evento", evento)
           .withColumn("evento_mes", month_start(F.col("spell_end")))
           .withColumn("churn_confirmed_date",
                       F.when(F.col("evento") == "CHURN", F.date_add("spell_end", grace)))
           .withColumn("churn_confirmed_mes", month_start(F.col("churn_confirmed_date"))))
    return out.drop("membership_ids", "next_same_start")
