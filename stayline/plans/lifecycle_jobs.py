"""Lifecycle jobs and their audits, each a function of (spark, data_dir).

Every job reads the raw extracts in ``data_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.config import DEFAULT, Settings
from stayline.operators import audits
from stayline.plans.layers import Layers

CONTRACT_COLUMNS = ["member_membership_id", "member_id", "branch_id", "start_date",
                    "end_date", "data_efetiva_fim", "segmento"]
SPELL_COLUMNS = ["member_id", "segmento", "spell_num", "branch_id", "spell_start",
                 "spell_end", "duration_days", "contracts_in_spell", "spell_status"]
OUTCOME_COLUMNS = ["member_id", "segmento", "spell_num", "spell_end", "next_spell_segmento",
                   "gap_any_days", "evento", "evento_mes", "churn_confirmed_date"]


def classified_contracts(spark: SparkSession, data_dir: str,
                         settings: Settings = DEFAULT) -> DataFrame:
    """Contracts of in-scope members with effective end and REGULAR/AGREGADOR segment."""
    return Layers(spark, data_dir, settings).contracts.select(*CONTRACT_COLUMNS)


def membership_spells(spark: SparkSession, data_dir: str,
                      settings: Settings = DEFAULT) -> DataFrame:
    """Same-segment contracts merged into continuous spells (gaps up to 30 days)."""
    return Layers(spark, data_dir, settings).spells.select(*SPELL_COLUMNS)


def spell_outcomes(spark: SparkSession, data_dir: str,
                   settings: Settings = DEFAULT) -> DataFrame:
    """Each spell labelled active, undetermined, churn, migration or renewal."""
    return Layers(spark, data_dir, settings).events.select(*OUTCOME_COLUMNS)


def monthly_churn_rate(spark: SparkSession, data_dir: str,
                       settings: Settings = DEFAULT) -> DataFrame:
    """Monthly REGULAR churn rate per branch, January 2025 to January 2026, flagged."""
    lay = Layers(spark, data_dir, settings)
    return audits.monthly_churn_rate(lay.spells, lay.events, dt.date(2025, 1, 1),
                                     dt.date(2026, 1, 1))


def segment_distribution(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Contracts and members per branch and segment, with status counts."""
    return audits.segment_distribution(Layers(spark, data_dir, settings).contracts)


def contract_reconciliation(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """In-scope source contracts beside the contract layer's row count."""
    lay = Layers(spark, data_dir, settings)
    scoped = lay.src.memberships.join(lay.scoped_members.select("member_id"), "member_id",
                                      "left_semi")
    return audits.contract_reconciliation(scoped, lay.contracts)


def evidence_only_contracts(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """AGREGADOR contracts found only through aggregator visit evidence."""
    return audits.evidence_only_contracts(Layers(spark, data_dir, settings).contracts)


def multi_segment_contracts(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Contract timelines of members with contracts in both segments."""
    return audits.multi_segment_contracts(Layers(spark, data_dir, settings).contracts)


def effective_end_violations(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Contracts whose effective end breaks the cancellation rule (expected empty)."""
    return audits.effective_end_violations(Layers(spark, data_dir, settings).contracts)


def spell_summary(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Spells per branch and segment: mean and median months, contracts, statuses."""
    return audits.spell_summary(Layers(spark, data_dir, settings).spells)


def contract_spell_integrity(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Every contract is counted in exactly one spell."""
    lay = Layers(spark, data_dir, settings)
    return audits.contract_spell_integrity(lay.contracts, lay.spells)


def multi_segment_spells(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Spell timelines of members with spells in both segments."""
    return audits.multi_segment_spells(Layers(spark, data_dir, settings).spells)


def overlapping_spells(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Overlapping same-segment spell pairs (expected empty)."""
    return audits.overlapping_spells(Layers(spark, data_dir, settings).spells)


def event_distribution(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Spell outcomes per segment and outcome with members, durations, gaps, dates."""
    return audits.event_distribution(Layers(spark, data_dir, settings).events)


def spell_event_integrity(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Every spell has exactly one outcome row."""
    lay = Layers(spark, data_dir, settings)
    return audits.spell_event_integrity(lay.spells, lay.events)


def monthly_churns(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """REGULAR churns by confirmation month, January 2025 to January 2026."""
    return audits.monthly_churns(Layers(spark, data_dir, settings).events,
                                 dt.date(2025, 1, 1), dt.date(2026, 1, 1))


def migration_flows(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Segment migrations by direction with mean gap and date range."""
    return audits.migration_flows(Layers(spark, data_dir, settings).events)


def churn_drilldown(spark, data_dir, settings: Settings = DEFAULT,
                    month: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """The 20 latest-ending REGULAR churns confirmed in a month, with member details."""
    lay = Layers(spark, data_dir, settings)
    return audits.churn_drilldown(lay.events, lay.members, month)


def top_plan_names(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """The 40 commonest plan name and segment pairs."""
    return audits.top_plan_names(Layers(spark, data_dir, settings).contracts)


def sample_size_estimate(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Expected positive and negative training samples before building them."""
    lay = Layers(spark, data_dir, settings)
    return audits.sample_size_estimate(lay.spells, lay.events, dt.date(2025, 3, 1),
                                       dt.date(2025, 3, 1), dt.date(2025, 12, 1))


def approx_spell_quantiles(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Approximate quartiles and 90th percentile of spell length per segment."""
    return audits.approx_spell_quantiles(Layers(spark, data_dir, settings).spells)


def data_freshness(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Latest date and staleness of in-scope entries, contracts and receivables."""
    lay = Layers(spark, data_dir, settings)
    b = list(settings.branches)
    as_of = F.lit(str(settings.cutoff)).cast("date")
    e = lay.entries.where(F.col("branch_id").isin(b)).agg(
        F.max(F.to_date("entry_date")).alias("latest_date")).select(
        F.lit("entries").alias("source"), "latest_date")
    c = lay.contracts.agg(F.max(F.greatest(F.col("start_date"), F.to_date("cancel_date")))
                          .alias("latest_date")).select(F.lit("contracts").alias("source"),
                                                        "latest_date")
    r = lay.receivables.where(F.col("branch_id").isin(b)).agg(
        F.max("receiving_date").alias("latest_date")).select(
        F.lit("receivables").alias("source"), "latest_date")
    u = e.unionByName(c).unionByName(r)
    stale = F.datediff(as_of, F.col("latest_date"))
    return u.select("source", "latest_date", stale.alias("days_stale"),
                    (stale > 3).alias("concern"))
