"""Scoring rules: risk tier, churn type, playbook choice and the playbook catalogue.

All rules are column expressions; the playbook catalogue is a fixed-size
dimension (a handful of rows that does not grow with the data), joined plainly:
Spark broadcasts it by its size in bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.config import DEFAULT, Settings

# Playbook of each (tier, churn type); DEFAULT takes its tier's FINANCIAL playbook.
PLAYBOOK_OF = {
    ("HIGH", "BEHAVIORAL"): "PB_HIGH_BEHAVIORAL",
    ("HIGH", "FINANCIAL"): "PB_HIGH_FINANCIAL",
    ("HIGH", "FULL"): "PB_HIGH_FULL",
    ("HIGH", "DEFAULT"): "PB_HIGH_FINANCIAL",
    ("MEDIUM", "BEHAVIORAL"): "PB_MEDIUM_BEHAVIORAL",
    ("MEDIUM", "FINANCIAL"): "PB_MEDIUM_FINANCIAL",
    ("MEDIUM", "DEFAULT"): "PB_MEDIUM_FINANCIAL",
}
FALLBACK_PLAYBOOK = "PB_LOW_ACTIVE"


def risk_tier(p: Column, settings: Settings = DEFAULT) -> Column:
    """HIGH from 0.70, MEDIUM from 0.40, else LOW; boundaries go to the higher tier."""
    return (F.when(p >= F.lit(settings.high_risk), "HIGH")
            .when(p >= F.lit(settings.medium_risk), "MEDIUM").otherwise("LOW"))


def tier_rank(tier: Column) -> Column:
    return (F.when(tier == "HIGH", 2).when(tier == "MEDIUM", 1)
            .when(tier == "LOW", 0))


def churn_type(tier: Column, days_since_last_checkin: Column, has_open_receivable: Column,
               is_defaulter: Column, settings: Settings = DEFAULT) -> Column:
    """Why a member is at risk; NULL comparisons count as false, NULL recency as absent."""
    absent = days_since_last_checkin.isNull() | (days_since_last_checkin >= settings.absence_days)
    is_open = F.coalesce(has_open_receivable, F.lit(False))
    default = F.coalesce(is_defaulter, F.lit(False))
    return (F.when(tier == "LOW", "NONE").when(default, "DEFAULT")
            .when(absent & is_open, "FULL").when(absent, "BEHAVIORAL")
            .when(is_open, "FINANCIAL").otherwise("NONE"))


def playbook_id(tier: Column, ctype: Column, playbook_of: dict | None = None,
                fallback: str = FALLBACK_PLAYBOOK) -> Column:
    """Playbook for a (tier, churn type); pairs the mapping lacks get ``fallback``."""
    mapping = F.create_map(*[x for (t, c), pb in (playbook_of or PLAYBOOK_OF).items()
                             for x in (F.lit(f"{t}|{c}"), F.lit(pb))])
    return F.coalesce(F.try_element_at(mapping, F.concat_ws("|", tier, ctype)), F.lit(fallback))


def playbook_steps(playbooks: DataFrame) -> DataFrame:
    """One row per non-NULL step of every playbook, inactive ones included."""
    return (playbooks.select("playbook_id", "priority", "is_active",
                             F.explode("actions").alias("a"))
            .where(F.col("a").isNotNull())
            .select("playbook_id", F.col("a.step").alias("step"), F.col("a.type").alias("type"),
                    F.col("a.delay_days").alias("delay_days"),
                    F.col("a.assigned_to").alias("assigned_to"), "priority", "is_active"))


def with_playbook(df: DataFrame, playbooks: DataFrame, tier: str = "risk_tier",
                  ctype: str = "churn_type") -> DataFrame:
    """Add ``playbook_id`` and its ``priority`` (NULL if the catalogue lacks it)."""
    cat = playbooks.select(F.col("playbook_id").alias("_pb"), "priority")
    d = df.withColumn("playbook_id", playbook_id(F.col(tier), F.col(ctype)))
    return d.join(cat, d["playbook_id"] == cat["_pb"], "left").drop("_pb")
