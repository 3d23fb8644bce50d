"""Labelled point-in-time sample spine for churn-model training.

A sample is a (member, reference date r) pair of a REGULAR member:

* positives sit 0, 15 and 30 days before the end of a spell that ended in
  churn (the last two only when still inside the spell);
* negatives sit on every month start where a REGULAR spell covers at least the
  next 30 days, once the member has been registered for 30 days.

Candidates are generated per spell with ``explode`` over the few dates each
spell covers (no calendar cross join), then reduced to one row per
``(member_id, reference_date)``: a positive beats a negative, a shorter
horizon beats a longer one, a later spell beats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.config import DEFAULT, REGULAR, Settings
from stayline.functions.exprs import (first_month_start_on_or_after, lit_date,
                                      month_starts_between)

SPINE_COLUMNS = ["sample_id", "member_id", "reference_date", "branch_id", "prediction_horizon",
                 "days_to_event", "churned_in_30d", "label_type"]


def positive_candidates(events: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """REGULAR churned spells, one candidate per horizon that falls inside the spell."""
    churned = events.where((F.col("segmento") == REGULAR) & (F.col("evento") == "CHURN")
                           & (F.col("spell_end") >= lit_date(settings.train_start)))
    horizons = F.array(*[F.struct(F.lit(name).alias("h"), F.lit(days).alias("d"))
                         for name, days in settings.horizons])
    c = churned.select("member_id", "branch_id", "spell_start", "spell_end",
                       F.explode(horizons).alias("hz"))
    r = F.date_sub(F.col("spell_end"), F.col("hz.d"))
    return (c.withColumn("reference_date", r)
            .where((F.col("hz.d") == 0) | (F.col("reference_date") >= F.col("spell_start")))
            .select("member_id", "branch_id", "spell_start", "reference_date",
                    F.col("hz.h").alias("prediction_horizon"),
                    F.col("hz.d").cast("int").alias("days_to_event"),
                    F.lit(True).alias("churned_in_30d"), F.lit("CHURN").alias("label_type"),
                    F.lit(0).alias("_rank"), F.col("hz.d").alias("_horizon_rank")))


def negative_candidates(spells: DataFrame, members: DataFrame,
                        settings: Settings = DEFAULT) -> DataFrame:
    """Month starts covered by a REGULAR spell for at least 30 more days.

    Each spell is expanded only over its own qualifying month starts, bounded
    by the training start, the cutoff minus 30 days and registration + 30 days.
    """
    grace = settings.churn_grace_days
    reg = spells.where((F.col("segmento") == REGULAR) & F.col("spell_end").isNotNull())
    m = members.select("member_id", F.to_date("register_date").alias("_reg_day"))
    j = reg.join(m, "member_id", "inner").where(F.col("_reg_day").isNotNull())
    first = F.greatest(first_month_start_on_or_after(F.col("spell_start")),
                       first_month_start_on_or_after(F.date_add("_reg_day", grace)),
                       lit_date(settings.train_start))
    last = F.least(F.trunc(F.date_sub("spell_end", grace), "month"),
                   F.trunc(F.date_sub(lit_date(settings.cutoff), grace), "month"))
    return j.select(
        "member_id", "branch_id", "spell_start",
        F.explode(month_starts_between(first, last)).alias("reference_date"),
        F.lit("active_snapshot").alias("prediction_horizon"),
        F.lit(None).cast("int").alias("days_to_event"),
        F.lit(False).alias("churned_in_30d"), F.lit("ACTIVE").alias("label_type"),
        F.lit(1).alias("_rank"), F.lit(0).alias("_horizon_rank"))


def sample_spine(events: DataFrame, spells: DataFrame, members: DataFrame,
                 settings: Settings = DEFAULT) -> DataFrame:
    """One labelled row per (member_id, reference_date), with the sample's spell start.

    ``spell_start`` identifies the REGULAR spell the sample came from and is
    kept for the tenure features.
    """
    cands = positive_candidates(events, settings).unionByName(
        negative_candidates(spells, members, settings))
    order = F.struct(F.col("_rank"), F.col("_horizon_rank"),
                     F.datediff(lit_date("1970-01-01"), F.col("spell_start")).alias("_late"))
    payload = F.struct("branch_id", "spell_start", "prediction_horizon", "days_to_event",
                       "churned_in_30d", "label_type")
    best = (cands.groupBy("member_id", "reference_date")
            .agg(F.min_by(payload, order).alias("s")))
    sample_id = F.concat(F.col("member_id").cast("string"), F.lit("_"),
                         F.date_format("reference_date", "yyyy-MM-dd"))
    return best.select(sample_id.alias("sample_id"), "member_id", "reference_date",
                       "s.branch_id", "s.prediction_horizon", "s.days_to_event",
                       "s.churned_in_30d", "s.label_type", "s.spell_start")


def scoring_spine(population: DataFrame, as_of) -> DataFrame:
    """A spine at ``as_of`` for the scoring population (one row per member)."""
    r = lit_date(as_of)
    sample_id = F.concat(F.col("member_id").cast("string"), F.lit("_"),
                         F.date_format(r, "yyyy-MM-dd"))
    return population.select(sample_id.alias("sample_id"), "member_id",
                             r.alias("reference_date"), "branch_id", "spell_start")
