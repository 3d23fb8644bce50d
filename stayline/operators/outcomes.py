"""Outcome verification of issued scores, outcome reports and model monitoring.

Contacts are reduced to distinct (member_id, prediction_date) keys before any
join, so a double-logged step cannot inflate a count.  The latest-tier lookup
for tier movement reads one row per (model_version, member) on the version's
last scoring day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.config import DEFAULT, Settings
from stayline.functions.exprs import lit_date, ratio_half_up
from stayline.functions.joins import one_row
from stayline.operators.rules import risk_tier, tier_rank
from stayline.operators.scores import label_churned, latest_per


def contact_keys(executions: DataFrame) -> DataFrame:
    """Distinct (member_id, score_date) pairs that received a logged contact."""
    return (executions.where(F.col("prediction_date").isNotNull())
            .select("member_id", F.col("prediction_date").alias("score_date")).distinct()
            .withColumn("contacted", F.lit(True)))


def with_contacted(scores: DataFrame, executions: DataFrame) -> DataFrame:
    j = scores.join(contact_keys(executions), ["member_id", "score_date"], "left")
    return j.withColumn("contacted", F.coalesce("contacted", F.lit(False)))


def outcome_category(tier: Column, churned: Column, contacted: Column) -> Column:
    high = tier.isin("HIGH", "MEDIUM")
    return (F.when(high & churned, "TRUE_POSITIVE")
            .when(high & ~churned & contacted, "RECOVERED")
            .when(high, "FALSE_POSITIVE")
            .when((tier == "LOW") & churned, "FALSE_NEGATIVE")
            .when(tier == "LOW", "TRUE_NEGATIVE").otherwise("UNKNOWN"))


def latest_tiers(history: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per (model_version, member): tier of the member's latest-scored row on the
    version's last scoring day.

    The last days are one row per trained model, so they are broadcast; a shuffle
    on the version would send the whole history to a few tasks.
    """
    last_day = history.groupBy("model_version").agg(F.max("score_date").alias("_last"))
    on_last = history.join(F.broadcast(last_day), "model_version") \
        .where(F.col("score_date") == F.col("_last"))
    latest = latest_per(on_last.select("model_version", "member_id", "scored_at", "prediction_id",
                                       "churn_probability"),
                        ["model_version", "member_id"], ["scored_at", "prediction_id"])
    return latest.select("model_version", "member_id",
                         risk_tier(F.col("churn_probability"), settings).alias("_latest_tier"))


def tier_movement(tier: Column, latest: Column) -> Column:
    return (F.when(latest.isNull(), "CHURNED")
            .when(tier_rank(latest) < tier_rank(tier), "IMPROVED")
            .when(tier_rank(latest) > tier_rank(tier), "WORSENED").otherwise("STABLE"))


def verify(scores: DataFrame, history: DataFrame, events: DataFrame, executions: DataFrame,
           settings: Settings = DEFAULT) -> DataFrame:
    """Label ``scores`` (rows of ``history``): tier, churn, contact, category, movement."""
    s = scores.withColumn("risk_tier", risk_tier(F.col("churn_probability"), settings))
    s = label_churned(s, events, settings.outcome_window_days, "actual_churned")
    s = with_contacted(s, executions)
    s = s.join(latest_tiers(history, settings), ["model_version", "member_id"], "left")
    return (s.withColumn("outcome_category", outcome_category(F.col("risk_tier"),
                                                              F.col("actual_churned"),
                                                              F.col("contacted")))
            .withColumn("tier_movement", tier_movement(F.col("risk_tier"), F.col("_latest_tier")))
            .drop("_latest_tier"))


def due_for_verification(history: DataFrame, as_of: dt.date, min_age: int = 30,
                         max_age: int = 35) -> DataFrame:
    """Rows scored between ``max_age`` and ``min_age`` days before ``as_of``."""
    a = lit_date(as_of)
    return history.where(F.col("score_date").between(F.date_sub(a, max_age),
                                                     F.date_sub(a, min_age)))


# The table of issued scores: imported and own scores with their later outcomes.
SCORE_TABLE = ("prediction_id bigint, member_id bigint, branch_id bigint, "
               "scored_at timestamp_ntz, score_date date, churn_probability decimal(5,4), "
               "churn_type string, model_version string, issued_here boolean, "
               "actual_churned boolean, outcome_category string, tier_movement string, "
               "outcome_verified_at date")
OUTCOME_COLUMNS = ["actual_churned", "outcome_category", "tier_movement", "outcome_verified_at"]


def with_outcome_columns(history: DataFrame) -> DataFrame:
    """The history with empty outcome columns added where missing."""
    h = history
    for c, t in (("actual_churned", "boolean"), ("outcome_category", "string"),
                 ("tier_movement", "string"), ("outcome_verified_at", "date")):
        if c not in h.columns:
            h = h.withColumn(c, F.lit(None).cast(t))
    return h


def score_table_rows(scores: DataFrame, issued_here: bool) -> DataFrame:
    """``scores`` in the form of the score table, without outcomes yet."""
    s = with_outcome_columns(scores).withColumn("issued_here", F.lit(issued_here))
    return s.select(*[c.split()[0] for c in SCORE_TABLE.split(", ")])


def own_prediction_id() -> Column:
    """Id of a score issued here: the same on a re-run, and negative, which imported ids are not."""
    key = F.xxhash64("member_id", "score_date", "model_version")
    return F.lit(-1).cast("long") - F.shiftrightunsigned(key, 1)


def take_in_scores(stored: DataFrame, imported: DataFrame) -> DataFrame:
    """Rows of the score table's due days after the import brought new or corrected scores.

    Verified rows and scores issued here stay as stored; every other row is
    taken from the import as it is now.
    """
    keep = stored.where(F.col("outcome_verified_at").isNotNull() | F.col("issued_here"))
    new = score_table_rows(imported, False).join(keep.select("prediction_id"), "prediction_id",
                                                 "left_anti")
    return keep.unionByName(new)


def apply_outcomes(history: DataFrame, verified: DataFrame) -> DataFrame:
    """Keyed update by prediction_id: fill the outcome columns of rows not verified yet.

    Rows already verified keep their values; rows not in ``verified`` are unchanged.
    """
    h = with_outcome_columns(history)
    v = verified.select("prediction_id", *[F.col(c).alias(f"_new_{c}") for c in OUTCOME_COLUMNS])
    j = h.join(v, "prediction_id", "left")
    fresh = F.col("outcome_verified_at").isNull() & F.col("_new_outcome_verified_at").isNotNull()
    return j.select(*[F.when(fresh, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
                      if c in OUTCOME_COLUMNS else F.col(c) for c in h.columns])


def first_of_month(history: DataFrame) -> DataFrame:
    """Each member's first row of each calendar month over all versions."""
    keyed = history.withColumn("month", F.trunc("score_date", "month"))
    order = F.struct(F.col("score_date"), F.col("scored_at"), F.col("prediction_id"))
    cols = [c for c in keyed.columns if c not in ("member_id", "month")]
    best = keyed.groupBy("member_id", "month").agg(F.min_by(F.struct(*cols), order).alias("_r"))
    return best.select("member_id", "month", *[F.col(f"_r.{c}").alias(c) for c in cols])


def monthly_outcome_report(firsts: DataFrame) -> DataFrame:
    """Per branch, month and tier: totals, outcome categories, movements, success rate."""
    cat = F.col("outcome_category")
    mv = F.col("tier_movement")
    g = firsts.groupBy("branch_id", "month", "risk_tier").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("actual_churned").alias("churned"),
        F.count_if(cat == "TRUE_POSITIVE").alias("true_positive"),
        F.count_if(cat == "FALSE_POSITIVE").alias("false_positive"),
        F.count_if(cat == "RECOVERED").alias("recovered"),
        F.count_if(cat == "FALSE_NEGATIVE").alias("false_negative"),
        F.count_if(cat == "TRUE_NEGATIVE").alias("true_negative"),
        F.count_if(mv == "IMPROVED").alias("improved"),
        F.count_if(mv == "WORSENED").alias("worsened"),
        F.count_if(mv == "STABLE").alias("stable"))
    return g.withColumn("success_pct", ratio_half_up(F.col("churned") + F.col("recovered"),
                                                     F.col("total"), 1, scale=100, precision=5))


def recent_window(verified: DataFrame, as_of: dt.date, months: int = 3) -> DataFrame:
    a = lit_date(as_of)
    return verified.where((F.col("score_date") >= F.add_months(a, -months))
                          & (F.col("score_date") < a))


def concept_drift(verified: DataFrame, as_of: dt.date, months: int = 3,
                  max_error: float = 0.30) -> DataFrame:
    r = recent_window(verified, as_of, months)
    g = r.groupBy(F.trunc("score_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("churn_probability").cast("double")).alias("mean_probability"),
        F.avg(F.col("y").cast("double")).alias("actual_rate"))
    err = F.abs(F.col("mean_probability") - F.col("actual_rate")) / F.greatest(
        F.col("actual_rate"), F.lit(0.01))
    return g.withColumn("relative_error", err).withColumn("warning", err > max_error)


def hit_rate_by_tier(verified: DataFrame, executions: DataFrame, as_of: dt.date,
                     months: int = 3, settings: Settings = DEFAULT) -> DataFrame:
    r = recent_window(verified, as_of, months) \
        .withColumn("risk_tier", risk_tier(F.col("churn_probability"), settings))
    r = with_contacted(r, executions)
    churned = F.col("y") == 1
    g = r.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("total"),
                                   F.count_if(churned).alias("churned"),
                                   F.count_if(~churned & F.col("contacted")).alias("recovered"))
    return g.withColumn("hit_rate", (F.col("churned") + F.col("recovered")) / F.col("total"))


def model_health(drift: DataFrame, concept: DataFrame, hits: DataFrame, as_of: dt.date,
                 min_hit_rate: float = 0.50) -> DataFrame:
    """One-row status: retrain on any drift ALERT or a HIGH / MEDIUM hit rate under the floor."""
    d = drift.agg(F.count_if(F.col("status") == "ALERT").alias("drift_alerts"))
    h = hits.agg(F.max(F.when(F.col("risk_tier") == "HIGH", F.col("hit_rate"))).alias("high_hit_rate"),
                 F.max(F.when(F.col("risk_tier") == "MEDIUM", F.col("hit_rate")))
                 .alias("medium_hit_rate"))
    c = concept.agg(F.max("relative_error").alias("max_calibration_error"))
    j = one_row(d, h, c)
    low = (F.coalesce(F.col("high_hit_rate") < min_hit_rate, F.lit(False))
           | F.coalesce(F.col("medium_hit_rate") < min_hit_rate, F.lit(False)))
    return j.select(lit_date(as_of).alias("as_of"), "drift_alerts", "high_hit_rate",
                    "medium_hit_rate", "max_calibration_error",
                    F.when((F.col("drift_alerts") > 0) | low, "RETRAIN_RECOMMENDED")
                    .otherwise("HEALTHY").alias("status"))


def shadow_comparison(history: DataFrame, events: DataFrame, a: str, b: str,
                      last_verified: dt.date, settings: Settings = DEFAULT) -> DataFrame:
    """Pair versions ``a`` and ``b`` on member and day: agreement, gap and verified Brier."""
    keys = ["model_version", "member_id", "score_date"]
    latest = latest_per(history.where(F.col("model_version").isin(a, b))
                        .select(*keys, "scored_at", "prediction_id", "churn_probability"),
                        keys, ["scored_at", "prediction_id"])
    pa = latest.where(F.col("model_version") == a).select(
        "member_id", "score_date", F.col("churn_probability").alias("pa"))
    pb = latest.where(F.col("model_version") == b).select(
        "member_id", "score_date", F.col("churn_probability").alias("pb"))
    pairs = pa.join(pb, ["member_id", "score_date"])
    pairs = label_churned(pairs, events, settings.outcome_window_days)
    ver = F.col("score_date") <= lit_date(last_verified)
    y = F.col("churned").cast("double")
    g = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg((risk_tier(F.col("pa"), settings) == risk_tier(F.col("pb"), settings)).cast("double"))
        .alias("tier_agreement"),
        F.avg(F.abs(F.col("pa") - F.col("pb")).cast("double")).alias("mean_abs_diff"),
        F.count_if(ver).alias("verified_pairs"),
        F.avg(F.when(ver, (F.col("pa").cast("double") - y) ** 2)).alias("brier_a"),
        F.avg(F.when(ver, (F.col("pb").cast("double") - y) ** 2)).alias("brier_b"))
    return g
