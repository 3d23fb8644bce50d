"""Jobs over issued scores, outcomes, contacts and monitoring; each a function of
(spark, data_dir).

Stateful jobs (outcome updates, the execution log) keep their tables under the
session's workspace in a folder derived from ``data_dir``.  Running a job again
on the same extracts changes nothing; once rows were added or corrected, it
returns what a first run on them would, except for outcomes already verified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.config import DEFAULT, Settings
from stayline.functions.exprs import lit_date
from stayline.operators import executions as EX
from stayline.operators import features as FT
from stayline.operators import outcomes as OC
from stayline.operators import drift, raw_checks, rules, scores, scoring
from stayline.operators.kpis import latest_segment_key
from stayline.operators.samples import scoring_spine
from stayline.plans.layers import Layers
from stayline.session import checkpointed, path_exists, state_root
from stayline.sources.layer_store import LayerStore
from stayline.sources.partitioned_table import PartitionedTable


def _history(lay: Layers, model_version: str | None = None) -> DataFrame:
    h = lay.src.score_history
    return h if model_version is None else h.where(F.col("model_version") == model_version)


def _verified(lay: Layers, model_version: str | None = None) -> DataFrame:
    return scores.verified_scores(_history(lay, model_version), lay.events,
                                  lay.settings.last_verified_day,
                                  lay.settings.outcome_window_days)


# --- score metrics -----------------------------------------------------------

def score_average_precision(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Average precision of verified scores, per model version."""
    return scores.average_precision(_verified(Layers(spark, data_dir, settings)))


def score_roc_auc(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """ROC AUC of verified scores (ties count half), per model version."""
    return scores.roc_auc(_verified(Layers(spark, data_dir, settings)))


def score_brier(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Brier score of verified scores, per model version."""
    return scores.brier(_verified(Layers(spark, data_dir, settings)))


def precision_top_fraction(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Churned share of the top fifth of verified scores, per model version."""
    return scores.precision_top_fraction(_verified(Layers(spark, data_dir, settings)))


def reliability_table(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Mean probability against observed churn per probability bin."""
    return scores.reliability_table(_verified(Layers(spark, data_dir, settings)))


def threshold_sweep(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Precision and recall at thresholds 0.05 to 0.95."""
    return scores.threshold_sweep(_verified(Layers(spark, data_dir, settings)))


# --- rules and playbooks -----------------------------------------------------

def risk_tier_assignment(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Risk tier of every issued score."""
    h = Layers(spark, data_dir, settings).src.score_history
    return h.select("prediction_id", "churn_probability",
                    rules.risk_tier(F.col("churn_probability"), settings).alias("risk_tier"))


def playbook_assignment(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Playbook and its priority for every issued score."""
    src = Layers(spark, data_dir, settings).src
    h = src.score_history.select(
        "prediction_id", rules.risk_tier(F.col("churn_probability"), settings).alias("risk_tier"),
        "churn_type")
    return rules.with_playbook(h, src.playbooks).select(
        "prediction_id", "risk_tier", "churn_type", "playbook_id", "priority")


def playbook_steps(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """One row per ordered step of every playbook."""
    return rules.playbook_steps(Layers(spark, data_dir, settings).src.playbooks)


def scoring_summary(spark, data_dir, settings: Settings = DEFAULT,
                    day: dt.date | None = None) -> DataFrame:
    """Counts and shares of one day's scores by tier, churn type and playbook."""
    src = Layers(spark, data_dir, settings).src
    h = src.score_history.where(F.col("score_date") == lit_date(day or settings.summary_day))
    kept = scores.latest_per(h.select("model_version", "member_id", "scored_at", "prediction_id",
                                      "churn_probability", "churn_type"),
                             ["model_version", "member_id"], ["scored_at", "prediction_id"])
    kept = kept.withColumn("risk_tier", rules.risk_tier(F.col("churn_probability"), settings))
    kept = kept.withColumn("playbook_id", rules.playbook_id(F.col("risk_tier"), F.col("churn_type")))
    long = kept.select("model_version", F.explode(F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
          for d in ("risk_tier", "churn_type", "playbook_id")])).alias("d"))
    g = long.groupBy("model_version", "d.dimension", "d.value").agg(
        F.count(F.lit(1)).alias("members"))
    tot = kept.groupBy("model_version").agg(F.count(F.lit(1)).alias("_kept"))
    return g.join(tot, "model_version").select(
        "model_version", "dimension", "value", "members",
        (F.col("members") / F.col("_kept")).alias("share"))


def shadow_comparison(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Shadow against production version on the same members and days."""
    lay = Layers(spark, data_dir, settings)
    return OC.shadow_comparison(lay.src.score_history, lay.events, settings.compare_version,
                                settings.shadow_version, settings.last_verified_day, settings)


def risk_worklist(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Each member's latest production score at risk, with playbook and first step."""
    lay = Layers(spark, data_dir, settings)
    prod = lay.src.score_history.where(F.col("model_version") != settings.shadow_version)
    latest = scores.latest_per(
        prod.select("member_id", "branch_id", "score_date", "scored_at", "prediction_id",
                    "churn_probability", "churn_type"),
        ["member_id"], ["score_date", "scored_at", "prediction_id"])
    t = latest.withColumn("risk_tier", rules.risk_tier(F.col("churn_probability"), settings)) \
        .where(F.col("risk_tier").isin("HIGH", "MEDIUM")) \
        .withColumn("playbook_id", rules.playbook_id(F.col("risk_tier"), F.col("churn_type")))
    first = rules.playbook_steps(lay.src.playbooks).where(F.col("step") == 1) \
        .groupBy("playbook_id").agg(F.first("type").alias("first_step_type"))
    state = lay.events.groupBy("member_id").agg(
        F.min_by("evento", latest_segment_key()).alias("_last_evento"))
    j = t.join(first, "playbook_id", "left").join(state, "member_id", "left")
    return j.select("member_id", "branch_id", "score_date", "churn_probability", "risk_tier",
                    "playbook_id", "first_step_type",
                    F.when(F.col("_last_evento") == "MIGRACAO", "MIGRADO").otherwise("EM_RISCO")
                    .alias("member_state"))


# --- outcomes ----------------------------------------------------------------

VERIFICATION_COLUMNS = ["prediction_id", "member_id", "score_date", "model_version", "risk_tier",
                        "actual_churned", "outcome_category", "tier_movement",
                        "outcome_verified_at"]


def score_table(spark: SparkSession, data_dir: str) -> PartitionedTable:
    """Issued scores by score_date: those of ``daily_scoring`` from the day they are
    issued, imported ones from the day they fall due for verification."""
    return PartitionedTable(spark, state_root(spark, data_dir, "history"), "score_date",
                            OC.SCORE_TABLE)


def outcome_verification(spark, data_dir, settings: Settings = DEFAULT,
                         as_of: dt.date | None = None) -> DataFrame:
    """Verify scores 30 to 35 days old (``settings.verification_age``) in the score table.

    Covers imported scores and those issued by ``daily_scoring``.  Only the due
    days' partitions are read and replaced; rows verified by an earlier run keep
    their outcome.
    """
    as_of = as_of or settings.cutoff
    lay = Layers(spark, data_dir, settings.with_(cutoff=as_of))
    table = score_table(spark, data_dir)
    imported = lay.src.score_history
    scores_now = imported
    rows = OC.score_table_rows(OC.due_for_verification(imported, as_of, *settings.verification_age),
                               False)
    if table.exists():
        own = table.read().where("issued_here").select(*imported.columns)
        scores_now = imported.unionByName(own)
        rows = OC.take_in_scores(
            OC.due_for_verification(table.read(), as_of, *settings.verification_age),
            OC.due_for_verification(imported, as_of, *settings.verification_age))
    open_rows = rows.where(F.col("outcome_verified_at").isNull()).select(*imported.columns)
    verified = OC.verify(open_rows, scores_now, lay.events, lay.src.executions, settings) \
        .withColumn("outcome_verified_at", lit_date(as_of))
    table.replace_partitions(OC.apply_outcomes(rows, verified))
    due = OC.due_for_verification(table.read(), as_of, *settings.verification_age) \
        .where(F.col("outcome_verified_at").isNotNull())
    return due.withColumn("risk_tier", rules.risk_tier(F.col("churn_probability"), settings)) \
        .select(*VERIFICATION_COLUMNS)


def monthly_outcome_report(spark, data_dir, settings: Settings = DEFAULT,
                           model_version: str | None = None) -> DataFrame:
    """Per branch, month and tier: how each member's first score of the month turned out.

    All model versions together by default, or one ``model_version``.
    """
    lay = Layers(spark, data_dir, settings)
    h = _history(lay, model_version)
    firsts = OC.first_of_month(h).where(F.col("score_date") <= lit_date(settings.last_verified_day))
    v = OC.verify(firsts, h, lay.events, lay.src.executions, settings)
    return OC.monthly_outcome_report(v)


def concept_drift(spark, data_dir, settings: Settings = DEFAULT,
                  model_version: str | None = None) -> DataFrame:
    """Monthly predicted against observed churn rate over the last three months
    (all versions, or one ``model_version``)."""
    return OC.concept_drift(_verified(Layers(spark, data_dir, settings), model_version),
                            settings.cutoff)


def hit_rate_by_tier(spark, data_dir, settings: Settings = DEFAULT,
                     model_version: str | None = None) -> DataFrame:
    """Hit rate per risk tier over the last three months of verified scores
    (all versions, or one ``model_version``)."""
    lay = Layers(spark, data_dir, settings)
    return OC.hit_rate_by_tier(_verified(lay, model_version), lay.src.executions, settings.cutoff,
                               settings=settings)


def model_health_check(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """One-row model health status from feature drift, concept drift and hit rates."""
    from stayline.plans.sample_jobs import feature_drift
    lay = Layers(spark, data_dir, settings)
    v = _verified(lay)
    return OC.model_health(feature_drift(spark, data_dir, settings),
                           OC.concept_drift(v, settings.cutoff),
                           OC.hit_rate_by_tier(v, lay.src.executions, settings.cutoff,
                                               settings=settings),
                           settings.cutoff, settings.min_hit_rate)


# --- executions ----------------------------------------------------------------

def ingest_executions(spark: SparkSession, executions: DataFrame, history: DataFrame,
                      log_path: str) -> DataFrame:
    """Append new and corrected steps to the log; returns it without double logs, linked.

    The log keeps the steps as they were loaded, so re-loading the same rows (or
    replaying after a failed write) adds nothing.  Groups and links are worked
    out on reading: a late step can still open or join a group, and a step is
    linked as soon as its score is known.
    """
    new = executions
    if path_exists(spark, f"{log_path}/_SUCCESS"):
        new = EX.changed_steps(executions, EX.current_steps(spark.read.parquet(log_path)))
    loaded = F.lit(dt.datetime.now()).cast("timestamp_ntz")
    new.withColumn("loaded_at", loaded).write.mode("append").parquet(log_path)
    steps = EX.current_steps(spark.read.parquet(log_path))
    return EX.link_to_scores(EX.collapse_double_logs(steps), history)


def execution_log_ingest(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Load the execution log without double-logged steps, linked to scores."""
    src = Layers(spark, data_dir, settings).src
    path = state_root(spark, data_dir, "execution_log")
    return ingest_executions(spark, src.executions, src.score_history, path)


# --- raw inputs ----------------------------------------------------------------

def raw_input_load(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Constraint violations of the raw extracts; writes a validated copy of each.

    The copies keep every row except repeated entries (one row per entry_id).
    """
    src = Layers(spark, data_dir, settings).src
    report = raw_checks.constraint_violations(src.members, src.memberships, src.entries,
                                              src.receivables, settings.cutoff)
    root = state_root(spark, data_dir, "validated")
    store = LayerStore(spark, root)
    version = f"{dt.datetime.now():%Y%m%dT%H%M%S%f}"
    for name, df in (("members", src.members), ("memberships", src.memberships),
                     ("entries", src.entries.dropDuplicates(["entry_id"])),
                     ("receivables", src.receivables)):
        store.write(name, df, version)
    return report


# --- the day's scoring population and its rule inputs ---------------------------

def _population(lay: Layers, as_of: dt.date) -> DataFrame:
    return scoring.scoring_population(lay.contracts, lay.spells, as_of)


def scoring_population(spark, data_dir, settings: Settings = DEFAULT,
                       as_of: dt.date | None = None) -> DataFrame:
    """In-scope members with an active REGULAR contract, to be scored on ``as_of``."""
    as_of = as_of or settings.cutoff
    lay = Layers(spark, data_dir, settings.with_(cutoff=as_of))
    return _population(lay, as_of)


def scoring_features(lay: Layers, as_of: dt.date) -> DataFrame:
    """The population at ``as_of`` with all model features computed at that date."""
    spine = scoring_spine(scoring.scoring_population(lay.stable_contracts, lay.stable_events,
                                                     as_of), as_of)
    return lay.with_features(spine, as_of)


def churn_type_assignment(spark, data_dir, settings: Settings = DEFAULT,
                          as_of: dt.date | None = None) -> DataFrame:
    """Churn type of each member of the day's population, from the latest issued tier."""
    as_of = as_of or settings.cutoff
    lay = Layers(spark, data_dir, settings.with_(cutoff=as_of))
    spine = scoring_spine(_population(lay, as_of), as_of)
    groups = lay.features_for(spine)
    f = (spine.select(*FT.KEY)
         .join(groups["visit"].select(*FT.KEY, "days_since_last_checkin"), FT.KEY, "left")
         .join(groups["payment"].select(*FT.KEY, "has_open_receivable", "is_defaulter"),
               FT.KEY, "left"))
    latest = scores.latest_per(lay.src.score_history.select(
        "member_id", "scored_at", "prediction_id", "churn_probability"),
        ["member_id"], ["scored_at", "prediction_id"])
    j = f.join(latest.select("member_id", "churn_probability"), "member_id", "left")
    p = F.col("churn_probability")
    tier = F.when(p.isNotNull(), rules.risk_tier(p, settings)).otherwise(F.lit("LOW"))
    j = j.withColumn("risk_tier", tier)
    return j.select("member_id", "risk_tier",
                    rules.churn_type(F.col("risk_tier"), F.col("days_since_last_checkin"),
                                     F.col("has_open_receivable"), F.col("is_defaulter"),
                                     settings).alias("churn_type"))


def null_rate_gate(spark, data_dir, settings: Settings = DEFAULT,
                   as_of: dt.date | None = None) -> DataFrame:
    """Missing-value share of each gated feature for the day's population."""
    as_of = as_of or settings.cutoff
    lay = Layers(spark, data_dir, settings.with_(cutoff=as_of))
    return scoring.null_rate_report(scoring_features(lay, as_of), settings)


def scoring_day_drift(spark, data_dir, settings: Settings = DEFAULT,
                      as_of: dt.date | None = None) -> DataFrame:
    """PSI of every feature between the baseline period's samples and the members
    scored on ``as_of``, so that drift shows on the day its scores are issued.

    The members are added to the baseline samples before features are built, so
    visits and payments are read once for both.  The day must follow the
    baseline period.
    """
    as_of = as_of or settings.cutoff
    first, end = settings.drift_baseline
    if as_of < end:
        raise ValueError(f"scoring day {as_of} lies before the end of the baseline period, {end}")
    lay = Layers(spark, data_dir, settings.with_(cutoff=as_of))
    r = F.col("reference_date")
    columns = [*FT.KEY, "branch_id", "spell_start"]
    today = scoring_spine(scoring.scoring_population(lay.stable_contracts, lay.stable_events,
                                                     as_of), as_of)
    both = (lay.spine.where((r >= lit_date(first)) & (r < lit_date(end)))
            .select(*columns, F.lit("b").alias("side"))
            .unionByName(today.select(*columns, F.lit("c").alias("side"))))
    report = drift.psi_of_sides(lay.with_features(checkpointed(both)), FT.ALL_FEATURE_COLUMNS,
                                alert=settings.psi_alert, warning=settings.psi_warning)
    return report.select("feature", "baseline_values", "current_values", "psi", "baseline_mean",
                         "current_mean", "status")
