"""Jobs that look back: contract history, replayed scoring days, member flows and what retention work led to.

Each is a function of (spark, data_dir).
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.config import DEFAULT, Settings
from stayline.functions.exprs import lit_date, month_start
from stayline.operators import contract_history as CH
from stayline.operators import defaults
from stayline.operators import evaluation as EV
from stayline.operators import member_flow as MF
from stayline.operators import outcomes as OC
from stayline.operators import rules
from stayline.operators import scores as SC
from stayline.operators.model import QUICK, ModelProfile, fit_stack
from stayline.operators.scoring import scoring_population
from stayline.plans.layers import Layers
from stayline.plans.sample_jobs import build_samples
from stayline.plans.score_jobs import scoring_features
from stayline.session import checkpointed, state_root
from stayline.sources.layer_store import LayerStore
from stayline.sources.raw import Sources

LOG = logging.getLogger("stayline.history")
BACKTEST_DAYS = tuple(dt.date(2025, month, 1) for month in range(7, 13))
#: The playbook of members who need no contact.
NO_CONTACT = "PB_LOW_ACTIVE"


def contract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every contract, from the change feed; changes that are new since the last run are added."""
    history = CH.ContractHistory(spark, state_root(spark, data_dir, "contract-history"))
    history.add(Sources(spark, data_dir).membership_changes)
    return history.versions.read()


def contract_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts that the change feed missed, or whose last change never reached it."""
    return CH.feed_differences(contract_history(spark, data_dir), Sources(spark, data_dir).memberships)


class PastSources:
    """The raw extracts as far as they concern the time up to the end of ``day``."""

    def __init__(self, spark: SparkSession, data_dir: str, versions: DataFrame, day: dt.date):
        self.src, self.day, self.memberships = Sources(spark, data_dir), lit_date(day), CH.contracts_at(versions, day)

    @property
    def entries(self) -> DataFrame:
        return self.src.entries.where(F.to_date("entry_date") <= self.day)

    @property
    def receivables(self) -> DataFrame:
        return self.src.receivables.where(F.col("receiving_date").isNull() | (F.col("receiving_date") <= self.day))

    def __getattr__(self, name: str) -> DataFrame:
        return getattr(self.src, name)


def scoring_backtest(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                     days: tuple[dt.date, ...] = BACKTEST_DAYS, profile: ModelProfile = QUICK) -> DataFrame:
    """Scores of past days as they would have been issued then, with what became of each member.

    Contracts are read back from the history, and the model learns only from
    samples whose outcome was known on the first day.  Scores and four metrics
    per day are published as layers ``scores`` and ``metrics`` of their own
    store; predictions and issued scores stay as they are.
    """
    versions = contract_history(spark, data_dir)
    known_by = min(days) - dt.timedelta(settings.outcome_window_days)
    samples = build_samples(spark, data_dir, settings, root=state_root(spark, data_dir, "backtest-samples"))
    past = samples.where(F.col("reference_date").between(lit_date(settings.train_start), lit_date(known_by)))
    model = fit_stack(past, profile, version=f"backtest-{known_by}")
    features = None
    for day in days:
        then = Layers(spark, data_dir, settings.with_(cutoff=day), sources=PastSources(spark, data_dir, versions, day))
        of_day = checkpointed(scoring_features(then, day))
        features = of_day if features is None else features.unionByName(of_day)
    scored = model.predict(features).select("sample_id", "member_id", F.col("reference_date").alias("score_date"), F.round(
        F.col("probability"), 4).cast("decimal(5,4)").alias("churn_probability"))
    judged = SC.label_churned(scored, Layers(spark, data_dir, settings).events, settings.outcome_window_days, "actual_churned")
    store, run = LayerStore(spark, state_root(spark, data_dir, "backtest")), uuid.uuid4().hex
    scores = store.write("scores", judged, run)
    metrics = store.write("metrics", EV.metric_rows(scores.select(
        F.col("score_date").cast("string").alias("model_version"), F.col("sample_id").alias("prediction_id"), "churn_probability",
        F.col("actual_churned").cast("int").alias("y"))).withColumnRenamed("model_version", "score_date"), run)
    for row in metrics.orderBy("score_date", "metric").collect():
        LOG.info("backtest %s %s = %s", row["score_date"], row["metric"], row["value"])
    return scores.select("score_date", "member_id", "churn_probability", "actual_churned")


def monthly_member_flow(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly membership balance per branch and segment."""
    return MF.monthly_member_flow(Layers(spark, data_dir, settings).spells, settings.analysis_start, settings.cutoff)


def cohort_retention_curve(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Share of each start cohort still in a REGULAR spell, month after month."""
    return MF.cohort_retention_curve(Layers(spark, data_dir, settings).spells, settings.cutoff)


def branch_transfer_visits(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Members who lately trained mostly at a branch other than their own."""
    lay = Layers(spark, data_dir, settings)
    population = scoring_population(lay.stable_contracts, lay.stable_events, settings.cutoff)
    return MF.branch_transfer_visits(population, lay.entries, lay.src.offline_entries, settings.cutoff)


def playbook_effectiveness(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Churn and payments after a member's first score of a month, with and without a contact, per playbook."""
    lay, window = Layers(spark, data_dir, settings), settings.outcome_window_days
    tier = rules.risk_tier(F.col("churn_probability"), settings)
    issued = (lay.src.score_history.where(F.col("score_date") <= lit_date(settings.cutoff - dt.timedelta(window)))
              .withColumn("playbook_id", rules.playbook_id(tier, F.col("churn_type"))).where(F.col("playbook_id") != NO_CONTACT))
    first = issued.groupBy("member_id", month_start(F.col("score_date")).alias("month")).agg(F.min_by(
        F.struct("score_date", "playbook_id"), F.struct("score_date", "scored_at", "prediction_id")).alias("first")).select("member_id", "first.*")
    contacted = OC.with_contacted(first, lay.src.executions)
    return MF.playbook_effectiveness(SC.label_churned(contacted, lay.events, window), lay.src.receivables, window)


def default_periods(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT, as_of: dt.date | None = None) -> DataFrame:
    """When each member was in default, going by payment dates, what they owed and how often they still trained."""
    lay = Layers(spark, data_dir, settings)
    return defaults.default_periods(lay.receivables, lay.visits, as_of or settings.cutoff)
