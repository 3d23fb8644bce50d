"""Training-sample jobs, each a function of (spark, data_dir).

``training_sample_build`` writes the full sample table (spine, labels and the
29 features) as a new published version; the other jobs compute the part of
the samples they report on from the raw extracts.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.config import DEFAULT, Settings
from stayline.functions.exprs import lit_date
from stayline.operators import constraints, drift
from stayline.operators import features as FT
from stayline.operators import sample_reports as SR
from stayline.operators.samples import SPINE_COLUMNS
from stayline.plans.layers import Layers
from stayline.session import state_root
from stayline.sources.layer_store import LayerStore


class FutureSamplesError(RuntimeError):
    """Samples dated after the cutoff would leak the future into training."""


def build_samples(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                  root: str | None = None, run_id: str | None = None,
                  lay: Layers | None = None) -> DataFrame:
    """Build and publish the sample table whole; returns it as written.

    The table replaces the previous version only after the check that no
    sample is dated after the cutoff has passed on the written data.
    """
    root = root or state_root(spark, data_dir, "warehouse")
    run_id = run_id or f"{dt.datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    lay = lay or Layers(spark, data_dir, settings)
    cutoff = lit_date(settings.cutoff)

    def no_future(written: DataFrame) -> None:
        n = written.where(F.col("reference_date") > cutoff).count()
        if n:
            raise FutureSamplesError(f"{n} samples are dated after {settings.cutoff}")
        constraints.enforce(written, constraints.SAMPLE_RULES)

    # clustered by date (and member, so a month-start date with most of the
    # negatives is spread over many files): date-range reads of folds, splits
    # and drift windows skip files by their Parquet min / max statistics.
    # Finding the ranges reads all samples once more, so they are stored first
    ordered = lay.stable_samples.repartitionByRange("reference_date", "member_id")
    return LayerStore(spark, root).write("samples", ordered, run_id, check=no_future)


def training_sample_build(spark: SparkSession, data_dir: str,
                          settings: Settings = DEFAULT) -> DataFrame:
    """Labelled point-in-time samples of REGULAR members, written whole with features."""
    return build_samples(spark, data_dir, settings).select(*SPINE_COLUMNS)


def _group(spark, data_dir, settings, group: str, cols: list[str]) -> DataFrame:
    lay = Layers(spark, data_dir, settings)
    return lay.sample_features[group].select(*FT.KEY, *cols)


def sample_visit_features(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Visit counts, recency, trend and weekly rate per sample, from visits up to r."""
    return _group(spark, data_dir, settings, "visit", FT.VISIT_COLUMNS)


def sample_visit_habits(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Weekend and evening shares, other-branch visits and gap regularity per sample."""
    return _group(spark, data_dir, settings, "habits", FT.HABIT_COLUMNS)


def sample_tenure_features(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Tenure, spell history and contract horizon per sample."""
    return _group(spark, data_dir, settings, "tenure", FT.TENURE_COLUMNS)


def sample_payment_features(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Payment recency, 90-day payment, regularity, open debt and default flag per sample."""
    return _group(spark, data_dir, settings, "payment", FT.PAYMENT_COLUMNS)


def sample_context_features(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Calendar, age, gender, past migration and visit history flags per sample."""
    return _group(spark, data_dir, settings, "context", FT.CONTEXT_COLUMNS)


def sample_distribution(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Samples by label type and horizon with members and churn share."""
    return SR.sample_distribution(Layers(spark, data_dir, settings).spine)


def feature_completeness(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Percent missing of six key features."""
    return SR.feature_completeness(Layers(spark, data_dir, settings).samples)


def horizon_activity(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Mean recent visits and recency by horizon and label."""
    lay = Layers(spark, data_dir, settings)
    v = lay.sample_features["visit"]
    return SR.horizon_activity(lay.spine.join(v, FT.KEY, "left"))


def future_sample_count(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Samples dated after the cutoff (expected zero)."""
    return SR.future_sample_count(Layers(spark, data_dir, settings).spine, settings.cutoff)


def leakage_checks(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Positives' activity at spell end, future samples and defaulters' visits."""
    lay = Layers(spark, data_dir, settings)
    f = lay.sample_features
    s = (lay.spine.join(f["visit"].select(*FT.KEY, "checkins_last_7d"), FT.KEY, "left")
         .join(f["payment"].select(*FT.KEY, "is_defaulter"), FT.KEY, "left"))
    return SR.leakage_checks(s, settings.cutoff)


def walk_forward_folds(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly walk-forward folds with train and validation sizes and positives."""
    return SR.walk_forward_folds(Layers(spark, data_dir, settings).spine, settings)


def holdout_split(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Out-of-time train and holdout sizes and positive rates."""
    return SR.holdout_split(Layers(spark, data_dir, settings).spine, settings)


def class_weights(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Positive-class weight from the training split."""
    return SR.class_weights(Layers(spark, data_dir, settings).spine, settings)


def adaptive_folds(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Validation windows widened until each holds 200 churn samples."""
    return SR.adaptive_folds(Layers(spark, data_dir, settings).spine)


def recent_branch_baselines(lay: Layers, as_of: dt.date, lookback_days: int = 90) -> DataFrame:
    """Branch means of the ACTIVE samples dated within ``lookback_days`` of ``as_of``.

    Only those samples get features, and only the three groups the means read,
    unless ``lay`` already holds all samples with their features.
    """
    is_recent = ((F.col("label_type") == "ACTIVE")
                 & (F.col("reference_date") >= F.date_sub(lit_date(as_of), lookback_days)))
    if "stable_samples" in vars(lay):
        return SR.branch_baselines(lay.stable_samples.where(is_recent), as_of, lookback_days)
    recent = lay.spine.where(is_recent)
    g = lay.features_for(recent, as_of - dt.timedelta(lookback_days))
    s = (recent.join(g["visit"], FT.KEY, "left").join(g["habits"], FT.KEY, "left")
         .join(g["payment"], FT.KEY, "left"))
    return SR.branch_baselines(s, as_of, lookback_days)


def branch_baselines(spark, data_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Branch means of recent active samples' habits, for reason texts."""
    return recent_branch_baselines(Layers(spark, data_dir, settings), settings.cutoff)


def feature_drift(spark, data_dir, settings: Settings = DEFAULT,
                  current: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """PSI of every sample feature between the baseline and the current window.

    Features are built only for the samples inside the two windows, once for both;
    a sample that lies in both counts on both sides.
    """
    lay = Layers(spark, data_dir, settings)
    b0, b1 = settings.drift_baseline
    c0, c1 = current or (settings.drift_baseline[1], settings.cutoff)
    r = F.col("reference_date")
    in_base = (r >= lit_date(b0)) & (r < lit_date(b1))
    in_cur = (r >= lit_date(c0)) & (r < lit_date(c1))
    s = lay.with_features(lay.spine.where(in_base | in_cur))
    sides = F.array_compact(F.array(F.when(in_base, "b"), F.when(in_cur, "c")))
    return drift.psi_of_sides(s.withColumn("side", F.explode(sides)), FT.ALL_FEATURE_COLUMNS,
                              alert=settings.psi_alert, warning=settings.psi_warning) \
        .drop("baseline_values", "current_values")
