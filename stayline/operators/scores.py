"""Issued churn scores against verified outcomes: labels and ranking metrics.

A score is verified when its day is at least 30 days old; it is labelled
churned when the member's REGULAR churn is confirmed within 60 days after the
score day.  Churn dates are gathered per member into a short array (a member
churns a few times at most) and tested with an array predicate, so labelling
is one equi-join on ``member_id`` with no range join and no regrouping.

Ranking metrics work on counts per distinct score: probabilities carry four
decimals, so a model version has at most 10,001 distinct scores however many
rows it scored, and the cumulative windows run over that bounded table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.config import REGULAR
from stayline.functions.exprs import lit_date
from stayline.session import checkpointed


def churn_dates(events: DataFrame) -> DataFrame:
    """Per member, the confirmation dates of their REGULAR churns."""
    return (events.where((F.col("segmento") == REGULAR) & (F.col("evento") == "CHURN")
                         & F.col("churn_confirmed_date").isNotNull())
            .groupBy("member_id").agg(F.collect_set("churn_confirmed_date").alias("_churns")))


def label_churned(scores: DataFrame, events: DataFrame, window_days: int = 60,
                  name: str = "churned") -> DataFrame:
    """Add a boolean: a REGULAR churn confirmed in (score_date, score_date + window]."""
    j = scores.join(churn_dates(events), "member_id", "left")
    hit = F.exists(F.coalesce("_churns", F.array().cast("array<date>")),
                   lambda d: (d > F.col("score_date"))
                   & (d <= F.date_add(F.col("score_date"), window_days)))
    return j.withColumn(name, hit).drop("_churns")


def verified_scores(history: DataFrame, events: DataFrame, last_day: dt.date,
                    window_days: int = 60) -> DataFrame:
    """Scores issued on or before ``last_day`` with their churn label ``y`` (0 or 1)."""
    v = history.where(F.col("score_date") <= lit_date(last_day))
    return label_churned(v, events, window_days).withColumn("y", F.col("churned").cast("int"))


def score_counts(verified: DataFrame) -> DataFrame:
    """Rows and churners per (model_version, score)."""
    return verified.groupBy("model_version", F.col("churn_probability").alias("score")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("pos"))


def average_precision(verified: DataFrame) -> DataFrame:
    """Step-wise AP: sum over distinct scores (high to low) of precision x recall gain."""
    c = score_counts(verified)
    w = (Window.partitionBy("model_version").orderBy(F.col("score").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    c = c.withColumn("cum_n", F.sum("n").over(w)).withColumn("cum_pos", F.sum("pos").over(w))
    g = c.groupBy("model_version").agg(
        F.sum("n").alias("n_rows"), F.sum("pos").alias("_p"),
        F.sum(F.col("cum_pos") / F.col("cum_n") * F.col("pos")).alias("_s"))
    return g.select("model_version", F.col("n_rows").cast("long"),
                    F.when(F.col("_p") > 0, F.col("_s") / F.col("_p")).alias("average_precision"))


def roc_auc(verified: DataFrame) -> DataFrame:
    """Share of (positive, negative) pairs ranked right, ties counting half."""
    c = score_counts(verified).withColumn("neg", F.col("n") - F.col("pos"))
    w = (Window.partitionBy("model_version").orderBy("score")
         .rowsBetween(Window.unboundedPreceding, -1))
    c = c.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    g = c.groupBy("model_version").agg(
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_s"))
    return g.select("model_version",
                    F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                           F.col("_s") / (F.col("_p") * F.col("_n"))).alias("roc_auc"))


def brier(verified: DataFrame) -> DataFrame:
    p = F.col("churn_probability").cast("double")
    return verified.groupBy("model_version").agg(F.avg((p - F.col("y")) ** 2).alias("brier"))


def precision_top_fraction(verified: DataFrame, fraction: float = 0.2, min_rows: int = 5,
                           ranges: int = 64) -> DataFrame:
    """Churned share of the top floor(fraction * n) rows by score, then prediction_id.

    Whole score groups above the cut are counted from the per-score table.
    The one score group straddling the cut is range-partitioned by
    prediction_id into ``ranges`` ordered slices; slice counts locate the
    slice holding the cut, and only that slice is ordered row by row, so even
    a score shared by a large share of all rows is never sorted in one task.
    """
    c = score_counts(verified)
    w = (Window.partitionBy("model_version").orderBy(F.col("score").desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    tot = verified.groupBy("model_version").agg(F.count(F.lit(1)).alias("n_all"))
    c = (c.join(tot, "model_version")
         .withColumn("k", F.floor(F.col("n_all") * F.lit(fraction)).cast("long"))
         .withColumn("above_n", F.coalesce(F.sum("n").over(w), F.lit(0)))
         .withColumn("above_pos", F.coalesce(F.sum("pos").over(w), F.lit(0))))
    full = c.where(F.col("above_n") + F.col("n") <= F.col("k")).groupBy("model_version").agg(
        F.sum("pos").alias("_full_pos"))
    cut = c.where((F.col("above_n") < F.col("k")) & (F.col("above_n") + F.col("n") > F.col("k"))) \
        .select("model_version", F.col("score").alias("_cut_score"),
                (F.col("k") - F.col("above_n")).alias("_take"))
    rows = (verified.join(cut, (verified["model_version"] == cut["model_version"])
                          & (verified["churn_probability"] == cut["_cut_score"]), "left_semi")
            .select("model_version", "prediction_id", "y")
            .repartitionByRange(ranges, "model_version", "prediction_id")
            .withColumn("_slice", F.spark_partition_id()))
    rows = checkpointed(rows)
    slices = rows.groupBy("model_version", "_slice").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("y").alias("_pos"), F.min("prediction_id").alias("_first"))
    sw = Window.partitionBy("model_version").orderBy("_first").rowsBetween(
        Window.unboundedPreceding, -1)
    slices = (slices.join(cut.select("model_version", "_take"), "model_version")
              .withColumn("_before", F.coalesce(F.sum("_n").over(sw), F.lit(0))))
    whole = slices.where(F.col("_before") + F.col("_n") <= F.col("_take")) \
        .groupBy("model_version").agg(F.sum("_pos").alias("_whole_pos"))
    straddle = slices.where((F.col("_before") < F.col("_take"))
                            & (F.col("_before") + F.col("_n") > F.col("_take"))) \
        .select("model_version", "_slice", (F.col("_take") - F.col("_before")).alias("_need"))
    rw = Window.partitionBy("model_version", "_slice").orderBy("prediction_id")
    part = (rows.join(straddle, ["model_version", "_slice"])
            .withColumn("_rn", F.row_number().over(rw))
            .where(F.col("_rn") <= F.col("_need"))
            .groupBy("model_version").agg(F.sum("y").alias("_part_pos")))
    out = (tot.join(full, "model_version", "left").join(whole, "model_version", "left")
           .join(part, "model_version", "left")
           .withColumn("k", F.floor(F.col("n_all") * F.lit(fraction)).cast("long")))
    hits = (F.coalesce("_full_pos", F.lit(0)) + F.coalesce("_whole_pos", F.lit(0))
            + F.coalesce("_part_pos", F.lit(0)))
    return out.select("model_version", "k",
                      F.when((F.col("n_all") >= min_rows) & (F.col("k") > 0),
                             hits / F.col("k")).alias("precision"))


def reliability_table(verified: DataFrame, bins: int = 10) -> DataFrame:
    """Mean probability and observed churn rate per probability bin (last bin closed)."""
    p = F.col("churn_probability")
    b = F.least(F.floor(p * bins).cast("int") + 1, F.lit(bins))
    return verified.groupBy("model_version", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(p.cast("double")).alias("mean_probability"),
        F.avg(F.col("y").cast("double")).alias("observed_rate"))


THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]


def threshold_sweep(verified: DataFrame, thresholds: list[float] = THRESHOLDS) -> DataFrame:
    """Flagged rows, precision and recall at each threshold, all in one scan."""
    p = F.col("churn_probability")
    aggs = [F.sum("y").alias("_pos")]
    for i, t in enumerate(thresholds):
        aggs.append(F.count_if(p >= F.lit(t)).alias(f"f{i}"))
        aggs.append(F.count_if((p >= F.lit(t)) & (F.col("y") == 1)).alias(f"h{i}"))
    g = verified.groupBy("model_version").agg(*aggs)
    stack = ", ".join(f"CAST({t} AS DECIMAL(3,2)), f{i}, h{i}" for i, t in enumerate(thresholds))
    long = g.selectExpr("model_version", "_pos",
                        f"stack({len(thresholds)}, {stack}) AS (threshold, flagged, _hits)")
    return long.select(
        "model_version", "threshold", F.col("flagged").cast("long"),
        F.when(F.col("flagged") > 0, F.col("_hits") / F.col("flagged")).alias("precision"),
        F.when(F.col("_pos") > 0, F.col("_hits") / F.col("_pos")).alias("recall"))


def latest_per(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple."""
    cols = [c for c in df.columns if c not in keys]
    o = F.struct(*[F.col(c) for c in order])
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), o).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])
