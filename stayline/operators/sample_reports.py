"""Reports and checks over the training samples, and their time splits.

Split and fold tables are built from a per-month aggregate of the samples,
whose size is bounded by the calendar, not by the number of samples.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.config import DEFAULT, Settings
from stayline.functions.exprs import lit_date, ratio_half_up
from stayline.operators.audits import distinct_count


def _add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    return dt.date(d.year + y, m + 1, 1)


def sample_distribution(samples: DataFrame) -> DataFrame:
    keys = ["label_type", "prediction_horizon"]
    g = samples.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                   F.count_if("churned_in_30d").alias("_churned"))
    members = distinct_count(samples, keys, "member_id", "members")
    return g.join(members, keys, "left").select(
        *keys, "rows", F.coalesce("members", F.lit(0)).alias("members"),
        ratio_half_up(F.col("_churned"), F.col("rows"), 2, scale=100, precision=5)
        .alias("churn_pct"))


COMPLETENESS_FEATURES = ("days_since_last_checkin", "checkin_trend", "weekend_ratio",
                         "checkin_consistency", "days_until_contract_end",
                         "days_since_last_payment")


def feature_completeness(samples: DataFrame,
                         features: tuple[str, ...] = COMPLETENESS_FEATURES) -> DataFrame:
    """Percent NULL per feature in one pass, then unpivoted to one row per feature."""
    one = samples.agg(F.count(F.lit(1)).alias("_n"),
                      *[F.count_if(F.col(f).isNull()).alias(f) for f in features])
    long = one.unpivot("_n", list(features), "feature", "_nulls")
    pct = F.coalesce(ratio_half_up(F.col("_nulls"), F.col("_n"), 2, scale=100, precision=5),
                     F.lit(0).cast("decimal(5,2)"))
    return long.select("feature", pct.alias("null_pct"))


def horizon_activity(samples: DataFrame) -> DataFrame:
    return samples.groupBy("prediction_horizon", "label_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("checkins_last_7d").alias("mean_7d"),
        F.avg("checkins_last_30d").alias("mean_30d"),
        F.avg("days_since_last_checkin").alias("mean_days_since"))


def future_sample_count(samples: DataFrame, cutoff) -> DataFrame:
    return samples.agg(F.count_if(F.col("reference_date") > lit_date(cutoff))
                       .alias("future_samples"))


def leakage_checks(samples: DataFrame, cutoff, max_end_visits: float = 3.0) -> DataFrame:
    """Activity of positives at spell end, future samples and defaulters' visits, one pass."""
    at_end = F.col("prediction_horizon") == "at_spell_end"
    g = samples.agg(
        F.avg(F.when(at_end, F.col("checkins_last_7d"))).alias("pos_end_mean_7d"),
        F.count_if(F.col("reference_date") > lit_date(cutoff)).alias("future_samples"),
        F.avg(F.when(F.col("is_defaulter"), F.col("checkins_last_7d"))).alias("defaulter_mean_7d"))
    return g.select("pos_end_mean_7d",
                    F.coalesce(F.col("pos_end_mean_7d") > max_end_visits, F.lit(False))
                    .alias("pos_end_warning"),
                    "future_samples", "defaulter_mean_7d",
                    (F.col("future_samples") > 0).alias("failed"))


def monthly_counts(samples: DataFrame) -> DataFrame:
    """Samples and positives per calendar month of reference_date."""
    return samples.groupBy(F.trunc("reference_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("churned_in_30d").alias("pos"))


def walk_forward_folds(samples: DataFrame, settings: Settings = DEFAULT,
                       first_val: dt.date = dt.date(2024, 9, 1),
                       last_val: dt.date = dt.date(2025, 6, 1), months: int = 1,
                       min_val_pos: int = 50) -> DataFrame:
    """Train on [train_start, v), validate on [v, v + months) for monthly v.

    Fold boundaries are month starts, so each side is a sum over the monthly
    aggregate; folds with an empty side are skipped and the rest numbered.
    """
    spark = samples.sparkSession
    mc = monthly_counts(samples.where(F.col("reference_date") >= lit_date(settings.train_start)))
    folds = spark.range(1).select(F.explode(F.sequence(
        lit_date(first_val), lit_date(last_val), F.expr("INTERVAL 1 MONTH"))).alias("val_start")) \
        .withColumn("val_end", F.add_months("val_start", months))
    j = folds.join(mc, F.col("month") < F.col("val_end"), "left")
    g = j.groupBy("val_start", "val_end").agg(
        F.coalesce(F.sum(F.when(F.col("month") < F.col("val_start"), F.col("rows"))), F.lit(0))
        .cast("long").alias("train_rows"),
        F.coalesce(F.sum(F.when(F.col("month") < F.col("val_start"), F.col("pos"))), F.lit(0))
        .cast("long").alias("train_pos"),
        F.coalesce(F.sum(F.when(F.col("month") >= F.col("val_start"), F.col("rows"))), F.lit(0))
        .cast("long").alias("val_rows"),
        F.coalesce(F.sum(F.when(F.col("month") >= F.col("val_start"), F.col("pos"))), F.lit(0))
        .cast("long").alias("val_pos"))
    kept = g.where((F.col("train_rows") > 0) & (F.col("val_rows") > 0))
    w = Window.orderBy("val_start")
    return kept.select(F.row_number().over(w).cast("int").alias("fold"), "val_start", "val_end",
                       "train_rows", "train_pos", "val_rows", "val_pos",
                       (F.col("val_pos") < min_val_pos).alias("low_positives"))


def split_label(settings: Settings = DEFAULT):
    r = F.col("reference_date")
    return (F.when((r >= lit_date(settings.train_start)) & (r < lit_date(settings.test_start)),
                   "train")
            .when((r >= lit_date(settings.test_start)) & (r < lit_date(settings.test_end)), "test"))


def holdout_split(samples: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    spark = samples.sparkSession
    g = samples.withColumn("split", split_label(settings)).where(F.col("split").isNotNull()) \
        .groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                              F.count_if("churned_in_30d").alias("positives"))
    both = spark.createDataFrame([("train",), ("test",)], "split string")
    j = both.join(g, "split", "left")
    rows = F.coalesce("rows", F.lit(0)).cast("long")
    pos = F.coalesce("positives", F.lit(0)).cast("long")
    return j.select("split", rows.alias("rows"), pos.alias("positives"),
                    F.when(rows > 0, pos / rows).alias("positive_rate"))


def class_weights(samples: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    train = samples.where(split_label(settings) == "train")
    g = train.agg(F.count_if("churned_in_30d").alias("n_pos"),
                  F.count_if(~F.col("churned_in_30d")).alias("n_neg"))
    return g.select("n_pos", "n_neg",
                    (F.col("n_neg") / F.greatest(F.col("n_pos"), F.lit(1))).alias("pos_weight"))


def adaptive_windows(month_pos: dict[dt.date, int], start: dt.date, stop: dt.date,
                     min_events: int) -> list[tuple[dt.date, dt.date]]:
    """Greedy month-by-month windows from ``start``: each grows until it holds
    ``min_events`` positives or reaches ``stop``; the next starts where it ends."""
    out = []
    a = start
    while a < stop:
        b, pos = a, 0
        while b < stop:
            pos += month_pos.get(b, 0)
            b = _add_months(b, 1)
            if pos >= min_events:
                break
        out.append((a, b))
        a = b
    return out


def adaptive_folds(samples: DataFrame, start: dt.date = dt.date(2024, 9, 1),
                   stop: dt.date = dt.date(2025, 7, 1), min_events: int = 200) -> DataFrame:
    """Validation windows widened by whole months until each holds ``min_events`` positives.

    The greedy boundary search reads the per-month positive counts of
    [start, stop), at most one row per month; the window totals are then
    computed by Spark from the same monthly aggregate.
    """
    spark = samples.sparkSession
    mc = monthly_counts(samples.where((F.col("reference_date") >= lit_date(start))
                                      & (F.col("reference_date") < lit_date(stop))))
    mc = mc.cache()
    month_pos = {r["month"]: r["pos"] for r in mc.select("month", "pos").collect()}
    windows = adaptive_windows(month_pos, start, stop, min_events)
    wdf = spark.createDataFrame(windows, "val_start date, val_end date")
    j = wdf.join(mc, (F.col("month") >= F.col("val_start")) & (F.col("month") < F.col("val_end")),
                 "left")
    g = j.groupBy("val_start", "val_end").agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"))
    kept = g.where(F.col("rows") > 0)
    w = Window.orderBy("val_start")
    return kept.select(F.row_number().over(w).cast("int").alias("fold"), "val_start", "val_end",
                       "positives", "rows", (F.col("positives") < min_events).alias("short"))


BASELINE_COLUMNS = {
    "avg_days_since_last_checkin": "days_since_last_checkin",
    "avg_checkins_last_30d": "checkins_last_30d",
    "avg_weekly_checkins": "avg_weekly_checkins_90d",
    "avg_monthly_payment": "avg_monthly_payment_90d",
    "avg_checkin_consistency": "checkin_consistency",
}


def branch_baselines(samples: DataFrame, as_of, lookback_days: int = 90) -> DataFrame:
    """Branch means of recent ACTIVE samples' habits; 0 where a mean has no value."""
    recent = samples.where((F.col("label_type") == "ACTIVE")
                           & (F.col("reference_date") >= F.date_sub(lit_date(as_of), lookback_days)))
    aggs = [F.count(F.lit(1)).alias("n_samples")]
    aggs += [F.coalesce(F.avg(F.col(src).cast("double")), F.lit(0.0)).alias(name)
             for name, src in BASELINE_COLUMNS.items()]
    return recent.groupBy("branch_id").agg(*aggs)
