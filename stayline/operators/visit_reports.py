"""Readiness reports over turnstile entries and the member KPI layer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.config import DEFAULT, OPEN, PAID, REGULAR, Settings
from stayline.functions.exprs import lit_date, ratio_half_up
from stayline.operators.audits import distinct_count
from stayline.operators.kpis import recent_scoped_visits


def recent_scoped_entries(entries: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Entries of any type at in-scope branches since the analysis start, one per entry_id."""
    return (entries.where(F.col("branch_id").isin(list(settings.branches))
                          & (F.col("entry_date") >= F.lit(str(settings.analysis_start))
                             .cast("timestamp_ntz")))
            .dropDuplicates(["entry_id"]))


def visit_coverage(visits: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    v = recent_scoped_visits(visits, settings).withColumn("day", F.to_date("entry_date"))
    g = v.groupBy("branch_id").agg(F.count(F.lit(1)).alias("visits"),
                                   F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    members = distinct_count(v, ["branch_id"], "member_id", "members")
    days = distinct_count(v, ["branch_id"], "day", "visit_days")
    j = g.join(members, "branch_id", "left").join(days, "branch_id", "left")
    span = F.greatest(F.datediff("last_day", "first_day"), F.lit(1))
    return j.select("branch_id", "visits", "members", "first_day", "last_day", "visit_days",
                    ratio_half_up(F.col("visit_days"), span, 2, scale=100, precision=9)
                    .alias("coverage_pct"))


def entry_type_profile(entries: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    e = recent_scoped_entries(entries, settings)
    g = e.groupBy("entry_type").agg(F.count(F.lit(1)).alias("entries"),
                                    F.min("entry_date").alias("first_entry"),
                                    F.max("entry_date").alias("last_entry"))
    members = distinct_count(e, ["entry_type"], "member_id", "members")
    return g.join(members, "entry_type", "left").select(
        "entry_type", "entries", "members", "first_entry", "last_entry")


def top_block_reasons(entries: DataFrame, settings: Settings = DEFAULT,
                      limit: int = 30) -> DataFrame:
    """Commonest non-NULL block reasons (a top-k report); strings order by code point."""
    e = recent_scoped_entries(entries, settings).where(F.col("block_reason").isNotNull())
    return (e.groupBy("block_reason").agg(F.count(F.lit(1)).alias("entries"))
            .orderBy(F.col("entries").desc(), F.col("block_reason").asc()).limit(limit))


def calendar_gaps(visits: DataFrame, settings: Settings = DEFAULT, threshold: int = 50,
                  last_day: dt.date | None = None) -> DataFrame:
    """Calendar days with under ``threshold`` recent in-scope visits, flagged.

    The calendar is a fixed range of days generated from the settings; daily
    counts are aggregated first and joined to it.
    """
    last_day = last_day or settings.cutoff
    v = recent_scoped_visits(visits, settings)
    daily = v.groupBy(F.to_date("entry_date").alias("day")).agg(F.count(F.lit(1)).alias("visits"))
    spark = visits.sparkSession
    cal = spark.range(1).select(F.explode(F.sequence(lit_date(settings.analysis_start),
                                                     lit_date(last_day))).alias("day"))
    j = cal.join(daily, "day", "left") \
        .withColumn("visits", F.coalesce("visits", F.lit(0)).cast("long"))
    sunday = F.dayofweek("day") == 1
    return j.where(F.col("visits") < threshold).select(
        "day", "visits",
        F.when((F.col("visits") == 0) & ~sunday, "MISSING")
        .when((F.col("visits") == 0) & sunday, "EMPTY_SUNDAY").otherwise("LOW").alias("flag"))


def hourly_visits(visits: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    v = recent_scoped_visits(visits, settings)
    return v.groupBy("branch_id", F.hour("entry_date").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("visits"))


def approx_branch_visitors(visits: DataFrame, lg_k: int = 16) -> DataFrame:
    """Approximate distinct visitors per branch and month with HLL sketches.

    Sketches merge map-side, so the shuffle carries one small sketch per group
    and split however many visits a branch has.  Small groups are counted from
    the sketch's exact coupon list; large ones have a relative standard error
    of about 1.04 / sqrt(2^lg_k) (0.4% at the default).
    """
    g = visits.groupBy("branch_id", F.trunc(F.to_date("entry_date"), "month").alias("month")) \
        .agg(F.hll_sketch_agg("member_id", lg_k).alias("_sketch"))
    return g.select("branch_id", "month",
                    F.hll_sketch_estimate("_sketch").cast("long").alias("visitors"))


# --- reports over the member KPI layer ---------------------------------------

def branch_kpi_summary(kpis: DataFrame) -> DataFrame:
    active = F.col("is_active")
    return kpis.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(active).alias("active_members"),
        F.avg(F.when(active & (F.col("avg_checkins_per_week") > 0),
                     F.col("avg_checkins_per_week"))).cast("double").alias("mean_weekly_active"),
        F.avg(F.when((F.col("segmento_atual") == REGULAR) & (F.col("receita_total_paga") > 0),
                     F.col("receita_total_paga"))).cast("double").alias("mean_revenue_regular"),
        F.avg("total_churns").cast("double").alias("mean_churns"))


def inactivity_alerts(kpis: DataFrame, min_days: int = 15, limit: int = 30) -> DataFrame:
    return (kpis.where(F.col("is_active") & (F.col("dias_sem_checkin") > min_days))
            .orderBy(F.col("dias_sem_checkin").desc(), "member_id").limit(limit)
            .select("member_id", "dias_sem_checkin", "segmento_atual"))


def status_crosscheck(kpis: DataFrame) -> DataFrame:
    g = kpis.groupBy("is_active", F.col("status_evo").alias("status")) \
        .agg(F.count(F.lit(1)).alias("members"))
    # the groups cover every member, so their sum is the total (a few rows)
    return g.withColumn("_total", F.sum("members").over(Window.partitionBy())).select(
        "is_active", "status", "members",
        ratio_half_up(F.col("members"), F.col("_total"), 2, scale=100, precision=5).alias("pct"))


def active_regular(kpis: DataFrame) -> DataFrame:
    return kpis.where(F.col("is_active") & (F.col("segmento_atual") == REGULAR))


def active_members_by_branch(kpis: DataFrame) -> DataFrame:
    return active_regular(kpis).groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("dias_sem_checkin").cast("double").alias("mean_days_absent"),
        F.avg("avg_checkins_per_week").cast("double").alias("mean_weekly"))


def receivable_coverage(kpis: DataFrame, receivables: DataFrame,
                        settings: Settings = DEFAULT) -> DataFrame:
    """Active REGULAR members with receivables since the analysis start, per branch.

    Receivables are reduced to one row per member before joining the population.
    """
    pop = active_regular(kpis).select("member_id", "branch_id")
    r = receivables.where(F.col("reference_date") >= lit_date(settings.analysis_start))
    paid = F.col("status_conciliado") == PAID
    per_member = r.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.when(paid, F.col("amount_paid"))).alias("_paid_sum"),
        F.count(F.when(paid, F.col("amount_paid"))).alias("_paid_n"),
        F.count_if(F.col("status_conciliado") == OPEN).alias("_open"))
    j = pop.join(per_member, "member_id", "left")
    g = j.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("_rows") > 0).alias("with_receivables"),
        F.sum("_paid_sum").alias("_s"), F.sum("_paid_n").alias("_n"),
        F.coalesce(F.sum("_open"), F.lit(0)).cast("long").alias("open_rows"))
    return g.select(
        "branch_id", "members", "with_receivables",
        (F.col("with_receivables") / F.col("members")).alias("coverage"),
        F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n")).alias("mean_paid"),
        "open_rows")


def kpi_null_profile(kpis: DataFrame) -> DataFrame:
    reg = kpis.where(F.col("segmento_atual") == REGULAR)
    checks = [("dias_sem_checkin", "null"), ("birth_date", "null"), ("gender", "null"),
              ("total_checkins_2025", "null_or_zero"), ("avg_checkins_per_week", "null_or_zero"),
              ("receita_total_paga", "null_or_zero")]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c, kind in checks:
        cond = F.col(c).isNull() if kind == "null" else (F.col(c).isNull() | (F.col(c) == 0))
        aggs.append(F.count_if(cond).alias(c))
    one = reg.agg(*aggs)
    stack = ", ".join(f"'{c}', '{k}', `{c}`" for c, k in checks)
    long = one.selectExpr("_n", f"stack({len(checks)}, {stack}) AS (column_name, measure, _bad)")
    pct = F.when(F.col("_n") > 0, ratio_half_up(F.col("_bad"), F.col("_n"), 2, scale=100,
                                                 precision=5)) \
        .otherwise(F.lit(0).cast("decimal(5,2)"))
    return long.select("column_name", "measure", pct.alias("pct"))


def absence_buckets(kpis: DataFrame) -> DataFrame:
    d = F.col("dias_sem_checkin")
    bucket = (F.when(d.isNull(), 1).when(d <= 3, 2).when(d <= 7, 3).when(d <= 10, 4)
              .when(d <= 15, 5).when(d <= 30, 6).otherwise(7))
    pop = active_regular(kpis)
    g = pop.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("members"))
    # the seven buckets cover the whole population, so their sum is its size
    return g.withColumn("_total", F.sum("members").over(Window.partitionBy())).select(
        "bucket", "members",
        ratio_half_up(F.col("members"), F.col("_total"), 2, scale=100, precision=5).alias("pct"))
