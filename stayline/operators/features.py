"""Point-in-time features of a sample spine (member_id, reference_date r, ...).

Only facts dated up to ``r`` reach a sample.  Each fact table is first reduced
to a compact per-member form and only then joined to the spine, and every
group is aggregated back to one row per ``(member_id, reference_date)`` on its
own, so two fact tables are never joined to each other:

* visits become one row per (member, day) with counts, the range of branches and
  the gap to the member's previous visit day.  A shared account with millions
  of turnstile rows collapses map-side to at most one row per day;
* windowed facts (visits, payments) join the spine on the member and a 91-day
  bucket, so a sample meets only the facts of the two buckets its 91-day
  window touches, never the member's whole history;
* unbounded look-backs (last payment, open debt, past churns) use a running
  window or a per-member minimum instead of a range join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayline.config import OPEN, PAID, REGULAR
from stayline.functions.exprs import age_years, cents, ratio_half_up

WINDOW_DAYS = 90
BUCKET_DAYS = WINDOW_DAYS + 1
KEY = ["member_id", "reference_date"]


def bucket_of(day: Column) -> Column:
    return F.floor(F.unix_date(day) / F.lit(BUCKET_DAYS)).cast("long")


def with_window_buckets(spine: DataFrame) -> DataFrame:
    """One spine row per 91-day bucket touched by the window [r - 90, r]."""
    r = F.col("reference_date")
    buckets = F.array_distinct(F.array(bucket_of(F.date_sub(r, WINDOW_DAYS)), bucket_of(r)))
    return spine.withColumn("_bucket", F.explode(buckets))


# --- visits ------------------------------------------------------------------

def visit_days(visits: DataFrame) -> DataFrame:
    """One row per (member_id, day) with visits, evening-peak visits, the lowest and highest
    branch (both are the home branch unless another was visited) and the gap in days to the
    member's previous visit day (NULL for the first)."""
    v = visits.select("member_id", "branch_id", F.to_date("entry_date").alias("day"),
                      F.hour("entry_date").isin(17, 18, 19).alias("_peak"))
    daily = v.groupBy("member_id", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("_peak").alias("n_peak"),
        F.min("branch_id").alias("low_branch"), F.max("branch_id").alias("high_branch"))
    w = Window.partitionBy("member_id").orderBy("day")
    return (daily.withColumn("prev_gap", F.datediff("day", F.lag("day").over(w)))
            .withColumn("_bucket", bucket_of(F.col("day"))))


def visit_window_stats(spine: DataFrame, vdays: DataFrame) -> DataFrame:
    """Per sample: window visit counts, last day, habits and gap sums over [r - 90, r]."""
    s = with_window_buckets(spine.select(*KEY, "branch_id"))
    j = s.join(vdays.withColumnRenamed("branch_id", "_b"), ["member_id", "_bucket"]) \
        .where(F.col("day").between(F.date_sub("reference_date", WINDOW_DAYS),
                                    F.col("reference_date")))
    age = F.datediff("reference_date", "day")

    def n_within(lo: int, hi: int) -> Column:
        return F.sum(F.when(age.between(lo, hi), F.col("n")).otherwise(0))

    weekend = F.dayofweek("day").isin(1, 7)
    other = (F.col("low_branch") != F.col("branch_id")) | (F.col("high_branch") != F.col("branch_id"))
    return j.groupBy(*KEY).agg(
        n_within(0, 7).alias("n7"), n_within(0, 14).alias("n14"),
        n_within(0, 30).alias("n30"), n_within(0, 90).alias("n90"),
        n_within(15, 28).alias("n_prev14"),
        F.max("day").alias("last_day"), F.min("day").alias("first_day"),
        F.sum(F.when(weekend, F.col("n")).otherwise(0)).alias("n_weekend"),
        F.sum("n_peak").alias("n_peak"),
        F.bool_or(other).alias("other_branch"),
        F.sum(F.col("prev_gap").cast("long") * F.col("prev_gap")).alias("_sq_all"),
        F.min_by("prev_gap", "day").alias("_first_prev_gap"))


def visit_features(spine: DataFrame, stats: DataFrame) -> DataFrame:
    """Visit counts, recency, trend and weekly rate per sample."""
    return visits_and_habits(spine, stats).select(*KEY, *VISIT_COLUMNS)


def visit_habits(spine: DataFrame, stats: DataFrame) -> DataFrame:
    """Weekend and evening-peak shares, other-branch visits and gap regularity."""
    return visits_and_habits(spine, stats).select(*KEY, *HABIT_COLUMNS)


def visits_and_habits(spine: DataFrame, stats: DataFrame) -> DataFrame:
    """All features that follow from a sample's window statistics, with one join."""
    j = spine.select(*KEY).join(stats, KEY, "left")
    cnt = {f"checkins_last_{n}d": F.coalesce(F.col(f"n{n}"), F.lit(0)).cast("long")
           for n in (7, 14, 30, 90)}
    j = j.withColumns(cnt)
    trend = F.when(F.col("n_prev14") > 0,
                   F.col("checkins_last_14d").cast("double") / F.col("n_prev14"))
    n = F.coalesce(F.col("n90"), F.lit(0))
    return j.select(
        *KEY, "checkins_last_7d", "checkins_last_14d", "checkins_last_30d", "checkins_last_90d",
        F.datediff("reference_date", "last_day").alias("days_since_last_checkin"),
        trend.alias("checkin_trend"),
        ratio_half_up(F.col("checkins_last_90d") * 7, F.lit(90), 2).cast("double")
        .alias("avg_weekly_checkins_90d"),
        F.when(n > 0, ratio_half_up(F.col("n_weekend"), n, 3)).cast("double")
        .alias("weekend_ratio"),
        F.coalesce(F.when(n > 0, ratio_half_up(F.col("n_peak"), n, 3)), F.lit(0))
        .cast("double").alias("peak_hour_ratio"),
        F.coalesce(F.col("other_branch"), F.lit(False)).alias("visited_other_branch"),
        F.round(gap_stddev(n, F.col("first_day"), F.col("last_day"), F.col("_sq_all"),
                           F.col("_first_prev_gap")), 2).alias("checkin_consistency"))


def gap_stddev(n: Column, first_day: Column, last_day: Column, sq_all: Column,
               first_prev_gap: Column) -> Column:
    """Sample standard deviation of the day gaps between consecutive window visits.

    With n visits there are n - 1 gaps (same-day visits give 0).  Their sum is
    last_day - first_day and their sum of squares is the sum of squared gaps
    between consecutive visit days inside the window, so the variance is the
    exact rational (k * sq - s^2) / (k * (k - 1)) with k = n - 1.
    """
    k = (n - 1).cast("double")
    s = F.datediff(last_day, first_day).cast("double")
    first_sq = F.coalesce(first_prev_gap.cast("long") * first_prev_gap, F.lit(0))
    sq = (F.coalesce(sq_all, F.lit(0)) - first_sq).cast("double")
    var = (k * sq - s * s) / (k * (k - 1))
    return F.when(n >= 3, F.sqrt(F.greatest(var, F.lit(0.0))))


# --- tenure and contracts ----------------------------------------------------

def tenure_features(spine: DataFrame, members: DataFrame, contracts: DataFrame,
                    events: DataFrame) -> DataFrame:
    """Tenure, spell history and contract horizon per sample.

    Contracts and spell outcomes are each joined to the spine on the member
    and aggregated separately; a member has few of either.
    """
    s = spine.select(*KEY, "spell_start")
    r = F.col("reference_date")
    c = contracts.select("member_id", F.col("segmento").alias("_seg"),
                         F.col("start_date").alias("_cs"), F.col("end_date").alias("_ce"),
                         F.col("data_efetiva_fim").alias("_cf"))
    cj = s.join(c, "member_id").groupBy(*KEY).agg(
        F.count_if((F.col("_seg") == REGULAR) & (F.col("_cs") <= r)
                   & (F.col("_cf") >= F.col("spell_start"))).alias("contracts_in_current_spell"),
        F.min(F.when((F.col("_cs") <= r) & (r <= F.col("_ce")),
                     F.datediff(F.col("_ce"), r))).alias("days_until_contract_end"))
    e = events.select("member_id", F.col("spell_end").alias("_se"), F.col("evento").alias("_ev"),
                      F.col("churn_confirmed_date").alias("_ccd"))
    ej = s.join(e, "member_id").groupBy(*KEY).agg(
        F.count_if(F.col("_se") < F.col("spell_start")).alias("total_previous_spells"),
        F.count_if((F.col("_ev") == "CHURN") & (F.col("_ccd") < r)).alias("total_previous_churns"))
    m = members.select("member_id", F.to_date("register_date").alias("_reg"))
    j = s.join(m, "member_id", "left").join(cj, KEY, "left").join(ej, KEY, "left")
    return j.select(
        *KEY,
        F.datediff(r, "_reg").alias("tenure_days"),
        F.datediff(r, "spell_start").alias("current_spell_duration_days"),
        F.coalesce("contracts_in_current_spell", F.lit(0)).cast("long")
        .alias("contracts_in_current_spell"),
        F.coalesce("total_previous_spells", F.lit(0)).cast("long").alias("total_previous_spells"),
        F.coalesce("total_previous_churns", F.lit(0)).cast("long").alias("total_previous_churns"),
        F.col("days_until_contract_end").cast("int").alias("days_until_contract_end"),
        F.coalesce(F.col("days_until_contract_end") <= 30, F.lit(False))
        .alias("contract_expiring_30d"))


# --- payments ----------------------------------------------------------------

def last_payment_before(spine: DataFrame, receivables: DataFrame) -> DataFrame:
    """Backward as-of match: the latest paid receiving_date on or before r, any branch.

    Paid days and sample dates of a member are sorted together; a running
    maximum over the paid days gives each sample its answer in one pass.
    """
    paid = (receivables.where((F.col("status_conciliado") == PAID)
                              & F.col("receiving_date").isNotNull()
                              & F.col("member_id").isNotNull())
            .select("member_id", F.col("receiving_date").alias("_d")).distinct()
            .select("member_id", "_d", F.lit(None).cast("date").alias("reference_date"),
                    F.lit(0).alias("_kind")))
    s = spine.select("member_id", F.col("reference_date").alias("_d"), "reference_date",
                     F.lit(1).alias("_kind"))
    w = (Window.partitionBy("member_id").orderBy("_d", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    u = paid.unionByName(s).withColumn(
        "_last", F.max(F.when(F.col("_kind") == 0, F.col("_d"))).over(w))
    return u.where(F.col("_kind") == 1).select(*KEY, "_last")


def payment_features(spine: DataFrame, receivables: DataFrame) -> DataFrame:
    """Payment recency, 90-day paid amount and regularity, open debt and default flag."""
    r = F.col("reference_date")
    rec = receivables.where(F.col("member_id").isNotNull())
    paid = F.col("status_conciliado") == PAID
    # paid amounts by receiving day, and paid share by due month, at each branch
    by_pay_day = (rec.where(paid & F.col("receiving_date").isNotNull() & F.col("branch_id").isNotNull())
                  .groupBy("member_id", "branch_id", F.col("receiving_date").alias("_d"))
                  .agg(F.sum(cents(F.col("amount_paid"))).alias("_cents"))
                  .select("member_id", "branch_id", "_d", "_cents",
                          F.lit(None).cast("long").alias("_rows"),
                          F.lit(None).cast("long").alias("_paid_rows")))
    by_due = (rec.where(F.col("branch_id").isNotNull())
              .groupBy("member_id", "branch_id", F.col("reference_date").alias("_d"))
              .agg(F.count(F.lit(1)).alias("_rows"), F.count_if(paid).alias("_paid_rows"))
              .select("member_id", "branch_id", "_d", F.lit(None).cast("long").alias("_cents"),
                      "_rows", "_paid_rows"))
    facts = by_pay_day.unionByName(by_due).withColumn("_bucket", bucket_of(F.col("_d")))
    s = with_window_buckets(spine.select(*KEY, "branch_id"))
    j = (s.join(facts, ["member_id", "branch_id", "_bucket"])
         .where(F.col("_d").between(F.date_sub(r, WINDOW_DAYS), r))
         .groupBy(*KEY)
         .agg(F.sum("_cents").alias("_cents90"), F.sum("_rows").alias("_rows90"),
              F.sum("_paid_rows").alias("_paid90")))
    first_open = (rec.where(F.col("status_conciliado") == OPEN)
                  .groupBy("member_id").agg(F.min("reference_date").alias("_first_open")))
    last = last_payment_before(spine, rec)
    out = (spine.select(*KEY).join(last, KEY, "left").join(j, KEY, "left")
           .join(first_open, "member_id", "left"))
    days_since = F.datediff(r, "_last")
    has_open = F.coalesce(F.col("_first_open") <= r, F.lit(False))
    return out.select(
        *KEY,
        days_since.alias("days_since_last_payment"),
        F.coalesce(ratio_half_up(F.coalesce("_cents90", F.lit(0)), F.lit(300), 2),
                   F.lit(0)).cast("decimal(18,2)").alias("avg_monthly_payment_90d"),
        F.when(F.col("_rows90") > 0, ratio_half_up(F.col("_paid90"), F.col("_rows90"), 3))
        .cast("double").alias("payment_regularity"),
        has_open.alias("has_open_receivable"),
        (has_open & F.coalesce(days_since > 30, F.lit(False))).alias("is_defaulter"))


# --- calendar, demographics, segment history ---------------------------------

def gender_code(gender: Column) -> Column:
    """0 for exactly M, 1 for exactly F, 0.5 otherwise (NULL included)."""
    return F.when(gender == "M", 0.0).when(gender == "F", 1.0).otherwise(0.5)


def context_features(spine: DataFrame, members: DataFrame, events: DataFrame,
                     stats: DataFrame) -> DataFrame:
    r = F.col("reference_date")
    m = members.select("member_id", "register_date", "birth_date", "gender")
    first_mig = (events.where(F.col("evento") == "MIGRACAO")
                 .groupBy("member_id").agg(F.min("spell_end").alias("_first_mig")))
    v = stats.select(*KEY, "last_day")
    j = (spine.select(*KEY).join(m, "member_id", "left").join(first_mig, "member_id", "left")
         .join(v, KEY, "left"))
    return j.select(
        *KEY,
        F.month(r).alias("month_of_year"),
        F.coalesce(F.month("register_date").isin(1, 2), F.lit(False)).alias("is_resolution_signup"),
        age_years(F.col("birth_date"), r).alias("idade"),
        gender_code(F.col("gender")).alias("gender_code"),
        F.coalesce(F.col("_first_mig") < r, F.lit(False)).alias("had_segment_migration"),
        F.col("last_day").isNotNull().alias("has_ever_checked_in"))


VISIT_COLUMNS = ["checkins_last_7d", "checkins_last_14d", "checkins_last_30d",
                 "checkins_last_90d", "days_since_last_checkin", "checkin_trend",
                 "avg_weekly_checkins_90d"]
HABIT_COLUMNS = ["weekend_ratio", "peak_hour_ratio", "visited_other_branch",
                 "checkin_consistency"]
TENURE_COLUMNS = ["tenure_days", "current_spell_duration_days", "contracts_in_current_spell",
                  "total_previous_spells", "total_previous_churns", "days_until_contract_end",
                  "contract_expiring_30d"]
PAYMENT_COLUMNS = ["days_since_last_payment", "avg_monthly_payment_90d", "payment_regularity",
                   "has_open_receivable", "is_defaulter"]
CONTEXT_COLUMNS = ["month_of_year", "is_resolution_signup", "idade", "gender_code",
                   "had_segment_migration", "has_ever_checked_in"]
ALL_FEATURE_COLUMNS = (VISIT_COLUMNS + HABIT_COLUMNS + TENURE_COLUMNS + PAYMENT_COLUMNS
                       + CONTEXT_COLUMNS)
