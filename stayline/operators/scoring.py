"""The daily scoring population and the checks run on its features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.config import DEFAULT, REGULAR, Settings
from stayline.functions.exprs import lit_date

# Features allowed a higher share of missing values (members who stopped visiting).
RELAXED_FEATURES = ("checkins_last_7d", "checkins_last_14d", "checkins_last_30d",
                    "checkins_last_90d", "days_since_last_checkin", "checkin_trend",
                    "avg_weekly_checkins_90d", "checkin_consistency")
GATED_FEATURES = RELAXED_FEATURES + ("weekend_ratio", "peak_hour_ratio",
                                     "days_until_contract_end", "days_since_last_payment",
                                     "payment_regularity", "tenure_days")


def scoring_population(contracts: DataFrame, spells: DataFrame, as_of) -> DataFrame:
    """Distinct in-scope members holding an active REGULAR contract, with the start of
    their latest active REGULAR spell (NULL if none) and ``as_of`` as reference date."""
    holders = (contracts.where((F.col("segmento") == REGULAR)
                               & (F.col("membership_status") == "active"))
               .groupBy("member_id").agg(F.first("branch_id").alias("branch_id")))
    active = (spells.where((F.col("segmento") == REGULAR) & (F.col("spell_status") == "active"))
              .groupBy("member_id").agg(F.max("spell_start").alias("spell_start")))
    return holders.join(active, "member_id", "left").select(
        "member_id", "branch_id", "spell_start", lit_date(as_of).alias("reference_date"))


def fixed_limits(settings: Settings = DEFAULT,
                 gated: tuple[str, ...] = GATED_FEATURES) -> dict[str, float]:
    """The allowed missing share of each gated feature."""
    return {f: settings.relaxed_null_limit if f in RELAXED_FEATURES else settings.null_limit
            for f in gated}


def null_rate_report(features: DataFrame, settings: Settings = DEFAULT,
                     limits: dict[str, float] | None = None) -> DataFrame:
    """Per gated feature: share of NULL rows, the allowed share and whether it passes.

    One scan; the limits (``fixed_limits`` unless given) do not depend on the
    number of rows.  A population without rows has no missing values.
    """
    limits = limits or fixed_limits(settings)
    one = features.agg(F.count(F.lit(1)).alias("_n"),
                       *[F.count_if(F.col(f).isNull()).alias(f) for f in limits])
    long = one.unpivot("_n", list(limits), "feature", "_nulls")
    limit = F.create_map(*[x for f, m in limits.items() for x in (F.lit(f), F.lit(float(m)))])
    share = F.when(F.col("_n") > 0, F.col("_nulls") / F.col("_n")).otherwise(F.lit(0.0))
    return long.select("feature", share.alias("null_share"),
                       limit[F.col("feature")].alias("max_share")) \
        .withColumn("passed", F.col("null_share") <= F.col("max_share"))


class NullRateGateError(RuntimeError):
    """A feature is missing too often for the day's scores to be trusted."""


def enforce_null_gate(report: DataFrame) -> None:
    """Raise before any write if a feature exceeds its allowed missing share."""
    failed = [r["feature"] for r in report.where(~F.col("passed")).select("feature").collect()]
    if failed:
        raise NullRateGateError(f"missing-value limit exceeded for: {', '.join(sorted(failed))}")
