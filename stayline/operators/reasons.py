"""Sentences that tell branch staff why a member may leave.

Every feature has its own phrase, a column expression of the value that
states what the value means: yes/no features have one sentence for each
answer, and trends one for each direction.  Where a branch average helps to
judge a value, the sentence goes on to compare the two.  A missing value, or a
feature without a phrase, yields a sentence about the direction of its effect.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Phrase = Callable[[Column], Column]


def number(value: Column) -> Column:
    """At most one decimal, and none for whole numbers."""
    return F.regexp_replace(F.format_string("%.1f", F.round(value.cast("double"), 1)), r"\.0$", "")


def percent(share: Column) -> Column:
    """A share as whole per cent; decimals keep 0.29 from becoming 28."""
    return F.concat(F.round(share.cast("decimal(18,6)") * 100, 0).cast("long").cast("string"), F.lit("%"))


def _count(before: str, one: str, many: str, after: str = "", scale: int = 1) -> Phrase:
    def phrase(value: Column) -> Column:
        shown = number(F.floor(value / scale) if scale > 1 else value)
        return F.concat(F.lit(before), shown, F.when(shown == "1", f" {one}").otherwise(f" {many}"), F.lit(after))
    return phrase


def _share(before: str, after: str) -> Phrase:
    return lambda value: F.concat(F.lit(before), percent(value), F.lit(after))


def _answer(yes: str, no: str) -> Phrase:
    return lambda value: F.when(value > 0, yes).otherwise(no)


def _trend(value: Column) -> Column:
    change = F.abs(value.cast("decimal(18,6)") - 1)
    return (F.when(value < 1, F.concat(F.lit("Comes "), percent(change), F.lit(" less often than before")))
            .when(value > 1, F.concat(F.lit("Comes "), percent(change), F.lit(" more often than before")))
            .otherwise("Comes as often as before"))


PHRASES: dict[str, Phrase] = {
    "days_since_last_checkin": _count("Was last here ", "day", "days", " ago"),
    "checkins_last_7d": _count("Came on ", "day", "days", " this past week"),
    "checkins_last_14d": _count("Came on ", "day", "days", " in two weeks"),
    "checkins_last_30d": _count("Came on ", "day", "days", " in a month"),
    "checkins_last_90d": _count("Came on ", "day", "days", " in three months"),
    "checkin_trend": _trend,
    "avg_weekly_checkins_90d": _count("Trains ", "time", "times", " in a usual week"),
    "checkin_consistency": _count("The breaks between visits differ by ", "day", "days"),
    "weekend_ratio": _share("Trains at weekends for ", " of all visits"),
    "peak_hour_ratio": _share("Trains in the busy evening hours for ", " of all visits"),
    "has_ever_checked_in": _answer("Has used the gym in the past three months", "Hasn't used the gym for three months"),
    "visited_other_branch": _answer("Also trains at another gym of the chain", "Trains at the home gym only"),
    "tenure_days": _count("Joined ", "month", "months", " ago", scale=30),
    "current_spell_duration_days": _count("Has stayed without a break for ", "month", "months", scale=30),
    "contracts_in_current_spell": _count("Is on contract number ", "in a row", "in a row"),
    "total_previous_spells": _count("Had ", "membership", "memberships", " before this one"),
    "total_previous_churns": _count("Has quit ", "time", "times", " already"),
    "days_until_contract_end": _count("Has ", "day", "days", " left on the contract"),
    "contract_expiring_30d": _answer("The contract runs out this month", "The contract runs for more than a month"),
    "days_since_last_payment": _count("Paid ", "day", "days", " ago"),
    "avg_monthly_payment_90d": lambda value: F.concat(F.lit("Spends "), F.format_string("%.2f", value), F.lit(" in a usual month")),
    "payment_regularity": _share("Settled ", " of the latest instalments"),
    "has_open_receivable": _answer("Still owes an instalment", "Owes nothing"),
    "is_defaulter": _answer("Is behind with payments", "Is up to date with payments"),
    "month_of_year": lambda value: F.concat(F.lit("The time of year matters: "), F.date_format(
        F.make_date(F.lit(2000), F.greatest(F.least(value, F.lit(12)), F.lit(1)).cast("int"), F.lit(1)), "MMMM")),
    "is_resolution_signup": _answer("Signed up at the start of a year", "Signed up outside the new-year season"),
    "idade": _count("Is ", "year", "years", " old"),
    "had_segment_migration": _answer("Has switched between own and partner plans", "Has never switched the kind of plan"),
}
#: Branch average that a feature's sentence goes on to name.
AVERAGES = {
    "days_since_last_checkin": "avg_days_since_last_checkin",
    "checkins_last_30d": "avg_checkins_last_30d",
    "avg_weekly_checkins_90d": "avg_weekly_checkins",
    "avg_monthly_payment_90d": "avg_monthly_payment",
    "checkin_consistency": "avg_checkin_consistency",
}


def sentence(feature: Column, value: Column, impact: Column) -> Column:
    """The sentence for one reason; expects the branch averages as columns beside it."""
    stated = F.lit(None).cast("string")
    for name, phrase in PHRASES.items():
        text = phrase(value)
        if name in AVERAGES:
            average = F.col(AVERAGES[name])
            text = F.concat(text, F.when(average.isNull(), "").otherwise(F.concat(F.lit("; others here: "), number(average))))
        stated = F.when(feature == name, text).otherwise(stated)
    effect = F.when(impact < 0, "speaks for staying").otherwise("speaks for leaving")
    return F.coalesce(F.when(value.isNotNull(), stated), F.concat_ws(" ", F.initcap(F.translate(feature, "_", " ")), effect))


def reason_texts(top: DataFrame, baselines: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (member, rank) with the reason's sentence.

    ``top`` has ``keys``, ``branch_id`` and ``top_reasons``; baselines are one
    row per branch.
    """
    reasons = top.select(*keys, "branch_id", F.posexplode("top_reasons").alias("place", "reason"))
    return (reasons.select(*keys, "branch_id", (F.col("place") + 1).alias("rank"), "reason.*")
            .join(baselines.select("branch_id", *AVERAGES.values()), "branch_id", "left")
            .select(*keys, "branch_id", "rank", "feature", "value", "impact",
                    sentence(F.col("feature"), F.col("value"), F.col("impact")).alias("text")))
