"""Top reasons rank by magnitude, and reason texts fill templates or fall back."""

from pyspark.sql import functions as F

from stayline.operators.explain import top_k
from stayline.operators.reasons import reason_texts

REASON = "array<struct<feature:string,value:double,impact:double>>"


def test_top_k_orders_by_magnitude_then_name(spark):
    # made-up attributions for the test, with a tie in magnitude
    rows = [(1, [("b", 1.0, 0.5), ("a", 2.0, -0.5), ("c", 3.0, 0.123456), ("d", 4.0, 0.9)])]
    df = spark.createDataFrame(rows, f"member_id long, reasons {REASON}")
    got = df.select(top_k(F.col("reasons"), 3).alias("t")).first()["t"]
    assert [(r["feature"], r["impact"]) for r in got] == [("d", 0.9), ("a", -0.5), ("b", 0.5)]


AVERAGES = ("branch_id long, avg_days_since_last_checkin double, avg_checkins_last_30d double, "
            "avg_weekly_checkins double, avg_monthly_payment double, avg_checkin_consistency double")


def texts(spark, reasons):
    """Sentences for made-up reasons (feature, value), each of a member of its own."""
    rows = [(i, 7, [(name, value, 0.3)]) for i, (name, value) in enumerate(reasons)]
    top = spark.createDataFrame(rows, f"member_id long, branch_id long, top_reasons {REASON}")
    base = spark.createDataFrame([(7, 9.5, 4.0, 1.5, 80.0, None)], AVERAGES)
    return [r["text"] for r in reason_texts(top, base, ["member_id"]).orderBy("member_id").collect()]


def test_yes_and_no_have_their_own_sentences(spark):
    answers = {
        "has_ever_checked_in": ("Hasn't used the gym for three months", "Has used the gym in the past three months"),
        "visited_other_branch": ("Trains at the home gym only", "Also trains at another gym of the chain"),
        "contract_expiring_30d": ("The contract runs for more than a month", "The contract runs out this month"),
        "has_open_receivable": ("Owes nothing", "Still owes an instalment"),
        "is_defaulter": ("Is up to date with payments", "Is behind with payments"),
        "is_resolution_signup": ("Signed up outside the new-year season", "Signed up at the start of a year"),
        "had_segment_migration": ("Has never switched the kind of plan", "Has switched between own and partner plans"),
    }
    asked = [(name, value) for name in answers for value in (0.0, 1.0)]
    assert texts(spark, asked) == [text for pair in answers.values() for text in pair]


def test_numbers_directions_averages_and_gaps(spark):
    assert texts(spark, [("weekend_ratio", 0.29), ("checkin_trend", 0.9), ("checkin_trend", 1.25), ("checkin_trend", 1.0),
                         ("days_since_last_checkin", 1.0), ("checkin_consistency", 2.5), ("tenure_days", 65.0),
                         ("month_of_year", 3.0), ("gender_code", 1.0), ("checkins_last_30d", None)]) == [
        "Trains at weekends for 29% of all visits", "Comes 10% less often than before", "Comes 25% more often than before",
        "Comes as often as before", "Was last here 1 day ago; others here: 9.5", "The breaks between visits differ by 2.5 days",
        "Joined 2 months ago", "The time of year matters: March", "Gender Code speaks for leaving",
        "Checkins Last 30d speaks for leaving"]
