"""Facts dated after a sample's reference date never change its features."""

import datetime as dt

from pyspark.sql import functions as F

from compare import rows_of_spark
from stayline.operators import features as FT
from stayline.plans.layers import Layers


def _visit_and_payment_features(lay, spine, visits, receivables):
    stats = FT.visit_window_stats(spine, FT.visit_days(visits))
    v = FT.visit_features(spine, stats)
    h = FT.visit_habits(spine, stats)
    p = FT.payment_features(spine, receivables)
    return v.join(h, FT.KEY).join(p, FT.KEY).orderBy(*FT.KEY)


def test_later_visits_and_payments_are_ignored(spark, sf0001):
    lay = Layers(spark, sf0001)
    spine = lay.spine.select(*FT.KEY, "branch_id", "spell_start").cache()
    before = rows_of_spark(_visit_and_payment_features(lay, spine, lay.visits, lay.receivables))
    # made-up facts for the test: a visit and a paid instalment one day after each
    # member's latest sample
    last = spine.groupBy("member_id", "branch_id").agg(F.max("reference_date").alias("reference_date"))
    later_visits = last.select(
        F.concat(F.lit("late-"), F.col("member_id").cast("string"), F.lit("-"),
                 F.col("reference_date").cast("string")).alias("entry_id"),
        "member_id", "branch_id",
        F.date_add("reference_date", 1).cast("timestamp_ntz").alias("entry_date"),
        F.lit("Controle de acesso").alias("entry_type"), F.lit(None).cast("string").alias("block_reason"),
        F.lit(None).cast("timestamp_ntz").alias("synced_at"))
    later_pay = last.select(
        "member_id", "branch_id", F.lit(99).cast("decimal(18,2)").alias("amount"),
        F.lit(99).cast("decimal(18,2)").alias("amount_paid"), F.lit("RECEBIDO").alias("status_conciliado"),
        F.date_add("reference_date", 1).alias("reference_date"),
        F.date_add("reference_date", 1).alias("receiving_date"))
    visits = lay.visits.unionByName(later_visits)
    receivables = lay.receivables.unionByName(later_pay)
    after = rows_of_spark(_visit_and_payment_features(lay, spine, visits, receivables))
    assert before == after


def test_samples_are_unique_and_not_after_cutoff(spark, sf0001):
    lay = Layers(spark, sf0001)
    s = lay.spine
    assert s.count() == s.select(*FT.KEY).distinct().count()
    assert s.where(F.col("reference_date") > F.lit(dt.date(2026, 2, 10))).count() == 0
