"""Stateful jobs change nothing when run again on the same extracts."""

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from stayline.operators import scoring
from stayline.plans import score_jobs


def _sorted(df):
    return sorted(rows_of_spark(df), key=str)


def test_outcome_verification_is_idempotent(spark, sf0001):
    first = _sorted(score_jobs.outcome_verification(spark, sf0001))
    second = _sorted(score_jobs.outcome_verification(spark, sf0001))
    assert first == second and first


def test_execution_log_reload_adds_nothing(spark, sf0001):
    n1 = score_jobs.execution_log_ingest(spark, sf0001).count()
    n2 = score_jobs.execution_log_ingest(spark, sf0001).count()
    assert n1 == n2 > 0


def test_null_gate_halts_on_a_missing_feature(spark):
    # made-up feature rows for the test: tenure missing on half the rows
    rows = [(i, None if i % 2 else 100) for i in range(10)]
    df = spark.createDataFrame(rows, "member_id long, tenure_days int")
    for f in scoring.GATED_FEATURES:
        if f != "tenure_days":
            df = df.withColumn(f, F.lit(1.0))
    with pytest.raises(scoring.NullRateGateError):
        scoring.enforce_null_gate(scoring.null_rate_report(df))
