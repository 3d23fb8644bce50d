"""Jobs that keep tables between runs follow their extracts when these grow or are corrected.

The extracts here are copies of the smallest tables with rows left out or changed for the test.
"""

import datetime as dt
import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from stayline.config import DEFAULT
from stayline.plans import score_jobs
from stayline.session import state_root
from stayline.sources.raw import read_table


def _rows(df):
    return sorted(rows_of_spark(df), key=str)


@pytest.fixture
def extract(spark, sf0001, tmp_path):
    """A function that makes a copy of the extracts, and one that replaces a table of it."""
    def copy(name):
        folder = shutil.copytree(sf0001, tmp_path / name, copy_function=shutil.copyfile)
        folder.chmod(0o755)  # the copy has the mode of the sample tables' folder, which may be read-only
        return folder.as_posix()

    def put(folder, table, df):
        new = f"{folder}/{table}-{uuid.uuid4().hex}"
        df.coalesce(1).write.parquet(new)
        part = next(f for f in os.listdir(new) if f.endswith(".parquet"))
        os.replace(f"{new}/{part}", f"{folder}/{table}.parquet")

    return copy, put


def test_scores_that_arrive_late_or_corrected_are_verified(spark, sf0001, extract):
    copy, put = extract
    folder, fresh = copy("growing"), copy("whole")
    full = read_table(spark, sf0001, "score_history")
    due = F.col("score_date").between(DEFAULT.cutoff - dt.timedelta(35),
                                      DEFAULT.cutoff - dt.timedelta(30))
    put(folder, "score_history", full.where(~due | (F.col("prediction_id") % 2 == 0)))
    first = _rows(score_jobs.outcome_verification(spark, folder))
    put(folder, "score_history", full)
    second = _rows(score_jobs.outcome_verification(spark, folder))
    assert len(first) < len(second)
    assert second == _rows(score_jobs.outcome_verification(spark, fresh))
    # a verified score keeps its outcome when its probability is corrected afterwards
    put(folder, "score_history", full.withColumn("churn_probability",
                                                 F.lit("0.9999").cast("decimal(5,4)")))
    assert _rows(score_jobs.outcome_verification(spark, folder)) == second


def test_late_steps_and_scores_reach_the_execution_log(spark, sf0001, extract):
    copy, put = extract
    folder, fresh = copy("growing"), copy("whole")
    steps = read_table(spark, sf0001, "executions")
    scores = read_table(spark, sf0001, "score_history")
    put(folder, "executions", steps.where(F.col("execution_id") % 3 > 0)
        .withColumn("playbook_id", F.when(F.col("execution_id") % 3 == 1, "PB_WRONG")
                    .otherwise(F.col("playbook_id"))))
    put(folder, "score_history", scores.limit(0))
    first = score_jobs.execution_log_ingest(spark, folder)
    assert first.where("linked").count() == 0 < first.count()
    put(folder, "executions", steps)
    put(folder, "score_history", scores)
    want = _rows(score_jobs.execution_log_ingest(spark, fresh))
    assert _rows(score_jobs.execution_log_ingest(spark, folder)) == want
    log = state_root(spark, folder, "execution_log")
    size = spark.read.parquet(log).count()
    assert _rows(score_jobs.execution_log_ingest(spark, folder)) == want
    assert spark.read.parquet(log).count() == size
