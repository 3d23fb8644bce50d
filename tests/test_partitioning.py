"""Results do not depend on how rows are split into partitions."""

import pytest

from compare import rows_of_spark
from stayline.plans import lifecycle_jobs, sample_jobs, score_jobs


def _rows(df):
    return sorted(rows_of_spark(df), key=str)


@pytest.mark.parametrize("job", [lifecycle_jobs.monthly_churn_rate, lifecycle_jobs.spell_outcomes,
                                 sample_jobs.sample_visit_habits, score_jobs.execution_log_ingest,
                                 score_jobs.precision_top_fraction])
def test_same_result_with_other_partitioning(spark, sf0001, job):
    base = _rows(job(spark, sf0001))
    old = (spark.conf.get("spark.sql.shuffle.partitions"),
           spark.conf.get("spark.sql.files.maxPartitionBytes"))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        other = _rows(job(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old[0])
        spark.conf.set("spark.sql.files.maxPartitionBytes", old[1])
    assert base == other
