"""Retention-step execution log: collapse double-logged steps and link them to scores.

Rows that log the same step (member, playbook, step, channel and score date,
NULL equal to NULL) within 10 minutes of the group's first row are one
execution.  Because membership depends on the group's *first* row, not on the
previous row, the grouping is a short sequential scan:

1. a gap of more than 10 minutes to the previous copy always starts a new
   group, so ``lag`` splits each key's rows into bursts with a window;
2. only inside a burst (copies seconds to minutes apart) is the scan run, as
   an ``aggregate`` over the burst's few rows, sorted by time and id.

The burst window sorts each step key's rows in one task; a step key is one
member's step of one playbook for one score day, so its rows are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEP_KEY = ["member_id", "playbook_id", "step_number", "action_type", "prediction_date"]


def changed_steps(executions: DataFrame, known: DataFrame) -> DataFrame:
    """Rows of every execution_id that ``known`` lacks or holds with other values.

    The rows of an id are compared by their number and the exact sum of their
    hashes, so neither their order nor repeated rows matter.
    """
    def digest(df):
        h = F.xxhash64(*executions.columns).cast("decimal(20,0)")
        return df.groupBy("execution_id").agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("h"))

    ids = digest(executions).subtract(digest(known)).select(F.col("execution_id").alias("_id"))
    return executions.join(ids, F.col("execution_id").eqNullSafe(F.col("_id")), "left_semi")


def current_steps(log: DataFrame) -> DataFrame:
    """The log's rows as last loaded: of each execution_id, those of its latest load."""
    latest = F.max("loaded_at").over(Window.partitionBy("execution_id"))
    return log.withColumn("_latest", latest).where(F.col("loaded_at") == F.col("_latest")) \
        .drop("_latest", "loaded_at")


def collapse_double_logs(executions: DataFrame, minutes: int = 10) -> DataFrame:
    """One row per logged execution group: its first row's id and time."""
    k = [F.col(c) for c in STEP_KEY]
    # NULL-safe grouping key: NULLs compare equal inside a struct
    e = executions.withColumn("_key", F.struct(*k))
    w = Window.partitionBy("_key").orderBy("executed_at", "execution_id")
    limit = F.expr(f"INTERVAL {minutes} MINUTES")
    new_burst = (F.lag("executed_at").over(w).isNull()
                 | (F.col("executed_at") > F.lag("executed_at").over(w) + limit))
    e = e.withColumn("_burst", F.sum(new_burst.cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    bursts = e.groupBy("_key", "_burst").agg(F.array_sort(F.collect_list(
        F.struct("executed_at", "execution_id"))).alias("_rows"))
    init = F.struct(F.lit(None).cast("timestamp_ntz").alias("start"),
                    F.array().cast("array<struct<execution_id:bigint,executed_at:timestamp_ntz>>")
                    .alias("firsts"))

    def step(acc, row):
        opens = acc["start"].isNull() | (row["executed_at"] > acc["start"] + limit)
        return F.when(opens, F.struct(
            row["executed_at"].alias("start"),
            F.array_append(acc["firsts"], F.struct(row["execution_id"].alias("execution_id"),
                                                   row["executed_at"].alias("executed_at")))
            .alias("firsts"))).otherwise(acc)

    firsts = bursts.select("_key", F.explode(F.aggregate("_rows", init, step)["firsts"]).alias("f"))
    return firsts.select(*[F.col(f"_key.{c}").alias(c) for c in STEP_KEY],
                         F.col("f.execution_id").alias("execution_id"),
                         F.col("f.executed_at").alias("executed_at"))


def link_to_scores(groups: DataFrame, history: DataFrame) -> DataFrame:
    """Whether a score exists for the member on the step's score date, and how many versions."""
    versions = (history.select("member_id", F.col("score_date").alias("prediction_date"),
                               "model_version").distinct()
                .groupBy("member_id", "prediction_date")
                .agg(F.count(F.lit(1)).alias("linked_versions")))
    j = groups.join(versions, ["member_id", "prediction_date"], "left")
    n = F.coalesce("linked_versions", F.lit(0)).cast("long")
    return j.select("execution_id", "member_id", "playbook_id", "step_number", "prediction_date",
                    "executed_at", (n > 0).alias("linked"), n.alias("linked_versions"))
