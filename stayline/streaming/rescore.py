"""Re-score members as changes to their visits, payments or contracts arrive.

File streams bring new turnstile rows, instalments, contracts and member
records.  Each micro-batch first stores its rows by member
(``stayline.sources.received``) and then scores the members it touches from
their stored rows alone: a change takes effect at once, and a batch's work
follows the touched members, not the size of the tables.  New scores are
merged into a live score table keyed by member (partitioned by a hash bucket
of the member id, so a batch rewrites only the buckets it touches) and every
tier that changes is appended to a tier-change log.  A touched member who is
no longer scored (no active REGULAR contract) leaves the live scores with a
change that has no new tier.  Absence produces no change event, so the daily
batch scoring is still needed for members nobody touched.

Merges are idempotent: a replayed batch stores the same rows, rewrites the
same buckets with the same scores and appends no tier change twice.

The first batches must bring the members' history; feeding the extracts does.
Starting a new ``root`` from the day's extracts also clears the many small
files that a long-lived stream leaves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayline.config import DEFAULT, Settings
from stayline.functions.exprs import lit_date
from stayline.operators import rules
from stayline.operators.model import StackedModel
from stayline.plans.layers import Layers
from stayline.plans.score_jobs import scoring_features
from stayline.session import checkpointed
from stayline.sources.partitioned_table import PartitionedTable
from stayline.sources.raw import SCHEMAS
from stayline.sources.received import ReceivedRows, member_bucket

LIVE = ("member_id bigint, branch_id bigint, score_date date, churn_probability decimal(5,4), "
        "risk_tier string, churn_type string, playbook_id string, model_version string, "
        "batch_id bigint, member_bucket int")
CHANGES = ("member_id bigint, branch_id bigint, previous_tier string, risk_tier string, "
           "churn_probability decimal(5,4), score_date date, model_version string, "
           "batch_id bigint, change_date date")
LIVE_COLUMNS = [c.split()[0] for c in LIVE.split(", ")]
CHANGE_COLUMNS = [c.split()[0] for c in CHANGES.split(", ")]


class RescoreTables:
    """The stream's received rows, live scores and tier changes under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.received = ReceivedRows(spark, f"{root}/received")
        # a member who left keeps a row without tier, so a bucket never becomes empty
        self.live = PartitionedTable(spark, f"{root}/live_scores", "member_bucket", LIVE)
        self.changes = PartitionedTable(spark, f"{root}/tier_changes", "change_date", CHANGES)

    def live_scores(self) -> DataFrame:
        """The present score of every member who has one."""
        if not self.live.exists():
            return self.spark.createDataFrame([], LIVE)
        return self.live.read().where(F.col("risk_tier").isNotNull())

    def result(self) -> DataFrame:
        if not self.changes.exists():
            return self.spark.createDataFrame([], CHANGES)
        return self.changes.read().select(*CHANGE_COLUMNS)


def rescore_members(spark: SparkSession, sources, model: StackedModel, as_of: dt.date,
                    settings: Settings = DEFAULT) -> DataFrame:
    """Scores at ``as_of`` of the members in ``sources`` who hold an active REGULAR contract."""
    lay = Layers(spark, "", settings.with_(cutoff=as_of), sources=sources)
    p = model.predict(scoring_features(lay, as_of))
    tier = rules.risk_tier(F.col("probability"), settings)
    p = p.withColumn("risk_tier", tier).withColumn(
        "churn_type", rules.churn_type(F.col("risk_tier"), F.col("days_since_last_checkin"),
                                       F.col("has_open_receivable"), F.col("is_defaulter"),
                                       settings))
    return p.select(
        "member_id", "branch_id", lit_date(as_of).alias("score_date"),
        F.round(F.col("probability"), 4).cast("decimal(5,4)").alias("churn_probability"),
        "risk_tier", "churn_type",
        rules.playbook_id(F.col("risk_tier"), F.col("churn_type")).alias("playbook_id"),
        F.lit(model.version).alias("model_version"))


def merge_batch(spark: SparkSession, tables: RescoreTables, model: StackedModel,
                as_of: dt.date, changes: DataFrame, batch_id: int,
                settings: Settings = DEFAULT) -> None:
    """Store a batch's rows and merge the new scores of the members they touch.

    ``changes`` has a ``member_id`` and, per raw table, a struct column with the
    row that arrived (NULL for rows of other tables).
    """
    for name in (c for c in changes.columns if c in SCHEMAS):
        tables.received.add(name, changes.where(F.col(name).isNotNull()).select(f"{name}.*"),
                            batch_id)
    touched = checkpointed(changes.select("member_id").where(F.col("member_id").isNotNull())
                           .distinct())
    if touched.isEmpty():
        return
    sources = tables.received.of_members(touched)
    new = checkpointed(rescore_members(spark, sources, model, as_of, settings)
                       .withColumn("batch_id", F.lit(batch_id).cast("long"))
                       .withColumn("member_bucket", member_bucket(F.col("member_id"))))
    if tables.live.exists():
        before = tables.live.read().where(F.col("member_bucket").isin(sources.buckets))
    else:
        before = spark.createDataFrame([], LIVE)
    scored_before = before.where(F.col("risk_tier").isNotNull())
    prev = scored_before.select("member_id", F.col("risk_tier").alias("previous_tier"))
    # tier changes are logged before the live table moves, so a replay after a
    # failure finds them already logged and appends nothing
    moved = (new.join(prev, "member_id", "left")
             .where(F.col("previous_tier").isNull()
                    | (F.col("previous_tier") != F.col("risk_tier")))
             .withColumn("change_date", F.current_date())
             .select(*CHANGE_COLUMNS))
    # touched members with a live score who are no longer scored (no active
    # REGULAR contract) leave the live scores; their change has no new tier
    gone = (scored_before.join(touched, "member_id", "left_semi")
            .join(new.select("member_id"), "member_id", "left_anti"))
    left = (gone
            .select("member_id", "branch_id", F.col("risk_tier").alias("previous_tier"),
                    F.lit(None).cast("string").alias("risk_tier"),
                    F.lit(None).cast("decimal(5,4)").alias("churn_probability"),
                    lit_date(as_of).alias("score_date"), F.lit(model.version).alias("model_version"),
                    F.lit(batch_id).cast("long").alias("batch_id"),
                    F.current_date().alias("change_date")))
    tables.changes.append_new(checkpointed(moved.unionByName(left)), ["member_id", "batch_id"])
    blank = {"risk_tier", "churn_probability", "churn_type", "playbook_id"}
    emptied = gone.select(*[F.lit(None).cast(gone.schema[c].dataType).alias(c) if c in blank
                            else F.col(c) for c in LIVE_COLUMNS])
    merged = before.join(touched, "member_id", "left_anti") \
        .select(*LIVE_COLUMNS).unionByName(new.select(*LIVE_COLUMNS)).unionByName(emptied)
    tables.live.replace_partitions(merged)


def start_rescore_stream(spark: SparkSession, change_dirs: dict[str, str],
                         root: str, model: StackedModel, as_of: dt.date | None = None,
                         settings: Settings = DEFAULT, files_per_batch: int = 1,
                         available_now: bool = True) -> StreamingQuery:
    """Start re-scoring on change files; ``change_dirs`` maps a raw table name
    (entries, receivables, memberships, members) to the folder its new rows arrive in.

    A batch is scored at ``as_of``, or at the day it runs when none is given.
    """
    streams = []
    for name, folder in change_dirs.items():
        s = (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
             .parquet(folder).select("member_id", F.struct(*SCHEMAS[name].names).alias(name)))
        streams.append(s)
    changes = streams[0]
    for s in streams[1:]:
        changes = changes.unionByName(s, allowMissingColumns=True)
    tables = RescoreTables(spark, root)
    writer = (changes.writeStream
              .foreachBatch(lambda df, batch_id: merge_batch(
                  spark, tables, model, as_of or dt.date.today(), df, batch_id, settings))
              .option("checkpointLocation", f"{root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def run_rescore_stream(spark: SparkSession, change_dirs: dict[str, str], root: str,
                       model: StackedModel, as_of: dt.date | None = None,
                       settings: Settings = DEFAULT, files_per_batch: int = 1) -> DataFrame:
    """Process every change file available now; returns the tier-change log.

    Each batch scores the members it touches, so give a backlog of many files
    ``files_per_batch`` (of each table) large enough for a few batches.
    """
    q = start_rescore_stream(spark, change_dirs, root, model, as_of, settings, files_per_batch)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return RescoreTables(spark, root).result()
