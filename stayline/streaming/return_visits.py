"""Members who turn up after a long absence, flagged as their visits arrive.

Entries arrive late and twice.  A late visit can shorten an absence that was
already flagged, so each batch works out all flags of the members it touches
anew, from their stored visit days, and notes what became new, changed or was
withdrawn.  What a batch writes follows the members in it, not the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stayline.config import DEFAULT, Settings
from stayline.functions.exprs import is_visit
from stayline.operators.lifecycle import scoped_members
from stayline.session import checkpointed
from stayline.sources.keyed_table import KeyedTable
from stayline.sources.raw import SCHEMAS

LEAST_ABSENCE = 20
DAYS = "member_id bigint, visit_date date, first_entry timestamp_ntz, branch_id bigint"
FLAGS = "member_id bigint, visit_date date, previous_visit_date date, days_absent int, visit_branch_id bigint"


def visit_days(entries: DataFrame) -> DataFrame:
    """``member_id``, ``visit_date`` and the day's earliest visit with its branch (ties: the smaller one)."""
    return (entries.groupBy("member_id", "visit_date").agg(F.min(F.struct("first_entry", "branch_id")).alias("first"))
            .select("member_id", "visit_date", "first.*"))


def return_visits(days: DataFrame, least_absence: int = LEAST_ABSENCE) -> DataFrame:
    """Visit days at least ``least_absence`` days after the member's previous one."""
    before = F.lag("visit_date").over(Window.partitionBy("member_id").orderBy("visit_date"))
    return (days.withColumn("previous_visit_date", before).withColumn("days_absent", F.datediff("visit_date", "previous_visit_date"))
            .where(F.col("days_absent") >= least_absence)
            .select("member_id", "visit_date", "previous_visit_date", "days_absent", F.col("branch_id").alias("visit_branch_id")))


class ReturnVisitTables:
    """Visit days and flags per member, and the notices that each batch gave."""

    def __init__(self, spark: SparkSession, root: str, merge_after: int = 20):
        self.spark, self.notice_path = spark, f"{root.rstrip('/')}/notices"
        self.days = KeyedTable(spark, f"{root.rstrip('/')}/days", "member_id", StructType.fromDDL(DAYS), merge_after)
        self.flags = KeyedTable(spark, f"{root.rstrip('/')}/flags", "member_id", StructType.fromDDL(FLAGS), merge_after)

    def merge(self, entries: DataFrame, members: DataFrame, batch: int) -> None:
        """Take in one batch of raw entries of ``members``; a repeated batch replaces what its first attempt wrote."""
        arrived = (entries.where(is_visit(F.col("entry_type"))).join(members.select("member_id"), "member_id", "left_semi")
                   .select("member_id", F.to_date("entry_date").alias("visit_date"), F.col("entry_date").alias("first_entry"), "branch_id"))
        new = checkpointed(visit_days(arrived))
        touched = checkpointed(new.select("member_id").distinct())
        of_touched = lambda table: table.read(before=batch).join(touched, "member_id", "left_semi")
        days = checkpointed(visit_days(of_touched(self.days).unionByName(new)))
        flags, earlier = checkpointed(return_visits(days)), of_touched(self.flags)
        key = ["member_id", "visit_date"]
        side = lambda table, name: table.select(*key, F.struct("previous_visit_date", "days_absent", "visit_branch_id").alias(name))
        both = side(flags, "now").join(side(earlier, "before"), key, "full").where(~F.col("now").eqNullSafe(F.col("before")))
        notice = F.when(F.col("before").isNull(), "new").when(F.col("now").isNull(), "withdrawn").otherwise("changed")
        (both.select(*key, notice.alias("notice"), F.coalesce("now", "before").alias("flag")).select(*key, "notice", "flag.*")
         .write.mode("overwrite").parquet(f"{self.notice_path}/batch={batch}"))
        self.days.replace(touched, days, batch)
        self.flags.replace(touched, flags, batch)

    def result(self) -> DataFrame:
        return self.flags.read()

    def notices(self) -> DataFrame:
        """All notices with the number of their ``batch``; ``withdrawn`` ones show the flag that was taken back."""
        return self.spark.read.parquet(self.notice_path)


def start_return_visit_stream(spark: SparkSession, source_dir: str, root: str, members: DataFrame, settings: Settings = DEFAULT,
                              files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream over entry files in ``source_dir`` for ``members`` whose home branch is in scope."""
    tables, scoped = ReturnVisitTables(spark, root), scoped_members(members, settings)
    stream = (spark.readStream.schema(SCHEMAS["entries"]).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    writer = (stream.writeStream.foreachBatch(lambda batch, number: tables.merge(batch, scoped, number))
              .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def run_return_visit_stream(spark: SparkSession, source_dir: str, root: str, members: DataFrame, settings: Settings = DEFAULT,
                            files_per_batch: int = 1) -> DataFrame:
    """Process every entry file available now and return all present flags.

    Running again goes on after the last processed file.  Each batch rewrites the
    days of the members it touches, so give a backlog of many files
    ``files_per_batch`` large enough for a few batches.
    """
    query = start_return_visit_stream(spark, source_dir, root, members, settings, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return ReturnVisitTables(spark, root).result()
