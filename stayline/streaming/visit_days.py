"""Per-member daily visit counts maintained from a stream of turnstile entries.

Entries arrive as files in arrival order, some days late and some twice.
Each micro-batch is merged into two tables partitioned by visit date:

* ``visit_log``: one row per visit (``entry_id``), the set of visits seen;
* ``visit_days``: one row per (member_id, visit_date) with the number of
  distinct visits and the first and last entry time.

A batch is de-duplicated by ``entry_id``, checked against the log (read only
for the dates the batch touches, by partition pruning), the new visits are
appended, and the daily rows of the touched dates are recomputed from the log
and replace those date partitions.  No watermark drops late rows: a visit
arriving any number of days late lands in its own date's partition.  Every
step is idempotent, so a batch replayed after a failure changes nothing, and
the stream's checkpoint lets a stopped query resume where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayline.functions.exprs import is_visit
from stayline.session import fresh_path
from stayline.sources.partitioned_table import PartitionedTable
from stayline.sources.raw import SCHEMAS

DAY_COLUMNS = ["member_id", "visit_date", "visits", "first_entry", "last_entry"]


class VisitDayTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = PartitionedTable(spark, f"{self.root}/visit_log", "visit_date")
        self.days = PartitionedTable(spark, f"{self.root}/visit_days", "visit_date")

    def merge(self, batch: DataFrame) -> None:
        """Merge one batch of raw entries (idempotent)."""
        visits = (batch.where(is_visit(F.col("entry_type")))
                  .select("entry_id", "member_id", "entry_date",
                          F.to_date("entry_date").alias("visit_date"))
                  .dropDuplicates(["entry_id"]))
        # the dates one batch touches are bounded by the calendar, not by its size
        dates = [r["visit_date"] for r in visits.select("visit_date").distinct().collect()]
        if not dates:
            return
        if self.log.exists():
            seen = self.log.read().where(F.col("visit_date").isin(dates)).select("entry_id")
            visits = visits.join(seen, "entry_id", "left_anti")
        staged_path = fresh_path(self.spark, "visit-batch")
        visits.write.parquet(staged_path)
        staged = self.spark.read.schema(visits.schema).parquet(staged_path)
        self.log.append(staged)
        touched = self.log.read().where(F.col("visit_date").isin(dates))
        daily = touched.groupBy("member_id", "visit_date").agg(
            F.count_distinct("entry_id").alias("visits"),
            F.min("entry_date").alias("first_entry"), F.max("entry_date").alias("last_entry"))
        self.days.replace_partitions(daily.select(*DAY_COLUMNS))
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(staged_path)
        p.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(p, True)

    def result(self) -> DataFrame:
        if not self.days.exists():
            return self.spark.createDataFrame(
                [], "member_id bigint, visit_date date, visits bigint, "
                    "first_entry timestamp_ntz, last_entry timestamp_ntz")
        return self.days.read().select(*DAY_COLUMNS)


def start_visit_day_stream(spark: SparkSession, source_dir: str, root: str,
                           checkpoint: str, files_per_batch: int = 1,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream over entry files in ``source_dir`` (processed oldest first)."""
    tables = VisitDayTables(spark, root)
    stream = (spark.readStream.schema(SCHEMAS["entries"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    writer = (stream.writeStream.foreachBatch(lambda df, _batch_id: tables.merge(df))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def run_visit_day_stream(spark: SparkSession, source_dir: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Process every entry file available now and return the daily visit table.

    Each batch rewrites the days it touches, so give a backlog of many files
    ``files_per_batch`` large enough for a few batches.

    The stream's checkpoint lives beside the tables, so running again resumes
    after the last processed file and counts nothing twice.
    """
    q = start_visit_day_stream(spark, source_dir, root, f"{root.rstrip('/')}/_checkpoint", files_per_batch)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return VisitDayTables(spark, root).result()

