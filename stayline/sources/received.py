"""Rows received over time from the member system, stored by member for quick look-up.

Each table is partitioned by the batch that brought the rows and by a hash
bucket of the member id.  A batch writes only its own folder, so a replay
replaces what its first attempt wrote; a reader of a few members opens only
their buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayline.session import path_exists
from stayline.sources.raw import SCHEMAS

BUCKETS = 64
# Rows that replace earlier ones with the same key; other tables only gain rows.
REPLACED_BY = {"members": "member_id", "memberships": "member_membership_id"}


def member_bucket(member_id: Column) -> Column:
    return F.pmod(F.xxhash64(member_id), F.lit(BUCKETS)).cast("int")


class ReceivedRows:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def add(self, name: str, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of one batch (again, if it is replayed), numbered in order of arrival."""
        (rows.withColumn("arrival", F.monotonically_increasing_id()).withColumn("member_bucket", member_bucket(F.col("member_id")))
         .hint("rebalance", F.col("member_bucket"))
         .write.mode("overwrite").partitionBy("member_bucket")
         .parquet(f"{self.root}/{name}/batch={batch_id}"))

    def of_members(self, members: DataFrame) -> "MemberSources":
        """The raw tables, holding only the rows of ``members``."""
        buckets = [r["b"] for r in members.select(
            member_bucket(F.col("member_id")).alias("b")).distinct().collect()]
        return MemberSources(self, members, buckets)


class MemberSources:
    def __init__(self, received: ReceivedRows, members: DataFrame, buckets: list[int]):
        self.received = received
        self.touched = members.select("member_id")
        self.buckets = buckets

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        spark, path = self.received.spark, f"{self.received.root}/{name}"
        if not path_exists(spark, path):
            return spark.createDataFrame([], SCHEMAS[name])
        schema = T.StructType([*SCHEMAS[name], T.StructField("arrival", T.LongType()), T.StructField("batch", T.LongType()),
                               T.StructField("member_bucket", T.IntegerType())])
        rows = spark.read.schema(schema).parquet(path) \
            .where(F.col("member_bucket").isin(self.buckets)) \
            .join(self.touched, "member_id", "left_semi")
        if name in REPLACED_BY:
            place = F.struct("batch", "arrival")
            latest = F.max(place).over(Window.partitionBy("member_id", REPLACED_BY[name]))
            rows = rows.withColumn("_latest", latest).where(place == F.col("_latest"))
        return rows.select(*SCHEMAS[name].names)
