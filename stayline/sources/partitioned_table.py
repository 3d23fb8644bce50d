"""Parquet tables partitioned by a date column, updated one partition set at a time.

Updates read only the touched partitions (partition pruning), write the
changed rows to a fresh staging folder, and then replace exactly those
partitions with dynamic partition overwrite.  Staging first means the table
is never read and overwritten by the same job, and a failed run can simply
be repeated: the table is either untouched or already holds the new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.session import fresh_path


class PartitionedTable:
    def __init__(self, spark: SparkSession, path: str, partition_col: str, schema=None):
        self.spark = spark
        self.schema = schema
        self.path = path.rstrip("/")
        self.partition_col = partition_col
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return bool(self._fs.exists(self._Path(self.path + "/_SUCCESS")))

    def read(self) -> DataFrame:
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        return reader.parquet(self.path)

    def grouped(self, df: DataFrame) -> DataFrame:
        """``df`` with each partition's rows together, so a write makes few files.

        The rebalance splits a partition value that holds very many rows over
        several tasks, where a plain repartition would send it to one.
        """
        return df.hint("rebalance", F.col(self.partition_col))

    def create(self, df: DataFrame) -> None:
        """Write the table once; later calls leave an existing table alone."""
        if not self.exists():
            self.grouped(df).write.mode("overwrite") \
                .partitionBy(self.partition_col).parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Replace the partitions present in ``df`` with its rows; others are kept."""
        if not self.exists():
            self.create(df)
            return
        staging = fresh_path(self.spark, "staging")
        self.grouped(df).write.partitionBy(self.partition_col).parquet(staging)
        staged = self.spark.read.schema(df.schema).parquet(staging)
        (self.grouped(staged.select(*self.read().columns)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.partition_col).parquet(self.path))
        self._fs.delete(self._Path(staging), True)

    def append_new(self, df: DataFrame, key: list[str], partitions: list | None = None) -> None:
        """Append rows whose ``key`` the table lacks (idempotent on replay).

        ``partitions`` names the partition values that ``df`` holds, if known;
        only their keys are read.
        """
        if not self.exists():
            self.create(df)
            return
        known = self.read()
        if partitions is not None:
            known = known.where(F.col(self.partition_col).isin(partitions))
        new = df.join(known.select(*key).distinct(), key, "left_anti")
        staging = fresh_path(self.spark, "staging")
        self.grouped(new).write.partitionBy(self.partition_col).parquet(staging)
        (self.grouped(self.spark.read.schema(new.schema).parquet(staging)
                      .select(*self.read().columns))
         .write.mode("append")
         .partitionBy(self.partition_col).parquet(self.path))
        self._fs.delete(self._Path(staging), True)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as it is (the caller has removed rows already present)."""
        if not self.exists():
            self.create(df)
            return
        self.grouped(df.select(*self.read().columns)).write.mode("append") \
            .partitionBy(self.partition_col).parquet(self.path)
