"""A Parquet table whose rows belong to keys, with small changes kept beside a base.

An update names some keys and gives all rows that they have from now on.  It
writes these rows alone, whatever the size of the table.  Readers take each
key's rows from its latest update, or from the base.  After a number of updates
the table is written anew as the next base, so reads stay cheap.

Updates are numbered.  Repeating the last one after a failure replaces what the
first attempt wrote.  Folders that a newer base has made superfluous are left
in place; old ones may be deleted while no reader uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Keys that one task compares.  They compress so well that tasks sized by their shuffled bytes would need far more memory.
KEYS_PER_TASK = 1_000_000


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, key: str, schema: T.StructType, merge_after: int = 20):
        self.spark, self.path, self.key, self.merge_after = spark, path.rstrip("/"), key, merge_after
        self.columns = schema.names
        self.schema = T.StructType([*schema, T.StructField("_present", T.BooleanType())])
        self._Path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _numbers(self, kind: str) -> list[int]:
        """Numbers of the complete folders of one kind, ``base`` or ``update``."""
        if not self._fs.exists(self._Path(self.path)):
            return []
        names = [f.getPath().getName() for f in self._fs.listStatus(self._Path(self.path))]
        return sorted(int(n.split("=")[1]) for n in names if n.startswith(f"{kind}=")
                      and self._fs.exists(self._Path(f"{self.path}/{n}/_SUCCESS")))

    def last_update(self) -> int:
        """Number of the latest update, -1 before the first."""
        return max([-1, *self._numbers("update")])

    def read(self, before: int | None = None) -> DataFrame:
        """The present rows, or those before the update with number ``before``."""
        earlier = lambda kind: [n for n in self._numbers(kind) if before is None or n < before]
        base = max([-1, *earlier("base")])
        updates = [n for n in earlier("update") if n > base]
        rows = (self.spark.createDataFrame([], self.schema) if base < 0
                else self.spark.read.schema(self.schema).parquet(f"{self.path}/base={base}"))
        if updates:
            schema = T.StructType([*self.schema, T.StructField("update", T.LongType())])
            changed = (self.spark.read.schema(schema).option("basePath", self.path)
                       .parquet(*[f"{self.path}/update={n}" for n in updates]))
            latest = changed.groupBy(self.key).agg(F.max("update").alias("update"))
            rows = (rows.join(latest, self.key, "left_anti").select(*self.schema.names)
                    .unionByName(changed.join(latest, [self.key, "update"], "left_semi").select(*self.schema.names)))
        return rows.where("_present").select(*self.columns)

    def replace(self, keys: DataFrame, rows: DataFrame, number: int) -> None:
        """Give each of the ``keys`` the ``rows`` that name it, none if there are none."""
        present = rows.select(*self.columns).withColumn("_present", F.lit(True))
        tasks = 1 + rows.count() // KEYS_PER_TASK
        named, given = (side.select(self.key).repartition(tasks, self.key) for side in (keys, rows))
        gone = named.distinct().join(given, self.key, "left_anti").withColumn("_present", F.lit(False))
        present.unionByName(gone, allowMissingColumns=True).write.mode("overwrite").parquet(f"{self.path}/update={number}")
        if sum(n > max([-1, *self._numbers("base")]) for n in self._numbers("update")) > self.merge_after:
            self.merge()

    def merge(self) -> None:
        """Write the table as it is now as the next base."""
        number = self.last_update()
        rows = self.read().withColumn("_present", F.lit(True))
        rows.repartitionByRange(self.key).write.mode("overwrite").parquet(f"{self.path}/base={number}")
