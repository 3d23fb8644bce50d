"""Shared helpers of the corpus operators: intermediate tables and column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.session import fresh_path
from stayline.sources.raw import table_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps read the needed columns from the files, so neither repeated
    use nor a lost executor computes ``df`` again.
    """
    path = fresh_path(df.sparkSession, f"corpus-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(table: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """A stored table of a few numbers per row, marked for broadcast if it has at most ``most_rows`` rows.

    A larger one is joined by a shuffle; the result is the same.
    """
    return F.broadcast(table) if table.count() <= most_rows else table


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one corpus table."""
    return spark.read.parquet(table_path(data_dir, name))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended while ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
