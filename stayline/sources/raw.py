"""Typed readers for the raw member-system extracts.

Every table is read with a declared schema (no inference), so a drifting
extract fails loudly instead of silently changing types.  Readers return lazy
DataFrames: filters and projections applied later reach the Parquet scan.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACTION = T.StructType([
    T.StructField("step", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("template", T.StringType()),
    T.StructField("assigned_to", T.StringType()),
    T.StructField("delay_days", T.IntegerType()),
    T.StructField("description", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "members": T.StructType([
        T.StructField("member_id", T.LongType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("branch_name", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("gympass_id", T.StringType()),
        T.StructField("code_totalpass", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("register_date", T.TimestampNTZType()),
        T.StructField("last_access_date", T.TimestampNTZType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("cellphone", T.StringType()),
        T.StructField("email", T.StringType()),
    ]),
    "memberships": T.StructType([
        T.StructField("member_membership_id", T.LongType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("membership_id", T.LongType()),
        T.StructField("membership_name", T.StringType()),
        T.StructField("membership_status", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("cancel_date", T.TimestampNTZType()),
        T.StructField("sale_id", T.LongType()),
        T.StructField("sale_date", T.TimestampNTZType()),
    ]),
    "membership_changes": T.StructType([
        T.StructField("change_id", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("member_membership_id", T.LongType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("membership_id", T.LongType()),
        T.StructField("membership_name", T.StringType()),
        T.StructField("membership_status", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("cancel_date", T.TimestampNTZType()),
    ]),
    "offline_entries": T.StructType([
        T.StructField("entry_id", T.StringType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("entry_date", T.TimestampNTZType()),
        T.StructField("entry_type", T.StringType()),
        T.StructField("synced_at", T.TimestampNTZType()),
    ]),
    "entries": T.StructType([
        T.StructField("entry_id", T.StringType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("entry_date", T.TimestampNTZType()),
        T.StructField("entry_type", T.StringType()),
        T.StructField("block_reason", T.StringType()),
        T.StructField("synced_at", T.TimestampNTZType()),
    ]),
    "receivables": T.StructType([
        T.StructField("member_id", T.LongType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("amount_paid", T.DecimalType(18, 2)),
        T.StructField("status_conciliado", T.StringType()),
        T.StructField("reference_date", T.DateType()),
        T.StructField("receiving_date", T.DateType()),
    ]),
    "score_history": T.StructType([
        T.StructField("prediction_id", T.LongType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("scored_at", T.TimestampNTZType()),
        T.StructField("score_date", T.DateType()),
        T.StructField("churn_probability", T.DecimalType(5, 4)),
        T.StructField("churn_type", T.StringType()),
        T.StructField("model_version", T.StringType()),
    ]),
    "executions": T.StructType([
        T.StructField("execution_id", T.LongType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("playbook_id", T.StringType()),
        T.StructField("step_number", T.IntegerType()),
        T.StructField("action_type", T.StringType()),
        T.StructField("executed_at", T.TimestampNTZType()),
        T.StructField("executed_by", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("prediction_date", T.DateType()),
    ]),
    "playbooks": T.StructType([
        T.StructField("playbook_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("risk_tier", T.StringType()),
        T.StructField("churn_type", T.StringType()),
        T.StructField("actions", T.ArrayType(ACTION)),
        T.StructField("priority", T.IntegerType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one extract: a Parquet file or folder named after the table."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Typed, lazy scan of one raw extract."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def content_tag(spark: SparkSession, data_dir: str, tables, *parameters) -> str:
    """Short name of the present state of some extracts, and of a job's parameters.

    It changes when a file is added, removed or written again.  Only the files'
    paths, lengths and times are read, never their content.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(data_dir, t) for t in tables])
             .select(F.xxhash64("path", "length", "modificationTime").alias("h")))
    r = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor("h").alias("h")).first()
    text = f"{r['n']}|{r['h']}|{parameters!r}"
    return hashlib.sha1(text.encode()).hexdigest()[:12]


class Sources:
    """The raw extracts of one data folder, read lazily and typed.

    Attribute access returns a fresh lazy scan, e.g. ``Sources(spark, d).entries``.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
