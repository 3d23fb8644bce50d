"""Training-corpus pipeline: from raw documents to a deduplicated, clean and weighted mix.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All stages
but the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.llm.decontaminate import drop_contaminated
from stayline.llm.jobs import good_documents
from stayline.llm.line_dedup import drop_repeated_lines
from stayline.llm.mixture import fair_queue, mixed_documents, repeating_weights
from stayline.llm.near_duplicates import one_of_each_group
from stayline.llm.tables import corpus_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(spark, data_dir, docs).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those made of such lines only are gone."""
    fewer = drop_repeated_lines(docs)
    emptied = (F.col(fewer.columns[-1]) > 0) & (F.trim(F.translate("text", "\n", " ")) == "")
    kept = fewer.where(~F.coalesce(emptied, F.lit(False))).select(docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, corpus_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: a row for every copy taken, in training order (``finish_time``)."""
    return mixed_documents(docs, fair_queue(docs, repeating_weights(docs)))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix made of all documents of ``data_dir``."""
    docs = corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "stage")
    return docs
