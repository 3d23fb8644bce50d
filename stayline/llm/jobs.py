"""Corpus jobs over the tables of one data folder, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.llm.centroid_clusters import centroid_clusters
from stayline.llm.decontaminate import contaminated_documents
from stayline.llm.html_text import article_text
from stayline.llm.language import identify_language, learn_languages
from stayline.llm.licenses import scan_licenses
from stayline.llm.line_dedup import drop_repeated_lines
from stayline.llm.mixture import fair_queue, repeating_weights
from stayline.llm.near_duplicates import near_duplicate_groups
from stayline.llm.packing import pack_documents
from stayline.llm.personal_data import KINDS, find_personal_data
from stayline.llm.quality import LEAST_QUALITY, fit_classifier, score_quality
from stayline.llm.tables import corpus_table


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents, chosen by id, is held out of learning."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    filters = learn_languages(docs.where(~held_out))
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), filters).drop("text")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document, at weights 5, 2 and 1 in turn."""
    docs = corpus_table(spark, data_dir, "documents")
    taken = F.col("copies") * F.col("size") + F.col("cut")
    return fair_queue(docs, repeating_weights(docs)).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"), "source", "finish")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document over two-word shingles, and whether it is the one to keep."""
    groups = near_duplicate_groups(corpus_table(spark, data_dir, "documents"), words=2)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier document has."""
    return drop_repeated_lines(corpus_table(spark, data_dir, "documents"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, with places of the base phrases and a score, the best rule's rank."""
    found = scan_licenses(corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    labels = lambda *finds: F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.transform(x, lambda d: d["label"]) for x in finds]))), ",")
    starts = F.transform("phrases", lambda d: d["start"])
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(F.col("phrases")).alias("base_labels"), labels(F.col("phrases"), F.col("licenses")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("licenses", lambda d: d["priority"])) / 9, F.lit(0.0)).alias("score"), "licenses")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = corpus_table(spark, data_dir, "pages").select("page_id", "url", article_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: plainly written finds per kind, and all places."""
    found = corpus_table(spark, data_dir, "documents").select("doc_id", find_personal_data(F.col("text")).alias("found"))
    plain = found.withColumn("plain", F.filter("found", lambda s: ~s["disguised"]))
    kinds = F.transform("plain", lambda s: s["kind"])
    number = lambda kind: F.size(kinds) - F.size(F.array_remove(kinds, kind))
    return plain.select("doc_id", *[number(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(_digest(F.col("plain")), 256).alias("base_sha256"), _digest(F.col("found")).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item."""
    return contaminated_documents(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))


def good_documents(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """``docs`` (all documents by default) that the quality classifier keeps, with its scores.

    The classifier learns from the folder's labelled documents.
    """
    documents = corpus_table(spark, data_dir, "documents")
    labels = corpus_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("good"), "toxic")
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    classifier = fit_classifier(texts.join(labels, "doc_id"), (F.col("good") == 1, F.col("toxic") == 0), key_column="text_key")
    scored = score_quality(documents if docs is None else docs, classifier)
    return scored.where(F.col(scored.columns[-1]) >= LEAST_QUALITY)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding after five rounds of k-means with 40 centroids."""
    found = centroid_clusters(corpus_table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token sequences, a row per piece with a checksum of its ids.

    The vocabulary is ``word_bpe_49k.json`` in ``tokenizer_dir``, by default the folder that ``TOKENIZER_DIR`` names.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = pack_documents(corpus_table(spark, data_dir, "documents"), file.read())
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
