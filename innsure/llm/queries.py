"""Jobs over a folder of tables: each applies one operator to a whole table.

Every job takes `(spark, folder)` and reads `<folder>/<table>.parquet`. Texts come back as
counts and digests, so that results stay small and can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from innsure.llm import (
    decontamination, host_reputation, jaccard_join, language, license_scan, packing, quality_rules,
    sentence_pieces, token_counts, token_files, zone_clusters,
)
from innsure.workspace import new_run_dir

#: Blocked and allowed parts of the web, by host and start of the path.
ADDRESS_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(key: str = "doc_id") -> Column:
    """A fifth of all documents, never learned from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of up to 2,048 tokens: where each piece stands, and its digest."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_id")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words or more in all documents."""
    found = decontamination.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of all documents, and whether rules learned from the labels keep them."""
    docs = _table(spark, folder, "documents")
    rules = quality_rules.learn_from_labels(docs, _table(spark, folder, "labels"))
    judged = quality_rules.judge_documents(docs.select("doc_id", "text"), rules)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents, learned from those that are not held out."""
    docs = _table(spark, folder, "documents")
    samples = language.language_samples(docs.where(~_held_out()))
    found = language.predict_language(docs, samples)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of all documents, and which have more than 4,096."""
    found = token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))
    return found.withColumn("over_limit", F.col("n_tokens") > 4096)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block all pages. A page is good if the document it shows, whose number ends
    its path, is labelled as good."""
    pages = _table(spark, folder, "pages")
    shown = F.regexp_extract(host_reputation.host_and_path(F.col("url"))[1], r"^/[a-z]+/(\d{1,18})(?:\D|$)", 1).try_cast("long")
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("good"))
    outcomes = pages.select("page_id", shown.alias("doc_id")).join(labels, "doc_id")
    return host_reputation.judge_pages(pages, outcomes, ADDRESS_RULES)


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, look every document up by its key, and read it back."""
    store = new_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), store, _tokenizer("word_bpe_49k.json"))
    entries = spark.read.parquet(f"{store}/entries")
    places = token_files.find_documents(spark, store, entries.select("key", "copy"))
    # Files are numbered in the order of their documents.
    before = F.sum("ids").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = entries.groupBy("file").agg(F.sum("n_ids").alias("ids")).select("file", F.coalesce(before, F.lit(0)).alias("before"))
    found = token_files.read_documents(spark, store, places).select("key", "file", "first", "n_ids", F.crc32("ids").alias("ids_crc32"))
    return found.join(F.broadcast(files), "file").select(F.col("key").alias("doc_id"), (F.col("before") + F.col("first")).alias("start"), F.col("n_ids").alias("n_tokens"), "ids_crc32")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents that share three quarters of their five-word runs."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in all documents."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def decoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with begin and end ids, and decode the ids again."""
    model = _tokenizer("piece_bpe_32k.model")
    encoded = sentence_pieces.encode_pieces(_table(spark, folder, "documents"), model)
    counted = encoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.crc32(F.concat("starts", "ends")).alias("spans_crc32"), "ids",
    )
    decoded = sentence_pieces.decode_pieces(counted, model)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"), "spans_crc32")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all vectors, starting from eight that a digest of their ids picks."""
    digest = lambda key: F.sha2(F.concat(F.lit("3:"), key.cast("string")), 256)
    found = zone_clusters.cluster_vectors(_table(spark, folder, "embeddings"), digest)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")
