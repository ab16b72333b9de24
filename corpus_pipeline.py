"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes `(spark, docs, folder)`, works on all documents that the stage before it
kept, and returns a DataFrame that is written before the next stage reads it. `folder` holds
the tables that a stage needs besides the documents.

Every row is judged by itself, also if its `doc_id` is NULL or that of other rows: the first
stage gives each row a number of its own, which the later ones join on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from innsure.llm.decontamination import find_benchmark_passages
from innsure.llm.jaccard_join import similar_documents
from innsure.llm.language import UNKNOWN, language_samples, predict_language
from innsure.llm.packing import pack_documents
from innsure.llm.quality_rules import judge_documents, learn_from_labels
from innsure.workspace import new_run_dir

ROW = "corpus_row"


def row_column(docs: DataFrame) -> str:
    """The column of row numbers. Documents may have columns named like it; its name is longer."""
    return max((c for c in docs.columns if c.startswith(ROW)), key=len, default="")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop NULL and letterless texts, or all if no document has a language.

    Any other text counts as the labelled documents' language that fits it best. One in a
    further language stays, too."""
    # Stored, since numbers given while reading may differ from one reading to the next.
    store = new_run_dir(spark, "numbered-documents")
    row = f"{row_column(docs) or ROW}_"
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(store)
    docs = spark.read.parquet(store)
    found = predict_language(docs, language_samples(docs, row), row)
    return docs.join(found.where(F.col("lang_pred") != UNKNOWN), row, "left_semi")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the fixed limits or a rule learned from the labels."""
    rules = learn_from_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    # A document's own columns may be named like its statistics.
    judged = judge_documents(docs.select("text", F.struct("*").alias("document")), rules)
    return judged.where("kept").select("document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, NULL being the last."""
    row = row_column(docs)
    groups = similar_documents(docs, row).join(docs.select(row, "doc_id"), row)
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias("first"))
    return docs.join(first.select(f"first.{row}"), row, "left_semi")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    row = row_column(docs)
    found = find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), row)
    return docs.join(found.where("n_hit = 0"), row, "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences, with their token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("languages", keep_known_languages),
    ("quality", keep_good_quality),
    ("near copies", keep_one_of_similar),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to `<folder>/documents.parquet`; each is stored in the shared folder."""
    docs, store = spark.read.parquet(f"{folder}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{store}/{number}")
        docs = spark.read.parquet(f"{store}/{number}")
    return docs
