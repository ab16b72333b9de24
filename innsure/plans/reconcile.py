"""Reconciliation of mart row counts against the models that define them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsure.operators.aggregates import labelled_count, union_all
from innsure.sources import warehouse as wh

REPORT_SCHEMA = ("schemas_source_query string, tables_source_query string, total_source_query bigint, "
                 "schemas_source_datamart string, tables_source_datamart string, "
                 "total_source_datamart bigint, condition boolean")


def reconcile_counts(spark: SparkSession, models: Mapping[str, DataFrame], stored: Mapping[str, str],
                     known_totals: Mapping[str, int] | None = None) -> DataFrame:
    """One report row per model: its row count next to its stored table's.

    ``stored`` maps each model name to its table path. A missing table reports
    a NULL total and ``condition`` false; ``condition`` is true only when both
    totals are equal and not NULL. ``known_totals`` supplies model counts
    already computed exactly (for example by a refresh), saving a pass.
    A mismatch is reported, never raised.
    """
    known = dict(known_totals or {})
    query_side = union_all([
        labelled_count(df, "query", name) if name not in known else
        spark.range(1).select(F.lit("query").alias("schemas"), F.lit(name).alias("tables"),
                              F.lit(int(known[name])).cast("bigint").alias("total"))
        for name, df in models.items()])
    present = {name: path for name, path in stored.items() if wh.table_exists(spark, path)}
    mart_frames = [labelled_count(wh.read_table(spark, path), "datamart", name) for name, path in present.items()]
    missing = [(name,) for name in models if name not in present]
    if missing:
        mart_frames.append(spark.createDataFrame(missing, "tables string").select(
            F.lit("datamart").alias("schemas"), "tables", F.lit(None).cast("bigint").alias("total")))
    mart_side = union_all(mart_frames)
    q = query_side.select(F.col("schemas").alias("schemas_source_query"),
                          F.col("tables").alias("tables_source_query"),
                          F.col("total").alias("total_source_query"))
    m = mart_side.select(F.lit("datamart").alias("schemas_source_datamart"),
                         F.col("tables").alias("tables_source_datamart"),
                         F.col("total").alias("total_source_datamart"))
    both = q.join(m, q.tables_source_query == m.tables_source_datamart, "left")
    cond = F.coalesce(F.col("total_source_query") == F.col("total_source_datamart"), F.lit(False))
    return both.select(
        "schemas_source_query", "tables_source_query", "total_source_query",
        F.coalesce(F.col("schemas_source_datamart"), F.lit("datamart")).alias("schemas_source_datamart"),
        F.coalesce(F.col("tables_source_datamart"), F.col("tables_source_query")).alias("tables_source_datamart"),
        "total_source_datamart", cond.alias("condition"))


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Store the report as a table and return it as stored."""
    wh.replace_table(report, path)
    return wh.read_table(report.sparkSession, path)
