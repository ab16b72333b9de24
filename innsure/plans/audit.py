"""Compares stored marts with their models by content, and reloads the days that differ.

Equal row counts can hide changed values, so rows are compared by checksums of all their columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsure.operators import maintenance as mt
from innsure.operators.aggregates import union_all
from innsure.plans.resync import row_checksum
from innsure.sources import warehouse as wh


def content_differences(model: DataFrame, stored: DataFrame, column: str) -> DataFrame:
    """One row per day of ``column`` on which a mart differs from its model: ``day``,
    ``model_rows``, ``stored_rows``, and the ``missing`` and ``surplus`` rows of the store.

    Rows are equal when all columns are, NULL included. Repeats count: of a row that the model
    has more often, the difference is missing. Each side is read once, and only the rows' days and
    checksums are shuffled.
    """
    sides = [df.select(F.to_date(column).alias("day"), row_checksum(model.columns).alias("row"), F.lit(1 - k).alias("m"), F.lit(k).alias("s"))
             for k, df in enumerate((model, stored))]
    # Each row once, with how often either side has it.
    rows = sides[0].unionByName(sides[1]).groupBy("day", "row").agg(F.sum("m").alias("m"), F.sum("s").alias("s"))
    more = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    return rows.groupBy("day").agg(
        F.sum("m").alias("model_rows"), F.sum("s").alias("stored_rows"), more("m", "s").alias("missing"),
        more("s", "m").alias("surplus")).where("missing + surplus > 0")


def audit_marts(spark: SparkSession, models: Mapping[str, tuple[DataFrame, str]], stored: Mapping[str, str], report_path: str) -> DataFrame:
    """Store and return the differences of several marts, and reload the days that differ.

    ``models`` maps each mart to its model and refresh column, ``stored`` to its table, which is
    stored by the day of that column. Other days stay as they are.
    """
    report = union_all([content_differences(model, wh.read_table(spark, stored[name]), column).select(F.lit(name).alias("mart"), "*")
                        for name, (model, column) in models.items()])
    wh.replace_table(report, report_path, allow_empty=True)
    found = wh.read_table(spark, report_path)
    for name, (model, column) in models.items():
        touched = [r.day for r in found.where(F.col("mart") == name).select("day").collect()]
        if touched:
            # Plain values, so that the filter reaches the model's sources.
            day = F.to_date(column)
            fresh = model.where(day.isin([d for d in touched if d]) | (day.isNull() if None in touched else F.lit(False)))
            wh.replace_days(mt.partitioned(fresh, column), stored[name], mt.DAY, days=touched)
    return found
