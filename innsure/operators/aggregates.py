"""Whole-table aggregates: counts, first dates, labelled counts and distinct keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ sketches: 0.5% puts a 2%
# error four standard deviations out, at about 64 KiB per sketch.
DISTINCT_RSD = 0.005


def row_count(df: DataFrame, name: str = "total") -> DataFrame:
    """One row with the number of rows of ``df``, repeated rows counted each time."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))


def first_date(df: DataFrame, column: str, name: str = "first_date") -> DataFrame:
    """One row with the earliest calendar date of ``column``; NULLs ignored, NULL if none."""
    return df.agg(F.min(F.to_date(F.col(column))).alias(name))


def labelled_count(df: DataFrame, schema: str, table: str) -> DataFrame:
    """One row ``(schemas, tables, total)`` for a model or stored table."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("total")).select(
        F.lit(schema).alias("schemas"), F.lit(table).alias("tables"), F.col("total"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)


def approx_distinct(df: DataFrame, table: str, column: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row ``(table_name, column_name, approx_distinct)``: the estimated number of
    distinct non-NULL values, from mergeable sketches built in each task."""
    return df.agg(F.approx_count_distinct(F.col(column), rsd).cast("double").alias("approx_distinct")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col("approx_distinct"))
