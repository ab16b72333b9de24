"""Scans: one day of a table, catalog columns, and cheap emptiness probes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsure.functions.temporal import on_day

CATALOG_SCHEMA = T.StructType([
    T.StructField("ordinal", T.IntegerType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("data_type", T.StringType(), False),
])


def scan_table_day(df: DataFrame, column: str, day: dt.date | str) -> DataFrame:
    """Rows whose ``column`` falls on ``day`` (midnight inclusive to the next midnight exclusive).

    The bound reaches the source as a pushed range filter; repeats are kept.
    """
    return df.where(on_day(column, day))


def catalog_columns(spark: SparkSession, schema: T.StructType | None) -> DataFrame:
    """``(ordinal, column_name, data_type)`` of a table definition; no rows when absent."""
    rows = [] if schema is None else [
        (i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def probe_nonempty(sources: Mapping[str, DataFrame]) -> DataFrame:
    """``(source_name, has_rows)`` per source, each from a one-row limited scan.

    The probes are unioned into one job; each stops reading after its first row.
    """
    spark = next(iter(sources.values())).sparkSession
    probes = [df.limit(1).select(F.lit(name).alias("source_name")) for name, df in sources.items()]
    found = probes[0]
    for p in probes[1:]:
        found = found.unionByName(p)
    names = spark.createDataFrame([(n,) for n in sources], "source_name string")
    hit = found.distinct().withColumn("has_rows", F.lit(True))
    return (names.join(F.broadcast(hit), "source_name", "left")
            .select("source_name", F.coalesce(F.col("has_rows"), F.lit(False)).alias("has_rows")))
