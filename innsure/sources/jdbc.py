"""Reading operational tables and queries over JDBC, in parallel ranges."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsure.functions.temporal import on_day


def scan_jdbc_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int = 1) -> DataFrame:
    """All rows and columns of a database table.

    With a numeric ``partition_column`` and bounds, Spark issues
    ``num_partitions`` range queries in parallel instead of one full scan.
    Datetime columns arrive as ``timestamp_ntz``.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("preferTimestampNTZ", "true"))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def scan_jdbc_table_day(spark: SparkSession, url: str, table: str, column: str, day: dt.date | str,
                        **kwargs) -> DataFrame:
    """Rows of a database table created or updated on one day; the range is pushed to the database."""
    return scan_jdbc_table(spark, url, table, **kwargs).where(on_day(column, day))


def scan_jdbc_query(spark: SparkSession, url: str, sql: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """The result of a caller's query, evaluated by the database."""
    reader = (spark.read.format("jdbc").option("url", url).option("query", sql)
              .option("preferTimestampNTZ", "true"))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def catalog_source_types(spark: SparkSession, url: str, schema: str, table: str,
                         properties: Mapping[str, str] | None = None) -> DataFrame:
    """``(column_name, data_type)`` of a source table from ``information_schema.columns``;
    no rows when the table does not exist."""
    sql = ("select column_name, data_type from information_schema.columns "
           f"where table_schema = '{schema}' and table_name = '{table}'")
    return scan_jdbc_query(spark, url, sql, properties).select(
        F.lower(F.col("column_name")).alias("column_name"), F.lower(F.col("data_type")).alias("data_type"))
