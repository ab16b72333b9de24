"""Marts that users define by SQL text instead of code.

The text is one SELECT over the source tables, by their names. Named parameters (`:until`)
are passed as values, never pasted into the text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from innsure.operators import maintenance as mt
from innsure.plans.build import mart_path
from innsure.plans.reconcile import reconcile_counts, write_report
from innsure.sources import warehouse as wh
from innsure.sources.tables import SOURCE_TABLES, read_source


@dataclass(frozen=True)
class SqlMart:
    """A mart's name, its SELECT, and the column whose days are refreshed."""

    name: str
    text: str
    refresh_column: str


def _literal(value: object) -> Column:
    if isinstance(value, dt.datetime):
        # From text, so that no time zone shifts it.
        return F.expr(f"timestamp_ntz'{value.isoformat(sep=' ')}'")
    return F.lit(value)


def sql_model(spark: SparkSession, root: str, text: str, values: Mapping[str, object] | None = None) -> DataFrame:
    """The rows of a SELECT over the source tables in `root`.

    The tables are views of a session of their own, so the caller's views stay as they are.
    """
    own = spark.newSession()
    for table in SOURCE_TABLES:
        read_source(own, root, table).createOrReplaceTempView(table)
    return own.sql(text, {name: _literal(value) for name, value in (values or {}).items()})


def refresh_sql_mart(spark: SparkSession, root: str, warehouse: str, mart: SqlMart, run_date: dt.date,
                     lookback_days: int = mt.DEFAULT_LOOKBACK_DAYS, values: Mapping[str, object] | None = None) -> DataFrame:
    """Build the mart, or replace its days from `lookback_days` before the run date on, and
    return the stored report of its model and table row counts. A mart whose SELECT has other
    columns than it stores is built anew, with all history."""
    model, path = sql_model(spark, root, mart.text, values), mart_path(warehouse, mart.name)
    if mt.schema_drifted(model.schema, wh.stored_schema(spark, path)):
        wh.replace_table(mt.partitioned(model, mart.refresh_column), path, mt.DAY, allow_empty=True)
    else:
        mt.refresh_lookback(model, path, mart.refresh_column, run_date, lookback_days)
    report = reconcile_counts(spark, {mart.name: model}, {mart.name: path}, {mart.name: model.count()})
    return write_report(report, f"{warehouse.rstrip('/')}/reports/{mart.name}")
