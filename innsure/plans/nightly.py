"""The nightly run: replicate every source table, then refresh the marts from the replicas."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsure.operators.aggregates import union_all
from innsure.plans.build import build_marts, mart_path
from innsure.plans.marts import MART_SPECS, MartSpec
from innsure.plans.replication import REPLICATION_SPECS, ReplicationSpec, replica_path, replicate_all
from innsure.sources import warehouse as wh
from innsure.sources.tables import SourceTables

# All tables that the marts read.
NIGHTLY_SPECS = (*REPLICATION_SPECS, *map(ReplicationSpec, ("transaction_histories", "endorsments", "fx_rates")))


def nightly_run(spark: SparkSession, source: str | SourceTables, warehouse: str, run_date: dt.date | str,
                specs: Sequence[ReplicationSpec] = NIGHTLY_SPECS) -> DataFrame:
    """Replicate, refresh the marts, and return the stored report of their row counts.

    The marts start only once every replica is written, and read nothing else. If a table
    fails, they keep their rows of the night before. Day tables load all history at first.
    """
    done = replicate_all(spark, source, warehouse, run_date, specs, history_first=True).collect()
    failed = [r.table_name for r in done if r.rows is None]
    if failed:
        raise RuntimeError(f"the marts were not refreshed, as replication failed for {', '.join(failed)}")
    replicas = {s.table: wh.read_table(spark, replica_path(warehouse, s.table)) for s in specs}
    return build_marts(spark, SourceTables(spark, warehouse, replicas), warehouse, run_date)


def stored_rows_by_day(spark: SparkSession, warehouse: str, specs: Sequence[MartSpec] = MART_SPECS) -> DataFrame:
    """``mart``, ``day`` and ``stored_rows`` of each mart, by its refresh column."""
    return union_all([
        wh.read_table(spark, mart_path(warehouse, s.name)).groupBy(F.to_date(s.refresh_column).alias("day"))
        .agg(F.count("*").alias("stored_rows")).select(F.lit(s.name).alias("mart"), "day", "stored_rows")
        for s in specs])
