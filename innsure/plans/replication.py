"""Replication of operational tables into warehouse replicas.

A table is replicated in full, or by day: the rows created or updated on the
run date, merged into the replica by key. Every replica is conformed the same
way: column types mapped from those the source has, secret columns masked,
timestamps cut to whole seconds. Each run compares the source's columns with
the replica's; if they drifted, the replica is recreated and reloaded with all history.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsure.functions.temporal import as_date, before_day, on_days
from innsure.operators import maintenance as mt
from innsure.operators.conform import conform_found_types, format_temporals, mask_sensitive
from innsure.sources import warehouse as wh
from innsure.sources.scans import scan_table_day
from innsure.sources.tables import SourceTables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReplicationSpec:
    """One replicated table: loaded by day of ``date_column``, or in full when that is None."""

    table: str
    date_column: str | None = None
    keys: tuple[str, ...] = ("id",)

    @property
    def load_mode(self) -> str:
        return "full" if self.date_column is None else "day"


# The tables replicated on each run: incremental ones by the day their rows were
# created or last updated, reference and child tables in full.
REPLICATION_SPECS: tuple[ReplicationSpec, ...] = (
    ReplicationSpec("policies", "created_at"),
    ReplicationSpec("bookings", "created_at"),
    ReplicationSpec("claims", "updated_at"),
    ReplicationSpec("claim_payment_amounts", "updated_at"),
    ReplicationSpec("claim_histories"),
    ReplicationSpec("covered_users"),
    ReplicationSpec("products_policies"),
    ReplicationSpec("user_policies"),
    ReplicationSpec("lookups"),
)


def conform_replica(df: DataFrame) -> DataFrame:
    """Map column types, mask secret columns and cut timestamps to whole seconds, as replicas
    store them."""
    return format_temporals(mask_sensitive(conform_found_types(df)))


def replicate_full(source: DataFrame, replica: str) -> bool:
    """Replace the replica with the conformed source; an empty source leaves it as it was.

    Returns whether it wrote.
    """
    return wh.replace_table(conform_replica(source), replica)


def drifted(source: DataFrame, replica: str) -> bool:
    """Whether a stored replica's columns are no longer those of its source."""
    stored = wh.stored_schema(source.sparkSession, replica)
    return stored is not None and mt.schema_drifted(conform_replica(source).schema, stored)


def reload_history(source: DataFrame, replica: str, spec: ReplicationSpec, run_date: dt.date | str) -> bool:
    """Recreate the replica from every source row dated up to the run date, the newest per key."""
    history = source.where(before_day(spec.date_column, as_date(run_date) + dt.timedelta(days=1)))
    newest = conform_replica(mt.dedupe_batch(history, spec.keys, spec.date_column))
    return wh.replace_table(mt.partitioned(newest, spec.date_column), replica, mt.DAY)


def replicate_day(source: DataFrame, replica: str, spec: ReplicationSpec, run_date: dt.date | str) -> bool:
    """Merge the run day's rows into the replica, newest version per key.

    Only the run day's rows are read, and they never replace newer stored ones. A missing
    replica is created from them; a drifted one is rebuilt from every source row dated up to
    the run date. Returns whether it
    wrote (not when the day has no rows).
    """
    spark = source.sparkSession
    d = as_date(run_date)
    # The newest version is chosen on the source's own times, before they are
    # cut to seconds, so versions within one second never tie.
    if drifted(source, replica):
        return reload_history(source, replica, spec, d)
    batch = scan_table_day(source, spec.date_column, d)
    if batch.isEmpty():
        return False
    newest = conform_replica(mt.dedupe_batch(batch, spec.keys, spec.date_column))
    if wh.table_exists(spark, replica):
        newest = mt.not_older(newest, wh.read_table(spark, replica), spec.keys, spec.date_column)
    # Written once, so that a source that changes meanwhile cannot give two different batches.
    batch_path = f"{replica.rstrip('/')}.batch-{uuid.uuid4().hex[:12]}"
    newest.write.parquet(batch_path)
    try:
        mt.upsert(spark.read.parquet(batch_path), replica, spec.keys, date_column=spec.date_column)
    finally:
        wh.HadoopFS(spark, batch_path).delete_own(batch_path)
    return True


def replica_path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/replica/{table}"


def replicate_table(spark: SparkSession, source: str | SourceTables, warehouse: str, spec: ReplicationSpec,
                    run_date: dt.date | str, history_first: bool = False) -> bool:
    """Replicate one table. With ``history_first``, a day table without a replica loads all rows
    up to the run date instead of that day's."""
    source = SourceTables.of(spark, source).as_found(spec.table)
    replica = replica_path(warehouse, spec.table)
    if spec.date_column is None:
        return replicate_full(source, replica)
    if history_first and not wh.table_exists(spark, replica):
        return reload_history(source, replica, spec, run_date)
    return replicate_day(source, replica, spec, run_date)


def replica_rows(spark: SparkSession, replica: str) -> int:
    return wh.read_table(spark, replica).count() if wh.table_exists(spark, replica) else 0


def replicate_all(spark: SparkSession, source: str | SourceTables, warehouse: str, run_date: dt.date | str,
                  specs: Sequence[ReplicationSpec] = REPLICATION_SPECS, parallelism: int = 4,
                  history_first: bool = False) -> DataFrame:
    """Replicate every listed table for the run date; returns ``(table_name, load_mode, rows)``.

    Tables are independent Spark jobs submitted from a few driver threads. A
    table that fails is logged and reported with NULL rows; the others go on.
    """
    def one(spec: ReplicationSpec):
        try:
            replicate_table(spark, source, warehouse, spec, run_date, history_first)
            return spec.table, spec.load_mode, replica_rows(spark, replica_path(warehouse, spec.table))
        except Exception:
            log.exception("replication of %s failed", spec.table)
            return spec.table, spec.load_mode, None

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(one, specs))
    return spark.createDataFrame(results, "table_name string, load_mode string, rows bigint")


# Column of a replay's increments: the day whose merge replaces a row, NULL if none does.
REPLACED_ON = "_replaced_on"


def _previous_days(source: DataFrame, replica: str, spec: ReplicationSpec, first: dt.date,
                   last: dt.date) -> dict[dt.date, list[dt.date | None]]:
    """For each day in [first, last] with rows, the replica days that hold the previous
    version of one of its keys when that day is applied (plus the day itself).

    One job over the keys' version days; only (day, previous day) pairs of
    partition values reach the driver, never keys.
    """
    spark = source.sparkSession
    keys = list(spec.keys)
    in_range = scan_days(source, spec.date_column, first, last)
    versions = in_range.select(*keys, F.to_date(spec.date_column).alias("day")).distinct()
    if wh.table_exists(spark, replica):
        stored = wh.read_table(spark, replica, keep_partition=True).select(*keys, F.col(mt.DAY).alias("day"))
        versions = versions.unionByName(stored.where(F.col("day") <= F.lit(last)))
    prev = F.lag("day").over(Window.partitionBy(*keys).orderBy(F.col("day").asc_nulls_first()))
    pairs = (versions.select("day", prev.alias("prev"))
             .where(F.col("day") >= F.lit(first)).select("day", "prev").distinct().collect())
    plan: dict[dt.date, set] = {}
    for r in pairs:
        plan.setdefault(r.day, {r.day})
        if r.prev is not None:
            plan[r.day].add(r.prev)
    return {d: sorted(v) for d, v in sorted(plan.items())}


def scan_days(source: DataFrame, column: str, first: dt.date, last: dt.date) -> DataFrame:
    """Rows of ``source`` dated from ``first`` through ``last``."""
    return source.where(on_days(column, first, last))


def replay_days(source: DataFrame, replica: str, spec: ReplicationSpec, first: dt.date | str,
                last: dt.date | str) -> int:
    """Apply the daily increment of every day from ``first`` through ``last``, in order,
    each day's merge committed before the next starts (so a stop resumes from the
    next day). Returns the number of days applied.

    One job plans, per day, the replica days holding the previous versions of its keys
    (:func:`_previous_days`). One more writes the range's increments (newest version per key and
    day, conformed) and the rows that those replica days have, each with the day that replaces
    it, as a day-partitioned table next to the replica; rows with a NULL key fail it. Each day's
    merge is then one staged write of just its replica days, without a join. Days without rows
    are skipped. If the source's columns drifted from the replica's, the first day reloads all
    history instead.
    """
    spark = source.sparkSession
    first, last = as_date(first), as_date(last)
    if drifted(source, replica):
        reload_history(source, replica, spec, first)
        return 1 + (replay_days(source, replica, spec, first + dt.timedelta(days=1), last) if first < last else 0)
    keys = list(spec.keys)
    plan = _previous_days(source, replica, spec, first, last)
    if not plan:
        return 0
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    raw = scan_days(source, spec.date_column, first, last)
    guarded = raw.withColumn(keys[0], F.when(null_key, F.raise_error(F.lit(
        f"rows with a NULL key among {keys}"))).otherwise(F.col(keys[0])))
    by_day = mt.partitioned(guarded, spec.date_column)
    newest = mt.dedupe_batch(by_day, keys + [mt.DAY], spec.date_column)
    versions = conform_replica(newest)
    if wh.table_exists(spark, replica):
        versions = mt.not_older(versions, wh.read_table(spark, replica), keys, spec.date_column)
        stored = wh.read_days(spark, replica, {day for touched in plan.values() for day in touched})
        versions = versions.unionByName(stored.join(versions, [*keys, mt.DAY], "left_anti"))
    replaced = F.lead(mt.DAY).over(Window.partitionBy(*keys).orderBy(mt.DAY))
    versions = mt.partitioned(versions.withColumn(REPLACED_ON, replaced), spec.date_column)
    increments = f"{replica.rstrip('/')}.increments-{first.isoformat()}-{last.isoformat()}"
    if not wh.replace_table(versions, increments, mt.DAY):
        return len(plan)
    fs = wh.HadoopFS(spark, increments)
    try:
        for day, touched in plan.items():
            current = F.col(REPLACED_ON).isNull() | (F.col(REPLACED_ON) > F.lit(day))
            rows = wh.read_days(spark, increments, touched).where(current).drop(REPLACED_ON)
            if wh.table_exists(spark, replica):
                wh.replace_days(rows, replica, mt.DAY, days=touched, rebalance=False)
            else:
                wh.replace_table(rows, replica, mt.DAY)
    finally:
        fs.delete_own(increments)
    return len(plan)
