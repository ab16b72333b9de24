"""Table maintenance: delete by date, drop superseded versions, upsert, rebuild on
drift, backfill and the rolling refresh of day-partitioned tables.

Each operation is a DataFrame transformation describing the new state of the
affected partitions, followed by one staged write from
:mod:`innsure.sources.warehouse`. A table is rewritten only where the
operation touches it: the days named by the operation, or the days holding an
old version of a key in the batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsure.functions.temporal import as_date, before_day, on_day, on_days
from innsure.operators.relational import existing_rows, latest_per_key, merge_by_key, new_rows
from innsure.sources import warehouse as wh

# Name of the day partition column the warehouse tables carry.
DAY = "part_day"

# Rows up to which a mart is rebuilt in full on each run; larger marts refresh a rolling window.
DEFAULT_FULL_REFRESH_MAX_ROWS = 1_000_000
DEFAULT_LOOKBACK_DAYS = 60


def partitioned(df: DataFrame, date_column: str) -> DataFrame:
    """``df`` with the day partition column taken from ``date_column``."""
    return wh.with_day_partition(df, date_column, DAY)


# ---------------------------------------------------------------- schema drift

def schema_drifted(source: T.StructType, target: T.StructType | None) -> bool:
    """True when the target is missing, its column names differ from the source's ignoring
    case, or a column's type differs. Column order never matters."""
    if target is None:
        return True
    src = {f.name.lower(): f.dataType for f in source.fields}
    tgt = {f.name.lower(): f.dataType for f in target.fields if f.name != DAY}
    return src.keys() != tgt.keys() or any(src[k] != tgt[k] for k in src)


def rebuild_on_drift(df: DataFrame, path: str, date_column: str | None = None) -> bool:
    """Recreate the table from ``df`` (all history) when its schema drifted; True if rebuilt."""
    spark = df.sparkSession
    if not schema_drifted(df.schema, wh.stored_schema(spark, path)):
        return False
    if date_column:
        wh.replace_table(partitioned(df, date_column), path, DAY)
    else:
        wh.replace_table(df, path)
    return True


# ---------------------------------------------------------------- full refresh

def full_refresh(df: DataFrame, path: str, date_column: str | None = None, rebalance: bool = True) -> bool:
    """Replace all rows with ``df``, keeping the stored column order; an empty ``df``
    leaves the table unchanged. Returns whether it wrote."""
    spark = df.sparkSession
    stored = wh.stored_schema(spark, path)
    if stored is not None and not schema_drifted(df.schema, stored):
        df = df.select(*[f.name for f in stored.fields if f.name != DAY])
    if date_column:
        return wh.replace_table(partitioned(df, date_column), path, DAY, rebalance=rebalance)
    return wh.replace_table(df, path)


# ---------------------------------------------------------------- deletes

def without_date_range(df: DataFrame, column: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Rows whose calendar date of ``column`` is outside [start, end]; NULL dates stay."""
    return df.where(~F.coalesce(on_days(column, start, end), F.lit(False)))


def delete_date_range(spark: SparkSession, path: str, column: str, start: dt.date | str,
                      end: dt.date | str) -> None:
    """Delete a stored table's rows dated in [start, end]; rows with NULL dates survive.

    A table partitioned by the day of ``column`` drops the range's day folders
    without reading a row; any other table is rewritten without those rows.
    """
    lo, hi = as_date(start), as_date(end)
    target = wh.read_table(spark, path, keep_partition=True)
    part = wh.partition_column(spark, path)
    day_of = wh.stored_schema(spark, path)[part].metadata.get(wh.DAY_OF) if part else None
    if day_of == column:
        wh.replace_days(target.limit(0), path, part, day_range=(lo, hi))
        return
    kept = without_date_range(target, column, lo, hi)
    if day_of:
        kept = wh.with_day_partition(kept, day_of, part)
    wh.replace_table(kept, path, part, allow_empty=True)


def without_superseded(df: DataFrame, keys: Sequence[str], column: str, day: dt.date | str) -> DataFrame:
    """Drop, for keys that have a row dated ``day``, their rows dated on another day.

    Rows with a NULL date and rows of other keys stay; exact repeats stay repeated.
    """
    hit = (df.where(on_day(column, day)).select(*keys).distinct()
           .withColumn("_has_day_row", F.lit(True)))
    superseded = F.coalesce(F.col("_has_day_row"), F.lit(False)) & F.col(column).isNotNull() \
        & ~F.coalesce(on_day(column, day), F.lit(False))
    return df.join(hit, list(keys), "left").where(~superseded).select(*df.columns)


def drop_superseded(spark: SparkSession, path: str, keys: Sequence[str], column: str, day: dt.date | str) -> None:
    """Delete superseded versions from a stored table, rewriting only the days that held them."""
    target = wh.read_table(spark, path, keep_partition=True)
    if wh.partition_column(spark, path) != DAY:
        wh.replace_table(without_superseded(target, keys, column, day), path)
        return
    hit = target.where(on_day(column, day)).select(*keys).distinct()
    touched = _days_of(target.join(hit, list(keys), "left_semi"))
    rows = wh.read_days(spark, path, touched)
    wh.replace_days(without_superseded(rows, keys, column, day), path, DAY, days=touched)


def _days_of(df: DataFrame) -> list[dt.date | None]:
    """Distinct partition days of ``df`` (at most one value per calendar day)."""
    return [r[0] for r in df.select(DAY).distinct().collect()]


# ---------------------------------------------------------------- upsert

class NullKeyError(ValueError):
    """A batch carried a row whose key is NULL."""


def reject_null_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    if not batch.where(cond).isEmpty():
        raise NullKeyError(f"batch has rows with a NULL key among {list(keys)}")


def dedupe_batch(batch: DataFrame, keys: Sequence[str], order: str | None) -> DataFrame:
    """One row per key: the greatest ``order`` wins. Without ``order`` the batch is taken as is."""
    if order is None:
        return batch
    return latest_per_key(batch, keys, order, null_order_first=False)


def not_older(batch: DataFrame, target: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Batch rows whose key has no stored row with a greater ``order``."""
    stored = target.groupBy(*keys).agg(F.max(order).alias("_stored"))
    newer = F.col("_stored").isNull() | (F.col(order) >= F.col("_stored"))
    return batch.join(stored, list(keys), "left").where(newer).select(*batch.columns)


def upsert(batch: DataFrame, path: str, keys: Sequence[str], order: str | None = None,
           date_column: str | None = None) -> None:
    """Insert new keys and replace existing ones whole with the batch row; never delete.

    NULL keys are rejected. Several batch rows for one key keep the greatest
    ``order``. On a table partitioned by the day of ``date_column`` only the
    days holding an old version of a batch key, and the batch's own days, are
    rewritten. A missing table is created from the batch. Rerunning the same
    batch leaves the same table.
    """
    spark = batch.sparkSession
    reject_null_keys(batch, keys)
    batch = dedupe_batch(batch, keys, order)
    if not wh.table_exists(spark, path):
        if date_column:
            wh.replace_table(partitioned(batch, date_column), path, DAY)
        else:
            wh.replace_table(batch, path)
        return
    target = wh.read_table(spark, path, keep_partition=True)
    batch = batch.select(*[c for c in target.columns if c != DAY])
    if wh.partition_column(spark, path) != DAY:
        wh.replace_table(merge_by_key(target, batch, keys), path)
        return
    batch = partitioned(batch, date_column)
    batch_keys = batch.select(*keys).distinct()
    # Days holding an old version of a batch key, plus the batch's own days; only
    # partition values reach the driver. Those days are rewritten whole: their
    # rows that the batch does not replace, plus the batch.
    touched = _days_of(target.join(batch_keys, list(keys), "left_semi").select(DAY).unionByName(batch.select(DAY)))
    kept = wh.read_days(spark, path, touched).join(batch_keys, list(keys), "left_anti")
    wh.replace_days(kept.unionByName(batch), path, DAY, days=touched)


# ---------------------------------------------------------------- marts by day

def backfill(model: DataFrame, path: str, column: str, run_date: dt.date | str, rebalance: bool = True) -> bool:
    """Rebuild the table from the model's first date through the run date in one job.

    Rows with a NULL or later date are not loaded.
    """
    d = as_date(run_date)
    rows = model.where(before_day(column, d + dt.timedelta(days=1)))
    if isinstance(model.schema[column].dataType, T.DateType):
        rows = model.where(F.col(column) <= F.lit(d))
    return wh.replace_table(partitioned(rows, column), path, DAY, rebalance=rebalance)


def refresh_lookback(model: DataFrame, path: str, column: str, run_date: dt.date | str,
                     lookback_days: int = DEFAULT_LOOKBACK_DAYS, rebalance: bool = True) -> int:
    """Replace the days from run date minus ``lookback_days`` through the run date with the
    model's rows of those days; days left without rows end empty, other days are untouched.
    Returns the number of day partitions replaced or emptied."""
    d = as_date(run_date)
    start = d - dt.timedelta(days=lookback_days)
    window = partitioned(model.where(on_days(column, start, d)), column)
    return wh.replace_days(window, path, DAY, day_range=(start, d), rebalance=rebalance)


def choose_strategy(rows: int, threshold: int) -> str:
    """'skip' for no rows, 'full' up to and including the threshold, 'rolling' above it."""
    if rows == 0:
        return "skip"
    return "full" if rows <= threshold else "rolling"


def days_to_refresh(spark: SparkSession, schema: T.StructType, path: str, run_date: dt.date | str, rows: int,
                    threshold: int = DEFAULT_FULL_REFRESH_MAX_ROWS,
                    lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> tuple[dt.date, dt.date] | None:
    """First and last day that :func:`refresh_auto` replaces in a mart, None if it replaces all."""
    if choose_strategy(rows, threshold) != "rolling" or schema_drifted(schema, wh.stored_schema(spark, path)):
        return None
    return as_date(run_date) - dt.timedelta(days=lookback_days), as_date(run_date)


def refresh_auto(model: DataFrame, path: str, column: str, run_date: dt.date | str,
                 threshold: int = DEFAULT_FULL_REFRESH_MAX_ROWS,
                 lookback_days: int = DEFAULT_LOOKBACK_DAYS, rows: int | None = None,
                 rebalance: bool = True) -> tuple[str, int]:
    """Refresh a day-partitioned mart by the model's size and return (strategy, model rows).

    ``rows`` is the model's size if it is known; else its rows are counted. ``rebalance=False``
    skips the shuffle by day for a model whose rows lie together by day. Up to the threshold the mart is replaced whole; above it a drifted or
    missing mart is backfilled and an unchanged one refreshed over the window.
    """
    spark = model.sparkSession
    seen = model.count() if rows is None else rows
    strategy = choose_strategy(seen, threshold)
    if strategy == "full":
        full_refresh(model, path, column, rebalance)
    elif strategy == "rolling":
        if days_to_refresh(spark, model.schema, path, run_date, seen, threshold, lookback_days) is None:
            backfill(model, path, column, run_date, rebalance)
        else:
            refresh_lookback(model, path, column, run_date, lookback_days, rebalance)
    return strategy, seen


# ---------------------------------------------------------------- keyed replicas by hash bucket

# Partition column of replicas laid out by a hash of their key.
BUCKET = "part_bucket"
DEFAULT_BUCKETS = 64


def bucketed(df: DataFrame, keys: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``df`` with the hash bucket of its key (NULL keys hash like any value)."""
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int"))


def replace_newest(batch: DataFrame, path: str, keys: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> None:
    """Store ``batch`` (one row per key) in a replica laid out by key hash, replacing
    the stored row of each of its keys. Keys compare NULL-safely, so a NULL key is
    a key like any other. Only the buckets of the batch's keys are rewritten."""
    spark = batch.sparkSession
    batch = bucketed(batch, keys, buckets)
    if not wh.table_exists(spark, path):
        wh.replace_table(batch, path, BUCKET)
        return
    columns = wh.read_table(spark, path, keep_partition=True).columns
    touched = [str(r[0]) for r in batch.select(BUCKET).distinct().collect()]
    b = batch.select(BUCKET, *keys).alias("b")
    cond = F.col(f"t.{BUCKET}") == F.col(f"b.{BUCKET}")
    for k in keys:
        cond = cond & F.col(f"t.{k}").eqNullSafe(F.col(f"b.{k}"))
    kept = wh.read_partitions(spark, path, touched).alias("t").join(b, cond, "left_anti")
    wh.replace_partitions(kept.unionByName(batch.select(*columns)), path, BUCKET, values=touched)


def upsert_split(batch: DataFrame, path: str, keys: Sequence[str], order: str | None = None) -> tuple[bool, int]:
    """Keyed upsert of an extract into an unpartitioned table, in two steps: rows of new
    keys are appended, then rows of existing keys replace theirs whole. Never deletes.

    NULL keys are rejected; several rows for one key keep the greatest
    ``order``. A missing table is created from the batch. Returns whether rows
    were appended and how many rows were replaced; rerunning the same batch
    changes nothing.
    """
    spark = batch.sparkSession
    reject_null_keys(batch, keys)
    batch = dedupe_batch(batch, keys, order)
    if not wh.table_exists(spark, path):
        return wh.replace_table(batch, path), 0
    target = wh.read_table(spark, path)
    batch = batch.select(*target.columns)
    appended = wh.append_rows(new_rows(batch, target, keys), path)
    current = wh.read_table(spark, path)
    existing = existing_rows(batch, target, keys)
    replaced = existing.count()
    if replaced:
        wh.replace_table(merge_by_key(current, existing, keys), path)
    return appended, replaced
