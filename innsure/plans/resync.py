"""Compares a replica with its source row by row, and repairs what differs.

Checksums of key ranges are compared first, so that only ranges that differ are joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsure.operators import maintenance as mt
from innsure.plans.replication import conform_replica
from innsure.sources import warehouse as wh

# Ids in a range, and the number of ranges that other keys are dealt to by their hash.
RANGE_IDS = 10_000
HASH_RANGES = 1 << 16


def _range_of(df: DataFrame, keys: Sequence[str]) -> Column:
    if len(keys) == 1 and isinstance(df.schema[keys[0]].dataType, T.IntegralType):
        return F.floor(F.col(keys[0]) / RANGE_IDS)
    return F.pmod(F.xxhash64(*keys), F.lit(HASH_RANGES))


def row_checksum(columns: Sequence[str]) -> Column:
    """Each value counts with its column, so a NULL never stands for a neighbour's."""
    return F.xxhash64(*[x for c in columns for x in (F.col(c).isNull(), F.col(c))])


def table_checksums(df: DataFrame, group: Column, columns: Sequence[str]) -> DataFrame:
    """``part``, ``n`` and ``checksum`` of each group's rows, whatever their order."""
    row = row_checksum(columns)
    return df.groupBy(group.alias("part")).agg(F.count("*").alias("n"), F.sum(row.cast("decimal(20,0)")).alias("checksum"))


def unequal_parts(left: DataFrame, right: DataFrame) -> DataFrame:
    """The ``part`` values whose checksums or row counts differ, or that only one side has."""
    same = F.col("l.n").eqNullSafe(F.col("r.n")) & F.col("l.checksum").eqNullSafe(F.col("r.checksum"))
    both = left.alias("l").join(right.alias("r"), F.col("l.part").eqNullSafe(F.col("r.part")), "full")
    return both.where(~same).select(F.coalesce("l.part", "r.part").alias("part"))


def replica_differences(source: DataFrame, replica: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key that differs: the key, ``difference`` and ``changed_columns``.

    A key is 'missing' from the replica, 'deleted' from the source, or 'changed'; only then
    the names of the columns that differ are given, comma-joined in table order. NULL equals
    NULL. Both sides have the same columns and one row per key, which is never NULL.
    """
    others = [c for c in source.columns if c not in keys]
    part = _range_of(source, keys)
    unequal = unequal_parts(*(table_checksums(df, part, source.columns) for df in (source, replica)))
    sides = [df.withColumn("part", part).join(unequal, "part", "left_semi").select(*keys, F.struct(F.lit(True).alias("here"), *others).alias(name))
             for df, name in ((source, "s"), (replica, "r"))]
    changed = F.array_compact(F.array(*[F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}")), F.lit(c)) for c in others]))
    difference = (F.when(F.col("r").isNull(), "missing").when(F.col("s").isNull(), "deleted")
                  .when(F.size(changed) > 0, "changed"))
    found = sides[0].join(sides[1], list(keys), "full").select(*keys, difference.alias("difference"), changed.alias("changed"))
    return found.where("difference is not null").select(
        *keys, "difference", F.when(F.col("difference") == "changed", F.array_join("changed", ",")).alias("changed_columns"))


def repair_replica(source: DataFrame, path: str, report: DataFrame, keys: Sequence[str]) -> None:
    """Give the reported keys the source's rows, and delete those that the source has no more.
    Of a replica stored by day, only the days that hold such rows are rewritten."""
    spark, keys = source.sparkSession, list(keys)
    target = wh.read_table(spark, path, keep_partition=True)
    fresh = source.join(report.where("difference != 'deleted'").select(keys), keys, "left_semi")
    part = wh.partition_column(spark, path)
    if part != mt.DAY:
        wh.replace_table(target.join(report, keys, "left_anti").unionByName(fresh), path, allow_empty=True)
        return
    fresh = wh.with_day_partition(fresh, wh.stored_schema(spark, path)[part].metadata[wh.DAY_OF], part)
    wrong = target.join(report, keys, "left_semi").select(part)
    touched = [r[0] for r in wrong.union(fresh.select(part)).distinct().collect()]
    kept = wh.read_days(spark, path, touched).join(report, keys, "left_anti")
    wh.replace_days(kept.unionByName(fresh), path, part, days=touched)


def resync_replica(source: DataFrame, path: str, report_path: str, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Store the differences between a source and its replica, repair the replica, and return
    the stored differences. A replica with other columns than the source must be replicated anew."""
    source = conform_replica(source)
    replica = wh.read_table(source.sparkSession, path)
    if mt.schema_drifted(source.schema, replica.schema):
        raise ValueError(f"the columns of {path} are not those of its source")
    report = replica_differences(source, replica.select(source.columns), keys)
    wh.replace_table(report, report_path, allow_empty=True)
    stored = wh.read_table(source.sparkSession, report_path)
    if not stored.isEmpty():
        repair_replica(source, path, stored, keys)
    return stored
