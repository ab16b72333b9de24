"""Warehouse tables: Parquet datasets, optionally partitioned by one day column.

A table is a folder. A small numbered file in it holds the table's definition and names the
data folders that are its rows; the file with the highest number counts. An empty table
therefore keeps its schema, and drift is judged without reading rows.

A write puts its rows into folders of their own, which nobody reads yet, and then adds the next
numbered file in a single step. Readers only ever read, and see the table either as it was or as
it is; a write that stops leaves it as it was, and rerunning it gives the same table. What the
last write replaced stays until the next one, so that readers under way can finish. Only
partition values (days) ever reach the driver, never keys or rows.

One writer per table is assumed, and a rename to a name that is free must be a single step, as on
HDFS-like stores; on an object store use a transactional table format and ``MERGE INTO`` instead.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE_FILE = re.compile(r"_table-(\d+)\.json")
# Column metadata naming the column that a day partition is derived from.
DAY_OF = "day_of"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class HadoopFS:
    """The few file-system calls the writer needs, through Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path, self._GlobFilter = jvm.org.apache.hadoop.fs.Path, jvm.org.apache.hadoop.fs.GlobFilter
        self._fs = self._Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def names(self, path: str, pattern: str = "*") -> list[str]:
        """Names of the files and folders in a folder that match the pattern. Each name costs a
        call to the JVM, so of a table with years of days ask only for what is needed."""
        wanted = self._GlobFilter(pattern)
        return [s.getPath().getName() for s in self._fs.listStatus(self._Path(path), wanted)] if self.exists(path) else []

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._Path(path))

    def rename(self, src: str, dst: str) -> None:
        if not self._fs.rename(self._Path(src), self._Path(dst)):
            raise OSError(f"rename failed: {src} -> {dst}")

    def delete_own(self, path: str) -> None:
        """Delete a folder this writer created during the current call."""
        self._fs.delete(self._Path(path), True)

    def write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._Path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        stream = self._fs.open(self._Path(path))
        try:
            jvm_bytes = stream.readAllBytes()
        finally:
            stream.close()
        return bytes(jvm_bytes).decode("utf-8")


@dataclass(frozen=True)
class StoredTable:
    """What a table's numbered file says. `folders` are below the table's own."""

    number: int
    schema: T.StructType
    partition_col: str | None
    folders: tuple[str, ...]

    def partition(self, folder: str) -> str | None:
        """The partition value of a data folder, None for NULL."""
        value = folder.split("/")[0].split("=", 1)[1]
        return None if value == NULL_PARTITION else value


def _numbers(fs: HadoopFS, path: str) -> list[int]:
    return sorted(int(m[1]) for name in fs.names(path, "_table-*.json") if (m := TABLE_FILE.fullmatch(name)))


def _file(path: str, number: int) -> str:
    return f"{path.rstrip('/')}/_table-{number:08d}.json"


def _stored(fs: HadoopFS, path: str, number: int | None = None) -> StoredTable | None:
    """The table as it is, or as the file of that number had it."""
    while True:
        numbers = [number] if number is not None else _numbers(fs, path)
        text = fs.read_text(_file(path, numbers[-1])) if numbers else None
        if text is not None:
            meta = json.loads(text)
            return StoredTable(numbers[-1], T.StructType.fromJson(meta["schema"]), meta["partition_col"], tuple(meta["folders"]))
        if not numbers or number is not None:
            return None
        # Two writes ended since the files were listed; look again.


def _publish(fs: HadoopFS, path: str, table: StoredTable) -> None:
    """Make the table what `table` says, in one step; then drop what the write before replaced."""
    root = path.rstrip("/")
    before = _numbers(fs, path)
    draft = f"{root}/.table-{uuid.uuid4().hex[:12]}"
    meta = {"schema": json.loads(table.schema.json()), "partition_col": table.partition_col, "folders": table.folders}
    fs.write_text(draft, json.dumps(meta))
    if before and before[-1] >= table.number:
        fs.delete_own(draft)
        raise OSError(f"another write to {path} ended meanwhile")
    fs.rename(draft, _file(path, table.number))

    old = [_stored(fs, path, n) for n in before]
    kept = {*table.folders, *(old[-1].folders if old and old[-1] else ())}
    gone = {f for t in old[:-1] if t for f in t.folders} - kept
    if len(before) > 1:
        retired = f"{root}/.retired-{uuid.uuid4().hex[:12]}"
        fs.mkdirs(retired)
        for k, name in enumerate([*sorted(gone), *(_file("", n)[1:] for n in before[:-1])]):
            if fs.exists(f"{root}/{name}"):
                fs.rename(f"{root}/{name}", f"{retired}/{k}")
        fs.delete_own(retired)


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The stored table's definition (including any partition column), or None if absent."""
    table = _stored(HadoopFS(spark, path), path)
    return table.schema if table else None


def partition_column(spark: SparkSession, path: str) -> str | None:
    table = _stored(HadoopFS(spark, path), path)
    return table.partition_col if table else None


def table_exists(spark: SparkSession, path: str) -> bool:
    return stored_schema(spark, path) is not None


def _read(spark: SparkSession, path: str, table: StoredTable, folders: Iterable[str]) -> DataFrame:
    root = path.rstrip("/")
    paths = [f"{root}/{f}" for f in folders]
    if not paths:
        return spark.createDataFrame([], table.schema)
    return spark.read.schema(table.schema).option("basePath", root).parquet(*paths)


def read_table(spark: SparkSession, path: str, keep_partition: bool = False) -> DataFrame:
    """Read a stored table with its stored definition; the day partition column is dropped
    unless ``keep_partition`` (it is derived from a business column)."""
    table = _stored(HadoopFS(spark, path), path)
    if table is None:
        raise FileNotFoundError(f"no table at {path}")
    df = _read(spark, path, table, table.folders)
    return df.drop(table.partition_col) if table.partition_col and not keep_partition else df


def read_partitions(spark: SparkSession, path: str, values: Iterable[str | None]) -> DataFrame:
    """Read only the listed partitions of a stored table, keeping the partition column.

    Only those partitions' folders are listed, so a step that touches a few days of a table
    with years of days does not list all of them.
    """
    table = _stored(HadoopFS(spark, path), path)
    if table is None or table.partition_col is None:
        raise FileNotFoundError(f"no partitioned table at {path}")
    wanted = set(values)
    return _read(spark, path, table, [f for f in table.folders if table.partition(f) in wanted])


def read_days(spark: SparkSession, path: str, days: Iterable[dt.date | None]) -> DataFrame:
    """:func:`read_partitions` for a table partitioned by a DATE column."""
    return read_partitions(spark, path, [None if d is None else d.isoformat() for d in days])


def with_day_partition(df: DataFrame, source_col: str, partition_col: str) -> DataFrame:
    """Add the day partition column derived from a timestamp or date column, whose name the
    stored table's definition keeps."""
    return df.withColumn(partition_col, F.to_date(F.col(source_col)).alias(partition_col, metadata={DAY_OF: source_col}))


def _write(df: DataFrame, path: str, partition_col: str | None, max_records_per_file: int | None = None,
           rebalance: bool = True) -> list[str]:
    """Write rows into new folders of the table, and return those that have rows.

    The table does not have them until they are published. Folders of a stopped write are left
    behind; nobody reads them.
    """
    spark, fs, root, name = df.sparkSession, HadoopFS(df.sparkSession, path), path.rstrip("/"), f"rows-{uuid.uuid4().hex[:12]}"
    if partition_col and rebalance:
        # Rebalance by day: few files per day, and adaptive execution splits a
        # peak day over several tasks instead of giving it to one.
        df = df.hint("rebalance", partition_col)
    writer = df.write.mode("error")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if not partition_col:
        writer.parquet(f"{root}/{name}")
        if not spark.read.schema(df.schema).parquet(f"{root}/{name}").isEmpty():
            return [name]
        fs.delete_own(f"{root}/{name}")
        return []
    # Spark puts partitions below the write's folder; a table has its writes below the partition's.
    staging = f"{root}/.{name}"
    try:
        writer.partitionBy(partition_col).parquet(staging)
        folders = [f"{d}/{name}" for d in sorted(fs.names(staging)) if d.startswith(f"{partition_col}=")]
        for folder in folders:
            day = folder.split("/")[0]
            fs.mkdirs(f"{root}/{day}")
            fs.rename(f"{staging}/{day}", f"{root}/{folder}")
        return folders
    finally:
        fs.delete_own(staging)


def _next(table: StoredTable | None) -> int:
    return table.number + 1 if table else 0


def replace_table(df: DataFrame, path: str, partition_col: str | None = None,
                  max_records_per_file: int | None = None, allow_empty: bool = False, rebalance: bool = True) -> bool:
    """Replace a table's definition and rows with ``df`` (which may read the table itself).

    Returns whether it wrote: an empty ``df`` leaves the table as it was and
    returns False, unless ``allow_empty``; a table that does not exist yet is
    created without rows. ``df`` must already carry ``partition_col`` when one is given.
    ``rebalance=False`` skips the shuffle that evens out file sizes, for rows that lie together
    by ``partition_col`` already.
    """
    fs = HadoopFS(df.sparkSession, path)
    table = _stored(fs, path)
    folders = _write(df, path, partition_col, max_records_per_file, rebalance)
    wrote = bool(folders) or allow_empty
    if wrote or table is None:
        _publish(fs, path, StoredTable(_next(table), df.schema, partition_col, tuple(folders)))
    return wrote


def replace_partitions(df: DataFrame, path: str, partition_col: str,
                       values: Iterable[str | None] | None = None,
                       value_range: tuple[str, str] | None = None, rebalance: bool = True) -> int:
    """Replace whole partitions of a stored table with the rows of ``df``.

    ``df`` carries ``partition_col``. Every partition present in ``df`` is
    replaced; so is every partition whose value (as written in its folder
    name, None for NULL) is listed in ``values`` or lies in ``value_range``
    (inclusive, compared as text), which ends empty when ``df`` has no rows
    for it. Other partitions are untouched. The stored table must exist and be
    partitioned by ``partition_col``. Returns the number of partitions replaced
    or emptied. ``rebalance=False`` skips the shuffle that evens out file
    sizes, for small rewrites of a few partitions.
    """
    fs = HadoopFS(df.sparkSession, path)
    table = _stored(fs, path)
    if table is None or table.partition_col != partition_col:
        raise ValueError(f"{path} is not a table partitioned by {partition_col}")
    folders = _write(df, path, partition_col, rebalance=rebalance)
    wanted = {*(values or ()), *map(table.partition, folders)}
    lo, hi = value_range or ("1", "0")
    gone = [f for f in table.folders if (v := table.partition(f)) in wanted or (v is not None and lo <= v <= hi)]
    kept = [f for f in table.folders if f not in set(gone)]
    if folders or gone:
        _publish(fs, path, replace(table, number=_next(table), folders=(*kept, *folders)))
    return len({*map(table.partition, [*folders, *gone])})


def replace_days(df: DataFrame, path: str, partition_col: str, days: Iterable[dt.date | None] | None = None,
                 day_range: tuple[dt.date, dt.date] | None = None, rebalance: bool = True) -> int:
    """:func:`replace_partitions` for a table partitioned by a DATE column."""
    values = None if days is None else [None if d is None else d.isoformat() for d in days]
    rng = None if day_range is None else (day_range[0].isoformat(), day_range[1].isoformat())
    return replace_partitions(df, path, partition_col, values, rng, rebalance)


def create_empty_table(spark: SparkSession, schema: T.StructType, path: str,
                       partition_col: str | None = None) -> None:
    """Create a table with no rows (its definition only)."""
    fs = HadoopFS(spark, path)
    fs.mkdirs(path)
    _publish(fs, path, StoredTable(_next(_stored(fs, path)), schema, partition_col, ()))


def append_rows(df: DataFrame, path: str) -> bool:
    """Append rows to an existing unpartitioned table; returns False (and does nothing) on
    empty input. If it stops, the table stays as it was, so that a rerun adds the rows once."""
    fs = HadoopFS(df.sparkSession, path)
    table = _stored(fs, path)
    if table is None:
        raise FileNotFoundError(f"no table at {path}")
    folders = _write(df.to(table.schema), path, None)
    if folders:
        _publish(fs, path, replace(table, number=_next(table), folders=(*table.folders, *folders)))
    return bool(folders)
