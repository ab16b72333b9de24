"""Staging exports as JSON lines, loads from them, and files of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from innsure.sources import warehouse as wh

# Timestamps keep their microseconds in the export (the default cuts to milliseconds).
NDJSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

DEFAULT_ROWS_PER_FILE = 10_000


def write_ndjson(df: DataFrame, path: str) -> None:
    """Export ``df`` as UTF-8 JSON lines, one object per row, replacing a previous export.

    Every column is written as a key (NULL as ``null``), non-ASCII text is not
    escaped, embedded newlines are escaped, and timestamps keep microseconds.
    """
    (df.write.mode("overwrite")
     .option("ignoreNullFields", "false")
     .option("timestampNTZFormat", NDJSON_TIMESTAMP_FORMAT)
     .option("timestampFormat", NDJSON_TIMESTAMP_FORMAT)
     .option("encoding", "UTF-8")
     .json(path))


def read_ndjson(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines with a declared schema, matching keys to columns by exact name.

    Keys match column names exactly (Spark's JSON reader compares them
    case-sensitively). Unknown keys are ignored, missing keys become NULL, and
    a malformed line fails the read (and so any load built on it).
    """
    return (spark.read.schema(schema)
            .option("mode", "FAILFAST")
            .option("timestampNTZFormat", NDJSON_TIMESTAMP_FORMAT)
            .option("timestampFormat", NDJSON_TIMESTAMP_FORMAT)
            .option("encoding", "UTF-8")
            .json(path))


def load_ndjson(spark: SparkSession, path: str, target: str) -> bool:
    """Bulk-append staged JSON lines to a stored table, read with the table's schema.

    A malformed line fails the whole load and leaves the table as it was.
    Returns whether rows were appended.
    """
    schema = wh.stored_schema(spark, target)
    if schema is None:
        raise FileNotFoundError(f"no table at {target}")
    return wh.append_rows(read_ndjson(spark, path, schema), target)


def write_chunked(df: DataFrame, path: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE) -> bool:
    """Write a table whose files hold at most ``rows_per_file`` rows each."""
    return wh.replace_table(df, path, max_records_per_file=rows_per_file)
