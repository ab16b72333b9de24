"""Conformance: projections, filters, masking and type mapping of replicas and marts.

Each function takes and returns a DataFrame and builds a single projection or
filter, so Catalyst folds a chain of them into one scan-side stage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsure.functions.markers import DEFAULT_TEST_MARKERS, is_live_transaction
from innsure.functions.temporal import as_date, on_days, parse_wall_time, truncate_to_second

# Name fragments that mark a column as secret (compared ignoring case).
DEFAULT_SECRET_MARKERS: tuple[str, ...] = ("password", "account_number")

# Text placeholders that upstream exports write for missing dates and times.
DEFAULT_NULL_SENTINELS: tuple[str, ...] = ("None", "nan", "NaT")

# Source database column types and the warehouse type each replica column gets.
# Length and precision are ignored; any type not listed keeps its name.
SOURCE_TYPE_MAP: Mapping[str, str] = {
    "enum": "string",
    "varchar": "string",
    "text": "string",
    "longtext": "string",
    "json": "string",
    "tinyint": "int",
    "datetime": "timestamp_ntz",
    "double": "double",
    "decimal": "double",
    "bool": "boolean",
}


def typed_constant(value: object, data_type: str | None = None) -> Column:
    """A literal, typed when given (a bare NULL would otherwise have type void)."""
    c = F.lit(value)
    return c.cast(data_type) if data_type else c


def exclude_patterns(df: DataFrame, column: str = "transaction_id",
                     markers: Sequence[str] = DEFAULT_TEST_MARKERS) -> DataFrame:
    """Drop rows whose ``column`` contains any marker (case-sensitive); NULLs drop too."""
    return df.where(is_live_transaction(column, markers))


def filter_date_range(df: DataFrame, column: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Rows whose calendar date of ``column`` is in [start, end]; NULL dates are excluded."""
    if isinstance(df.schema[column].dataType, T.DateType):
        return df.where(F.col(column).between(F.lit(as_date(start)), F.lit(as_date(end))))
    return df.where(on_days(column, start, end))


def stamp_run_date(df: DataFrame, run_date: dt.date | str, name: str = "sent_time") -> DataFrame:
    """Add the run date to every row, as a DATE column."""
    return df.withColumn(name, F.lit(as_date(run_date)))


def _is_secret(name: str, markers: Sequence[str]) -> bool:
    return any(m.lower() in name.lower() for m in markers)


def mask_sensitive(df: DataFrame, markers: Sequence[str] = DEFAULT_SECRET_MARKERS) -> DataFrame:
    """NULL every column whose name contains a secret marker, keeping column and type.

    Date and timestamp columns are never masked.
    """
    temporal = (T.DateType, T.TimestampType, T.TimestampNTZType)
    cols = []
    for f in df.schema.fields:
        if _is_secret(f.name, markers) and not isinstance(f.dataType, temporal):
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def warehouse_type(source_type: str) -> str:
    """Warehouse type for a source catalog type name such as ``varchar(255)``."""
    base = source_type.strip().lower().split("(")[0].strip()
    return SOURCE_TYPE_MAP.get(base, base)


def warehouse_type_column(source_type: str | Column) -> Column:
    """The same mapping as an expression over a catalog column, for catalogs of any size."""
    c = F.col(source_type) if isinstance(source_type, str) else source_type
    base = F.trim(F.split(F.lower(F.trim(c)), r"\(").getItem(0))
    expr = None
    for src, dst in SOURCE_TYPE_MAP.items():
        cond = base == F.lit(src)
        expr = F.when(cond, F.lit(dst)) if expr is None else expr.when(cond, F.lit(dst))
    return expr.otherwise(base)


def conform_source_types(df: DataFrame, source_types: Mapping[str, str]) -> DataFrame:
    """Cast each column by the source-to-warehouse type map; unlisted columns are kept."""
    return df.select(*[
        F.col(c).cast(warehouse_type(source_types[c])).alias(c) if c in source_types else F.col(c)
        for c in df.columns
    ])


def conform_found_types(df: DataFrame) -> DataFrame:
    """Cast each column by the same map, from the type that the source itself has."""
    found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return conform_source_types(df, {c: t for c, t in found.items() if t.split("(")[0] in SOURCE_TYPE_MAP})


def name_rule_type(name: str, current: T.DataType, overrides: Mapping[str, str] | None = None) -> T.DataType | str:
    """Type for a mart column by its name. Later rules override earlier ones:
    a name containing ``date`` is a date, containing ``time`` a timestamp, and
    exactly ``timezone`` text; ``overrides`` (name -> type) win over all."""
    if overrides and name in overrides:
        return overrides[name]
    chosen: T.DataType | str = current
    if "date" in name:
        chosen = "date"
    if "time" in name:
        chosen = "timestamp_ntz"
    if name == "timezone":
        chosen = "string"
    return chosen


def _cast_by_rule(col: str, current: T.DataType, target: T.DataType | str) -> Column:
    c = F.col(col)
    if target == "timestamp_ntz" and isinstance(current, T.StringType):
        return parse_wall_time(c)
    if target == "date" and isinstance(current, T.StringType):
        return F.to_date(parse_wall_time(c))
    if isinstance(target, T.DataType):
        return c
    return c.try_cast(target) if isinstance(current, T.StringType) else c.cast(target)


def conform_by_name(df: DataFrame, overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Cast a result's columns by the name rules of :func:`name_rule_type`.

    Text read as a timestamp accepts ``yyyy-MM-dd HH:mm:ss[.f]`` and
    ``yyyy-MM-ddTHH:mm:ssZ`` (as that wall time); anything else becomes NULL.
    """
    out = []
    for f in df.schema.fields:
        target = name_rule_type(f.name, f.dataType, overrides)
        out.append(_cast_by_rule(f.name, f.dataType, target).alias(f.name))
    return df.select(*out)


def null_sentinels(df: DataFrame, columns: Sequence[str] | None = None,
                   sentinels: Sequence[str] = DEFAULT_NULL_SENTINELS) -> DataFrame:
    """Turn exact placeholder text into NULL.

    By default the columns are the text columns whose name contains ``date``
    or ``time``. Matching is exact and case-sensitive.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields
                   if isinstance(f.dataType, T.StringType) and ("date" in f.name or "time" in f.name)]
    targets = set(columns)
    return df.select(*[
        F.when(F.col(c).isin(list(sentinels)), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
        if c in targets else F.col(c)
        for c in df.columns
    ])


def format_temporals(df: DataFrame) -> DataFrame:
    """Cut every timestamp to whole seconds, as the replicas store them; dates and
    all other values are unchanged."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampNTZType):
            out.append(truncate_to_second(f.name).alias(f.name))
        elif isinstance(f.dataType, T.TimestampType):
            out.append(F.date_trunc("second", F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def date_spine(bounds: DataFrame, start: Column, end: Column) -> DataFrame:
    """One row ``day`` per calendar day from ``start`` through ``end``, evaluated over the
    (usually one-row) ``bounds``; none when start > end, never counting down."""
    return bounds.select(F.explode(F.when(start <= end, F.sequence(start, end))).alias("day"))
