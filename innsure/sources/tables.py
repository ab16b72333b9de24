"""Declared schemas of the operational source tables and readers for them.

Marts read every source with its declared schema instead of inferring one, so a
changed source surfaces as a read error rather than as a silently different type.
Replication reads sources as they are found, to notice what changed in them. Each table is one Parquet dataset named
``<root>/<table>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_DT = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "policies": _schema(
        ("id", _L), ("number", _S), ("transaction_id", _S), ("code", _S),
        ("booking_id", _L), ("partner_id", _L), ("insurance_partner_id", _L),
        ("insurance_number", _S), ("insurance_old_number", _S), ("status", _S),
        ("booking_date", _TS), ("created_at", _TS), ("updated_at", _TS),
    ),
    "bookings": _schema(
        ("id", _L), ("start_date", _TS), ("end_date", _TS), ("room", _I), ("days", _I),
        ("amount", _D), ("currency", _S), ("country_id", _I), ("details", _S),
        ("sales_channel", _S), ("sales_channel_name", _S), ("booker_name", _S),
        ("booker_phone", _S), ("created_at", _TS), ("updated_at", _TS),
    ),
    "products_policies": _schema(("policy_id", _L), ("product_id", _L), ("product_price", _D)),
    "covered_users": _schema(
        ("id", _L), ("policy_id", _L), ("full_name", _S), ("identity_number", _S),
        ("birth_date", _DT), ("email", _S), ("created_at", _TS),
    ),
    "user_policies": _schema(("id", _L), ("policy_number", _S), ("user_id", _L), ("created_at", _TS)),
    "transaction_histories": _schema(
        ("id", _L), ("partner_transaction_id", _S), ("payment_type", _S),
        ("payment_status", _S), ("created_at", _TS),
    ),
    "endorsments": _schema(
        ("id", _L), ("partner_transaction_id", _S), ("endorsment_type", _S),
        ("endorsment_time", _S), ("payload", _S), ("updated_at", _TS),
    ),
    "claims": _schema(
        ("id", _L), ("number", _S), ("policy_id", _L), ("benefit_id", _L), ("status", _S),
        ("requested_amount", _D), ("created_at", _TS), ("updated_at", _TS),
    ),
    "claim_histories": _schema(
        ("id", _L), ("claim_id", _L), ("status", _S), ("note", _S), ("updated_at", _TS),
    ),
    "claim_payment_amounts": _schema(
        ("id", _L), ("claim_id", _L), ("amount", _D), ("bank_account_number", _S),
        ("account_holder", _S), ("created_at", _TS), ("updated_at", _TS),
    ),
    "lookups": _schema(("id", _L), ("kind", _S), ("name", _S), ("threshold", _D)),
    "fx_rates": _schema(("trx_date", _DT), ("usd", _D), ("php", _D), ("thb", _D)),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)


def source_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(source_path(root, table))


def read_source_as_found(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one source table with all columns and types that its files have now."""
    return spark.read.option("mergeSchema", True).parquet(source_path(root, table))


class SourceTables:
    """Lazy, declared-schema access to the source tables under one root.

    ``SourceTables(spark, root).claims`` reads ``<root>/claims.parquet``. Nothing
    is read until a job runs an action, so a job pays only for the columns and
    rows its plan keeps. ``given`` replaces tables by DataFrames, such as replicas.
    """

    def __init__(self, spark: SparkSession, root: str, given: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.given = dict(given or {})

    @classmethod
    def of(cls, spark: SparkSession, source: str | SourceTables) -> SourceTables:
        """The tables under a folder, unless they are given as such already."""
        return cls(spark, source) if isinstance(source, str) else source

    def table(self, name: str) -> DataFrame:
        return self.given[name] if name in self.given else read_source(self.spark, self.root, name)

    def as_found(self, name: str) -> DataFrame:
        return self.given[name] if name in self.given else read_source_as_found(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
