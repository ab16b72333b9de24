"""Structured Streaming replicas of the source tables.

Each job reads a landing folder of Parquet files as a stream with the
table's declared schema, keeps its progress in a checkpoint folder (so a
restart resumes without loss or doubling) and writes its replica after every
micro-batch. Run with ``trigger(availableNow=True)`` the job catches up on
everything that has landed and stops, which suits scheduled runs.

- Newest row per key (claims by id, claim stages by claim, endorsements by
  transaction and type) is a streaming aggregate over a packed rank, whose
  state holds one row per key. Each micro-batch emits only the keys it
  changed ("update" mode) and the sink replaces those keys in a replica laid
  out by key hash, rewriting only the touched buckets; replaying a
  micro-batch after a failure rewrites the same rows.
- Exact re-deliveries are dropped by streaming de-duplication; its state
  keeps every (id, updated_at) seen, since a copy may arrive at any time.
- The policy replica appends rows into day folders through the file sink,
  whose commit log makes each micro-batch land exactly once.

Large state belongs in the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), set on the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsure.functions.claim_stage import DEFAULT_PLATFORM, claim_stage
from innsure.operators import maintenance as mt
from innsure.operators.conform import format_temporals
from innsure.sources import warehouse as wh
from innsure.sources.tables import SOURCE_SCHEMAS, source_path


def read_table_stream(spark: SparkSession, landing: str, table: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` landing in ``landing``, with the declared schema.

    By default these are ``<table>.parquet``, a file or a folder of files. Give ``file_glob``
    for other names, such as ``*`` for a folder of one table.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    else:
        # As a pattern, the path may name a file; Spark takes a plain path for a folder.
        landing = f"{source_path(landing, table)[:-1]}[t]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing)


def newest_per_key_stream(stream: DataFrame, keys: Sequence[str], order: str, tiebreak: str | None = None,
                          null_order_first: bool = False) -> DataFrame:
    """Streaming aggregate holding the newest row per key (same ranking as
    :func:`innsure.operators.relational.latest_per_key`)."""
    o = F.col(order)
    rank = []
    if null_order_first:
        rank.append(o.isNull().alias("_null_first"))
    rank.append(o.alias("_order"))
    if tiebreak:
        rank.append(F.col(tiebreak).alias("_tiebreak"))
    rest = [c for c in stream.columns if c not in keys]
    packed = F.struct(*rank, F.struct(*[F.col(c) for c in rest]).alias("_row"))
    newest = stream.groupBy(*keys).agg(F.max(packed).alias("_newest"))
    return newest.select(*[F.col(c) if c in keys else F.col(f"_newest._row.{c}").alias(c) for c in stream.columns])


def _run(query_writer, checkpoint: str, available_now: bool = True) -> None:
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()


def run_newest_replica(newest: DataFrame, replica: str, checkpoint: str, keys: Sequence[str],
                       finish=None, available_now: bool = True) -> None:
    """Write the newest rows of each micro-batch into the replica, replacing their keys.

    ``finish`` optionally maps the batch's rows to the stored columns.
    """
    def sink(batch: DataFrame, _epoch: int) -> None:
        rows = finish(batch) if finish else batch
        if not rows.isEmpty():
            mt.replace_newest(rows, replica, keys)

    _run(newest.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now)


def read_replica(spark: SparkSession, replica: str) -> DataFrame:
    return wh.read_table(spark, replica)


def claim_versions_replica(spark: SparkSession, landing: str, replica: str, checkpoint: str,
                           file_glob: str | None = None, available_now: bool = True) -> None:
    """Replica of claims keeping, per id, the version with the greatest ``updated_at`` seen so far."""
    stream = read_table_stream(spark, landing, "claims", file_glob)
    run_newest_replica(newest_per_key_stream(stream, ["id"], "updated_at"), replica, checkpoint, ["id"],
                       available_now=available_now)


def latest_claim_stage_replica(spark: SparkSession, landing: str, replica: str, checkpoint: str,
                               file_glob: str | None = None, platform: str = DEFAULT_PLATFORM,
                               available_now: bool = True) -> None:
    """Latest stage per claim from status changes as they arrive (NULL time ranks first,
    ties to the greatest id)."""
    stream = read_table_stream(spark, landing, "claim_histories", file_glob).select(
        "id", "claim_id", "status", "note", "updated_at")
    newest = newest_per_key_stream(stream, ["claim_id"], "updated_at", "id", null_order_first=True)

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("claim_id", F.col("id").alias("history_id"),
                            claim_stage("status", "note", platform).alias("stage"),
                            F.col("updated_at").alias("status_time"))

    run_newest_replica(newest, replica, checkpoint, ["claim_id"], finish, available_now)


def latest_endorsements_replica(spark: SparkSession, landing: str, replica: str, checkpoint: str,
                                file_glob: str | None = None, available_now: bool = True) -> None:
    """Newest endorsement per (partner transaction, type), a NULL transaction being its own group.

    The aggregate combines rows inside each task before the shuffle, so the
    retrying transaction's thousands of rows reach state as a few rows.
    """
    stream = read_table_stream(spark, landing, "endorsments", file_glob)
    keys = ["partner_transaction_id", "endorsment_type"]
    newest = newest_per_key_stream(stream, keys, "updated_at", "id", null_order_first=True)
    run_newest_replica(newest, replica, checkpoint, keys, available_now=available_now)


def dedupe_claim_versions(spark: SparkSession, landing: str, output: str, checkpoint: str,
                          file_glob: str | None = None, available_now: bool = True) -> None:
    """Emit each distinct claim version once; later copies are dropped however late they arrive."""
    stream = read_table_stream(spark, landing, "claims", file_glob).dropDuplicates(["id", "updated_at"])
    _run(stream.writeStream.outputMode("append").format("parquet").option("path", output),
         checkpoint, available_now)


def policy_day_replica(spark: SparkSession, landing: str, output: str, checkpoint: str,
                       file_glob: str | None = None, available_now: bool = True) -> None:
    """Append policies with an issue time into folders by calendar day of ``created_at``,
    however late they arrive; timestamps are cut to whole seconds."""
    stream = read_table_stream(spark, landing, "policies", file_glob)
    rows = format_temporals(stream.where(F.col("created_at").isNotNull()))
    rows = rows.withColumn(mt.DAY, F.to_date("created_at"))
    _run(rows.writeStream.outputMode("append").format("parquet").partitionBy(mt.DAY).option("path", output),
         checkpoint, available_now)


def read_file_sink(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Read a file-sink output through its commit log, without the day folder column."""
    df = spark.read.parquet(output)
    return df.select(*[f.name for f in SOURCE_SCHEMAS[table].fields])
