"""Streaming replicas over made-up claim versions arriving in several files and restarts."""

from __future__ import annotations

import datetime as dt

from innsure.plans import jobs
from innsure.sources.tables import SOURCE_SCHEMAS
from innsure.streaming import replicas as streams


def claim(i: int, day: int, status: str = "OPEN"):
    ts = dt.datetime(2024, 1, day, 8)
    return (i, f"C-{i}", 100 + i, 1, status, 10.0, dt.datetime(2024, 1, 1), ts)


def land(spark, folder: str, name: str, rows, table: str = "claims"):
    """Land one made-up file of ``table`` rows in its own folder under ``folder``."""
    spark.createDataFrame(rows, SOURCE_SCHEMAS[table]).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/{name}")


def test_newest_version_wins_whatever_the_arrival_order(spark, scratch):
    landing, replica, ck = f"{scratch}/landing", f"{scratch}/replica", f"{scratch}/ck"
    land(spark, landing, "b1", [claim(1, 5, "PAID"), claim(2, 3)])
    streams.claim_versions_replica(spark, f"{landing}/*", replica, ck, file_glob="*.parquet")
    # A later file brings an older version of 1 and an exact copy of 2: neither changes the replica.
    land(spark, landing, "b2", [claim(1, 2, "OPEN"), claim(2, 3), claim(3, 4)])
    streams.claim_versions_replica(spark, f"{landing}/*", replica, ck, file_glob="*.parquet")
    got = {r.id: (r.status, r.updated_at.day) for r in streams.read_replica(spark, replica).collect()}
    assert got == {1: ("PAID", 5), 2: ("OPEN", 3), 3: ("OPEN", 4)}


def test_restart_resumes_without_doubling(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    land(spark, landing, "b1", [claim(1, 1), claim(2, 1)])
    streams.dedupe_claim_versions(spark, f"{landing}/*", out, ck, file_glob="*.parquet")
    land(spark, landing, "b2", [claim(1, 1), claim(3, 2)])
    streams.dedupe_claim_versions(spark, f"{landing}/*", out, ck, file_glob="*.parquet")
    streams.dedupe_claim_versions(spark, f"{landing}/*", out, ck, file_glob="*.parquet")
    got = sorted((r.id, r.updated_at.day) for r in streams.read_file_sink(spark, out, "claims").collect())
    assert got == [(1, 1), (2, 1), (3, 2)]


def test_latest_stage_null_time_ranks_first(spark, scratch):
    landing, replica, ck = f"{scratch}/landing", f"{scratch}/replica", f"{scratch}/ck"
    t = dt.datetime(2024, 1, 1)
    land(spark, landing, "b1", [(1, 7, "INITIATED", None, t), (2, 7, "PAID", None, t)], "claim_histories")
    streams.latest_claim_stage_replica(spark, f"{landing}/*", replica, ck, file_glob="*.parquet")
    land(spark, landing, "b2", [(3, 7, "INSURANCE_APPROVED", None, None)], "claim_histories")
    streams.latest_claim_stage_replica(spark, f"{landing}/*", replica, ck, file_glob="*.parquet")
    r = streams.read_replica(spark, replica).first()
    assert (r.claim_id, r.history_id, r.stage, r.status_time) == (7, 3, "3.INSURER APPROVED", None)


def test_policy_day_replica_lands_late_rows_in_their_day(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"

    def policy(i, created):
        return (i, f"POL-{i}", f"TX-{i}", "BK", i, 1, 2, None, None, "ACTIVE", created, created, created)

    land(spark, landing, "b1", [policy(1, dt.datetime(2024, 3, 1, 10, 0, 0, 500000))], "policies")
    streams.policy_day_replica(spark, f"{landing}/*", out, ck, file_glob="*.parquet")
    land(spark, landing, "b2", [policy(2, dt.datetime(2024, 1, 5, 9)), policy(3, None)], "policies")
    streams.policy_day_replica(spark, f"{landing}/*", out, ck, file_glob="*.parquet")
    got = sorted((r.id, r.created_at) for r in streams.read_file_sink(spark, out, "policies").collect())
    assert got == [(1, dt.datetime(2024, 3, 1, 10)), (2, dt.datetime(2024, 1, 5, 9))]
    days = sorted(str(r[0]) for r in spark.read.parquet(out).select("part_day").distinct().collect())
    assert days == ["2024-01-05", "2024-03-01"]


def test_a_table_in_a_folder_is_read_once_with_the_same_warehouse(spark, scratch):
    land(spark, scratch, "claims.parquet", [claim(1, 1), claim(2, 1)])
    assert jobs.stream_claim_versions_upsert(spark, scratch, f"{scratch}/store").count() == 2
    spark.createDataFrame([claim(3, 2)], SOURCE_SCHEMAS["claims"]).write.mode("append").parquet(f"{scratch}/claims.parquet")
    assert jobs.stream_claim_versions_upsert(spark, scratch, f"{scratch}/store").count() == 3
    progress = spark.read.text(f"{scratch}/store/streams/stream-claims/checkpoint/sources/0/*")
    files = [r.value for r in progress.where("value like '{%'").collect()]
    assert len(files) == len(set(files)) >= 2


def test_quarantine_is_empty_once_all_details_are_valid(spark, scratch):
    def book(details):
        row = [1 if f.name == "id" else details if f.name == "details" else None for f in SOURCE_SCHEMAS["bookings"]]
        spark.createDataFrame([row], SOURCE_SCHEMAS["bookings"]).write.mode("overwrite").parquet(f"{scratch}/bookings.parquet")

    # Text cut off on purpose.
    book('{"city": "a')
    assert jobs.quarantine_bad_details(spark, scratch, f"{scratch}/store").count() == 1
    book('{"city": "a"}')
    assert jobs.quarantine_bad_details(spark, scratch, f"{scratch}/store").count() == 0
