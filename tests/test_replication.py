"""Replication runs: independent tables, idempotent reruns."""

from __future__ import annotations

import datetime as dt

from innsure.plans.replication import ReplicationSpec, replay_days, replica_path, replicate_all
from innsure.sources import warehouse as wh


def test_one_failing_table_does_not_stop_the_others(spark, sf001, scratch):
    specs = (ReplicationSpec("lookups"), ReplicationSpec("no_such_table"), ReplicationSpec("claims", "updated_at"))
    rows = {r.table_name: r for r in replicate_all(spark, sf001, scratch, dt.date(2024, 6, 30), specs).collect()}
    assert rows["no_such_table"].rows is None
    assert rows["lookups"].rows == spark.read.parquet(f"{sf001}/lookups.parquet").count()
    assert rows["claims"].load_mode == "day" and rows["claims"].rows is not None


def test_rerun_of_a_day_changes_nothing(spark, sf001, scratch):
    specs = (ReplicationSpec("claims", "updated_at"), ReplicationSpec("covered_users"))
    replicate_all(spark, sf001, scratch, dt.date(2024, 6, 30), specs)
    first = sorted(map(repr, wh.read_table(spark, replica_path(scratch, "claims")).collect()))
    replicate_all(spark, sf001, scratch, dt.date(2024, 6, 30), specs)
    again = sorted(map(repr, wh.read_table(spark, replica_path(scratch, "claims")).collect()))
    assert first == again


def _jobs_so_far(spark, mark: str) -> int:
    """Number of the job that counts one row; jobs are numbered in order."""
    spark.sparkContext.setJobGroup(mark, mark)
    spark.sparkContext.parallelize([1], 1).count()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup(mark))


def test_replay_merges_each_day_in_one_job_and_keeps_other_stored_rows(spark, scratch):
    spec, first = ReplicationSpec("claims", "updated_at"), dt.datetime(2024, 1, 1, 12)
    day = lambda n: first + dt.timedelta(days=n)
    # Claim n changes on day n and every third day after it; claims 90 and 91 never do.
    rows = [(k, f"{n}", day(n)) for k in range(3) for n in range(k, 9, 3)] + [(90, "old", day(0)), (91, "old", day(1))]
    source = spark.createDataFrame(rows, "id long, status string, updated_at timestamp_ntz").coalesce(1)
    jobs = []
    for start, end in ((0, 2), (3, 4), (5, 8)):
        before = _jobs_so_far(spark, f"{scratch}-{start}-{end}-a")
        assert replay_days(source, f"{scratch}/claims", spec, day(start).date(), day(end).date()) == end - start + 1
        jobs.append(_jobs_so_far(spark, f"{scratch}-{start}-{end}-b") - before)
        newest = {k: (s, t) for k, s, t in sorted(rows, key=lambda r: r[2]) if t <= day(end)}
        stored = wh.read_table(spark, f"{scratch}/claims").collect()
        assert len(stored) == len(newest) and {r.id: (r.status, r.updated_at) for r in stored} == newest
    # Both write over a stored replica; the second has two more days.
    assert jobs[2] - jobs[1] == 2
