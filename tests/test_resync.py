"""Comparing replicas with their sources, and following changes to the rows they affect."""

from __future__ import annotations

import datetime as dt

import pytest

from innsure.operators import maintenance as mt
from innsure.plans import resync
from innsure.plans.claim_changes import RANGE, build_claim_rows, refresh_changed_claims
from innsure.plans.replication import ReplicationSpec, conform_replica, drifted, replica_path, replicate_table
from innsure.plans.sql_marts import SqlMart, refresh_sql_mart
from innsure.sources import warehouse as wh
from innsure.sources.tables import SourceTables, source_path

SCHEMA = "id long, a string, b string, at timestamp_ntz"


def rows(spark, *of: tuple[int, str | None, str | None, int]):
    return spark.createDataFrame([(i, a, b, dt.datetime(2024, 1, day)) for i, a, b, day in of], SCHEMA)


@pytest.mark.parametrize("date_column", [None, "at"])
def test_resync_reports_and_repairs(spark, scratch, date_column):
    source = rows(spark, (1, "x", None, 1), (2, "new", "b", 2), (3, "c ", "c", 9), (25_000, "d", "d", 4), (90_001, "e", "e", 5))
    old = rows(spark, (1, None, "x", 1), (2, "old", "b", 2), (3, "c", "c", 3), (25_000, "d", "d", 4), (60_000, "f", "f", 4))
    mt.full_refresh(old, f"{scratch}/t", date_column)
    found = resync.resync_replica(source, f"{scratch}/t", f"{scratch}/report")
    assert {tuple(r) for r in found.collect()} == {
        (1, "changed", "a,b"), (2, "changed", "a"), (3, "changed", "a,at"), (60_000, "deleted", None), (90_001, "missing", None)}
    assert sorted(wh.read_table(spark, f"{scratch}/t").collect()) == sorted(source.collect(), key=lambda r: r.id)
    assert resync.resync_replica(source, f"{scratch}/t", f"{scratch}/report").count() == 0


def test_only_unequal_ranges_are_joined(spark):
    source, replica = (rows(spark, *[(i * 5000, "x" if i != changed else "y", None, 1) for i in range(20)]) for changed in (7, 30))
    sums = [resync.table_checksums(df, resync._range_of(df, ["id"]), df.columns) for df in (source, replica)]
    assert [r.part for r in resync.unequal_parts(*sums).collect()] == [3]


def test_resync_refuses_other_columns(spark, scratch):
    wh.replace_table(rows(spark, (1, "x", "y", 1)).drop("b"), f"{scratch}/t")
    with pytest.raises(ValueError, match="columns"):
        resync.resync_replica(rows(spark, (1, "x", "y", 1)), f"{scratch}/t", f"{scratch}/report")


def test_changed_claims_equal_a_full_rebuild(spark, odd, scratch):
    src, day = SourceTables(spark, odd), dt.date(2024, 6, 30)
    build_claim_rows(src, f"{scratch}/t", day)
    build_claim_rows(src, f"{scratch}/rebuilt", day + dt.timedelta(days=1))
    stored = lambda name: sorted(map(repr, wh.read_table(spark, f"{scratch}/{name}").collect()))
    before = stored("t")
    for _ in range(2):
        refresh_changed_claims(src, f"{scratch}/t", day)
        assert stored("t") == stored("rebuilt") != before
    assert wh.partition_column(spark, f"{scratch}/t") == RANGE


def test_source_that_gains_a_column_and_changes_types(spark, scratch):
    """The replica is built anew once, with mapped types, and then merged by day."""
    path, spec = source_path(scratch, "claims"), ReplicationSpec("claims", "at")
    replica = replica_path(scratch, "claims")
    stored = lambda: sorted(tuple(r) for r in wh.read_table(spark, replica).select("id", "a").collect())
    rows(spark, (1, "one", "x", 1), (2, "two", "x", 2)).drop("b").write.parquet(path)
    for day in ("2024-01-01", "2024-01-02"):
        replicate_table(spark, scratch, scratch, spec, day)
    more = rows(spark, (2, "new", "x", 3), (3, "three", "y", 3), (4, "later", "y", 4)).selectExpr("*", "cast(7 as tinyint) as room", "cast(2 as decimal(10,0)) as days")
    more.write.mode("append").parquet(path)
    found = SourceTables(spark, scratch).as_found("claims")
    assert drifted(found, replica)
    replicate_table(spark, scratch, scratch, spec, "2024-01-03")
    assert not drifted(found, replica) and stored() == [(1, "one"), (2, "new"), (3, "three")]
    types = dict(wh.read_table(spark, replica).dtypes)
    assert (types["room"], types["days"]) == ("int", "double") and types == dict(conform_replica(found).dtypes)
    number = wh._stored(wh.HadoopFS(spark, replica), replica)
    replicate_table(spark, scratch, scratch, spec, "2024-01-04")
    again = wh._stored(wh.HadoopFS(spark, replica), replica)
    assert stored()[-1] == (4, "later") and set(number.folders) < set(again.folders)


def test_sql_mart_that_gains_a_column(spark, sf001, scratch):
    text = "select id as policy_id, created_at as policy_time{} from policies"
    for more in ("", ", status"):
        report = refresh_sql_mart(spark, sf001, scratch, SqlMart("m", text.format(more), "policy_time"), dt.date(2024, 6, 30))
        assert report.first().condition
    assert wh.read_table(spark, f"{scratch}/marts/m").where("status is not null").count() > 0
