"""Table writes that stop, or that are read meanwhile, at any point lose no row and double none."""

from __future__ import annotations

import datetime as dt

import pytest

from innsure.operators import maintenance as mt
from innsure.plans.replication import ReplicationSpec, replay_days, replicate_day
from innsure.sources import warehouse as wh

SCHEMA = "id long, at timestamp_ntz, note string"


def rows(spark, *of: tuple[int, int, str]):
    return spark.createDataFrame([(i, dt.datetime(2024, 1, day), note) for i, day, note in of], SCHEMA)


def stored(spark, path: str) -> list[tuple[int, str]]:
    return sorted((r.id, r.note) for r in wh.read_table(spark, path).collect())


def fail_rename(monkeypatch, number: int) -> None:
    """The rename of this number, counted from 0, fails as if the process had stopped there."""
    real, calls = wh.HadoopFS.rename, []

    def rename(self, source, target):
        calls.append(source)
        if len(calls) == number + 1:
            raise OSError("stopped")
        real(self, source, target)

    monkeypatch.setattr(wh.HadoopFS, "rename", rename)


OLD = [(1, "old"), (2, "old"), (3, "old")]


def replaced(spark, path):
    wh.replace_table(rows(spark, (1, 1, "new")), path)


def appended(spark, path):
    wh.append_rows(rows(spark, (4, 1, "new"), (5, 1, "new")).repartitionByRange(2, "id"), path)


def upserted(spark, path):
    mt.upsert(rows(spark, (1, 3, "new"), (2, 3, "new")), path, ["id"], date_column="at")


WRITES = [
    (replaced, None, [(1, "new")]),
    (appended, None, [*OLD, (4, "new"), (5, "new")]),
    (upserted, "at", [(1, "new"), (2, "new"), (3, "old")]),
]


def old_table(spark, path: str, date_column: str | None) -> None:
    """A table that was written a few times before."""
    for note in ("older", "old"):
        mt.full_refresh(rows(spark, (1, 1, note), (2, 2, note), (3, 2, note)), path, date_column)


@pytest.mark.parametrize(("write", "date_column", "expected"), WRITES)
def test_write_that_stops_at_any_rename(spark, scratch, monkeypatch, write, date_column, expected):
    """The table is as before or as after, and a rerun gives the same as one clean run."""
    number, stopped = 0, True
    while stopped:
        path = f"{scratch}/{number}"
        old_table(spark, path, date_column)
        with monkeypatch.context() as m:
            fail_rename(m, number)
            try:
                write(spark, path)
                stopped = False
            except OSError:
                assert stored(spark, path) in (OLD, expected)
        if write is not appended or stored(spark, path) == OLD:
            write(spark, path)
        assert stored(spark, path) == expected
        number += 1
    assert number > 2


@pytest.mark.parametrize(("write", "date_column", "expected"), WRITES)
def test_readers_between_the_steps_of_a_write(spark, scratch, monkeypatch, write, date_column, expected):
    """Whoever reads the table before or after any step finds the old rows or the new ones."""
    path, seen = f"{scratch}/t", []
    old_table(spark, path, date_column)
    under_way = wh.read_table(spark, path)

    def watched(real):
        def step(self, *args):
            seen.append(stored(spark, path))
            real(self, *args)
            seen.append(stored(spark, path))
        return step

    with monkeypatch.context() as m:
        for name in ("rename", "write_text", "mkdirs", "delete_own"):
            m.setattr(wh.HadoopFS, name, watched(getattr(wh.HadoopFS, name)))
        write(spark, path)
    assert seen[0] == OLD and seen[-1] == stored(spark, path) == expected
    assert all(a in (OLD, expected) for a in seen) and seen == sorted(seen, key=lambda a: a == expected)
    assert sorted((r.id, r.note) for r in under_way.collect()) == OLD


def test_empty_source_creates_an_empty_table(spark, scratch):
    assert not wh.replace_table(rows(spark, (1, 1, "a")).limit(0), f"{scratch}/t")
    assert stored(spark, f"{scratch}/t") == []
    replaced(spark, f"{scratch}/t")
    assert not wh.replace_table(rows(spark, (1, 1, "a")).limit(0), f"{scratch}/t")
    assert stored(spark, f"{scratch}/t") == [(1, "new")]


def test_deletes_by_date(spark, scratch):
    plain, by_day = f"{scratch}/plain", f"{scratch}/days"
    df = rows(spark, (1, 1, "a"), (2, 2, "b")).selectExpr("*", "at + interval 10 days as seen")
    wh.replace_table(df, plain)
    mt.delete_date_range(spark, plain, "at", "2024-01-01", "2024-01-31")
    assert stored(spark, plain) == []
    wh.replace_table(mt.partitioned(df, "at"), by_day, mt.DAY)
    mt.delete_date_range(spark, by_day, "seen", "2024-01-01", "2024-01-11")
    assert stored(spark, by_day) == [(2, "b")]
    mt.delete_date_range(spark, by_day, "at", "2024-01-02", "2024-01-02")
    assert stored(spark, by_day) == []


def test_earlier_days_never_replace_newer_rows(spark, scratch):
    source = rows(spark, (1, 2, "day 2"), (1, 5, "day 5"), (2, 2, "day 2"), (3, 3, "day 3"))
    spec = ReplicationSpec("claims", "at", ("id",))
    for day in ("2024-01-05", "2024-01-02", "2024-01-03"):
        replicate_day(source, f"{scratch}/days", spec, day)
    expected = [(1, "day 5"), (2, "day 2"), (3, "day 3")]
    assert stored(spark, f"{scratch}/days") == expected
    replay_days(source, f"{scratch}/replay", spec, "2024-01-01", "2024-01-05")
    replay_days(source, f"{scratch}/replay", spec, "2024-01-01", "2024-01-03")
    assert stored(spark, f"{scratch}/replay") == expected
