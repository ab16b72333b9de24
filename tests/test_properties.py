"""Laws of the batch and table operators, over small generated tables."""

from __future__ import annotations

import datetime as dt
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from innsure.operators import maintenance as mt
from innsure.operators.relational import existing_rows, new_rows
from innsure.sources import warehouse as wh

SCHEMA = "id long, v string, ts timestamp_ntz"
BASE = dt.datetime(2024, 3, 1, 12)

ids = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
days = st.one_of(st.none(), st.integers(min_value=0, max_value=20))
rows = st.lists(st.tuples(ids, st.sampled_from(["a", "b", "c"]), days), max_size=12)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, data):
    return spark.createDataFrame(
        [(i, v, None if d is None else BASE + dt.timedelta(days=d)) for i, v, d in data], SCHEMA)


def bag(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@SETTINGS
@given(batch=rows, target=rows)
def test_existing_and_new_rows_split_the_batch(spark, batch, target):
    b, t = frame(spark, batch), frame(spark, target)
    old, new = existing_rows(b, t, ["id"]), new_rows(b, t, ["id"])
    assert sorted(bag(old) + bag(new)) == bag(b)
    assert not {r.id for r in old.collect()} & {r.id for r in new.collect() if r.id is not None}


@SETTINGS
@given(stale=rows, model=rows, run=st.integers(min_value=3, max_value=18), lookback=st.integers(0, 6))
def test_rolling_refresh_touches_only_its_window(spark, scratch, stale, model, run, lookback):
    path = f"{scratch}/{uuid.uuid4().hex}"
    s = frame(spark, stale)
    wh.create_empty_table(spark, mt.partitioned(s, "ts").schema, path, mt.DAY)
    wh.replace_table(mt.partitioned(s, "ts"), path, mt.DAY)
    run_day = (BASE + dt.timedelta(days=run)).date()
    mt.refresh_lookback(frame(spark, model), path, "ts", run_day, lookback)
    lo = run_day - dt.timedelta(days=lookback)

    def inside(d):
        return d is not None and lo <= (BASE + dt.timedelta(days=d)).date() <= run_day

    expected = [r for r in stale if not inside(r[2])] + [r for r in model if inside(r[2])]
    assert bag(wh.read_table(spark, path)) == bag(frame(spark, expected))


@SETTINGS
@given(target=rows, batch=rows)
def test_upsert_twice_equals_once(spark, scratch, target, batch):
    keyed_target = [r for r in target if r[0] is not None and r[2] is not None]
    keyed_batch = [r for r in batch if r[0] is not None and r[2] is not None]
    path = f"{scratch}/{uuid.uuid4().hex}"
    first = {}
    for i, v, d in keyed_target:
        first.setdefault(i, (i, v, d))
    mt.upsert(frame(spark, list(first.values())), path, ["id"], date_column="ts")
    mt.upsert(frame(spark, keyed_batch), path, ["id"], order="ts", date_column="ts")
    exists = wh.table_exists(spark, path)
    once = wh.read_table(spark, path).collect() if exists else []
    mt.upsert(frame(spark, keyed_batch), path, ["id"], order="ts", date_column="ts")
    twice = wh.read_table(spark, path).collect() if wh.table_exists(spark, path) else []
    assert sorted(map(repr, once)) == sorted(map(repr, twice))
    assert {r.id for r in once} == {i for i, _, _ in first.values()} | {i for i, _, _ in keyed_batch}


@SETTINGS
@given(model=rows)
def test_backfill_equals_full_refresh_without_null_or_future_dates(spark, scratch, model):
    dated = [r for r in model if r[2] is not None]
    run_day = (BASE + dt.timedelta(days=20)).date()
    a, b = f"{scratch}/{uuid.uuid4().hex}", f"{scratch}/{uuid.uuid4().hex}"
    mt.backfill(frame(spark, dated), a, "ts", run_day)
    mt.full_refresh(frame(spark, dated), b, "ts")
    got_a = bag(wh.read_table(spark, a)) if wh.table_exists(spark, a) else []
    got_b = bag(wh.read_table(spark, b)) if wh.table_exists(spark, b) else []
    assert got_a == got_b
