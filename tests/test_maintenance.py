"""Table maintenance, staging files and the writer's failure behaviour, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from innsure.operators import maintenance as mt
from innsure.sources import warehouse as wh
from innsure.sources.files import load_ndjson, read_ndjson, write_chunked, write_ndjson

SCHEMA = "id long, v string, ts timestamp_ntz"


def d(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2020, 10, day, hour)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_failed_write_leaves_old_table_readable(spark, scratch):
    path = f"{scratch}/t"
    old = spark.createDataFrame([(1, "a", d(1)), (2, "b", d(2))], SCHEMA)
    wh.replace_table(mt.partitioned(old, "ts"), path, mt.DAY)
    failing = spark.createDataFrame([(3, "c", d(3)), (4, "d", d(4))], SCHEMA).withColumn(
        "v", F.when(F.col("id") == 4, F.raise_error(F.lit("stop"))).otherwise(F.col("v")))
    with pytest.raises(Exception):
        wh.replace_table(mt.partitioned(failing, "ts"), path, mt.DAY)
    with pytest.raises(Exception):
        mt.refresh_lookback(failing, path, "ts", dt.date(2020, 10, 4), 3)
    assert rows(wh.read_table(spark, path)) == rows(old)
    assert not [p for p in os.listdir(scratch) if p.startswith(".t.")]


def test_empty_model_leaves_table_unchanged(spark, scratch):
    path = f"{scratch}/t"
    old = spark.createDataFrame([(1, "a", d(1))], SCHEMA)
    mt.full_refresh(old, path, "ts")
    assert mt.full_refresh(old.limit(0), path, "ts") is False
    assert rows(wh.read_table(spark, path)) == rows(old)


def test_upsert_is_idempotent_and_never_deletes(spark, scratch):
    path = f"{scratch}/t"
    target = spark.createDataFrame([(1, "a", d(1)), (2, "b", d(1))], SCHEMA)
    mt.upsert(target, path, ["id"], date_column="ts")
    batch = spark.createDataFrame([(2, "B", d(5)), (3, "c", d(5)), (3, "old", d(4))], SCHEMA)
    for _ in range(2):
        mt.upsert(batch, path, ["id"], order="ts", date_column="ts")
        assert rows(wh.read_table(spark, path)) == [(1, "a", d(1)), (2, "B", d(5)), (3, "c", d(5))]


def test_upsert_rejects_null_keys(spark, scratch):
    batch = spark.createDataFrame([(None, "x", d(1))], SCHEMA)
    with pytest.raises(mt.NullKeyError):
        mt.upsert(batch, f"{scratch}/t", ["id"], date_column="ts")


def test_upsert_split_appends_and_replaces(spark, scratch):
    path = f"{scratch}/t"
    wh.replace_table(spark.createDataFrame([(1, "a", d(1)), (2, "b", d(1))], SCHEMA), path)
    batch = spark.createDataFrame([(2, "B", d(2)), (3, "c", d(2))], SCHEMA)
    for _ in range(2):
        mt.upsert_split(batch, path, ["id"], order="ts")
        assert rows(wh.read_table(spark, path)) == [(1, "a", d(1)), (2, "B", d(2)), (3, "c", d(2))]


def test_drop_superseded(spark, scratch):
    path = f"{scratch}/t"
    df = spark.createDataFrame([(1, "x", d(1)), (1, "y", d(2)), (1, "z", None), (2, "w", d(1))], SCHEMA)
    wh.replace_table(mt.partitioned(df, "ts"), path, mt.DAY)
    mt.drop_superseded(spark, path, ["id"], "ts", dt.date(2020, 10, 2))
    assert sorted((r.id, r.v) for r in wh.read_table(spark, path).collect()) == [(1, "y"), (1, "z"), (2, "w")]


def test_delete_range_keeps_null_dates(spark, scratch):
    path = f"{scratch}/t"
    df = spark.createDataFrame([(1, "a", d(1)), (2, "b", d(2)), (3, "c", None), (4, "d", d(4))], SCHEMA)
    wh.replace_table(mt.partitioned(df, "ts"), path, mt.DAY)
    mt.delete_date_range(spark, path, "ts", dt.date(2020, 10, 2), dt.date(2020, 10, 3))
    assert sorted(r.id for r in wh.read_table(spark, path).collect()) == [1, 3, 4]


def test_rolling_refresh_window_edges(spark, scratch):
    # Run date 2020-10-13, lookback 60: the window starts 2020-08-14.
    path = f"{scratch}/t"

    def at(m, day):
        return dt.datetime(2020, m, day, 9)

    stale = spark.createDataFrame([(1, "stale", at(8, 13)), (2, "stale", at(8, 14)), (3, "stale", at(9, 1)),
                                   (4, "stale", None)], SCHEMA)
    wh.replace_table(mt.partitioned(stale, "ts"), path, mt.DAY)
    model = spark.createDataFrame([(1, "new", at(8, 13)), (2, "new", at(8, 14))], SCHEMA)
    mt.refresh_lookback(model, path, "ts", dt.date(2020, 10, 13), 60)
    got = sorted((r.id, r.v) for r in wh.read_table(spark, path).collect())
    assert got == [(1, "stale"), (2, "new"), (4, "stale")]


def test_backfill_skips_null_and_future_dates(spark, scratch):
    path = f"{scratch}/t"
    model = spark.createDataFrame([(1, "a", None), (2, "b", d(13, 23)), (3, "c", d(14))], SCHEMA)
    mt.backfill(model, path, "ts", dt.date(2020, 10, 13))
    assert [r.id for r in wh.read_table(spark, path).collect()] == [2]


def test_refresh_auto_rebuilds_drifted_large_mart(spark, scratch):
    path = f"{scratch}/t"
    wh.replace_table(spark.createDataFrame([(1, d(1))], "id long, ts timestamp_ntz").withColumn(
        mt.DAY, F.to_date("ts")), path, mt.DAY)
    model = spark.createDataFrame([(i, "x", d(1 + i % 5)) for i in range(20)], SCHEMA)
    assert mt.refresh_auto(model, path, "ts", dt.date(2020, 10, 31), threshold=10)[0] == "rolling"
    assert wh.read_table(spark, path).count() == 20
    assert [f.name for f in wh.read_table(spark, path).schema.fields] == ["id", "v", "ts"]


def test_replace_newest_null_safe_keys(spark, scratch):
    path = f"{scratch}/t"
    mt.replace_newest(spark.createDataFrame([(None, "a", d(1)), (1, "b", d(1))], SCHEMA), path, ["id"])
    mt.replace_newest(spark.createDataFrame([(None, "c", d(2))], SCHEMA), path, ["id"])
    got = {r.id: r.v for r in wh.read_table(spark, path).collect()}
    assert got == {None: "c", 1: "b"}


def test_ndjson_round_trip_is_lossless(spark, scratch):
    # Made-up rows with non-ASCII text, a NULL, an embedded newline and microseconds.
    df = spark.createDataFrame([(1, "Đà Sơn\nline two", dt.datetime(2024, 1, 1, 10, 0, 0, 123456)),
                                (2, None, None)], SCHEMA)
    path = f"{scratch}/export"
    write_ndjson(df, path)
    write_ndjson(df, path)
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{path}/*.json"))
    assert "Đà Sơn" in text and '"v":null' in text and text.count("\n") == 2
    back = sorted(read_ndjson(spark, path, df.schema).collect(), key=lambda r: r.id)
    assert [tuple(r) for r in back] == [tuple(r) for r in sorted(df.collect(), key=lambda r: r.id)]


def test_ndjson_load_matches_keys_by_name_and_fails_whole(spark, scratch):
    target = f"{scratch}/target"
    schema = spark.createDataFrame([], SCHEMA).schema
    wh.create_empty_table(spark, schema, target)
    files = f"{scratch}/files"
    os.makedirs(files)
    with open(f"{files}/a.json", "w", encoding="utf-8") as f:
        f.write('{"id": 1, "extra": "x"}\n{"id": 2, "v": "b", "V": "ignored"}\n')
    load_ndjson(spark, files, target)
    assert sorted((r.id, r.v) for r in wh.read_table(spark, target).collect()) == [(1, None), (2, "b")]
    # A made-up staging file whose second line is deliberately broken.
    with open(f"{files}/b.json", "w", encoding="utf-8") as f:
        f.write('{"id": 3}\n{"id": 4, oops\n')
    with pytest.raises(Exception):
        load_ndjson(spark, files, target)
    assert wh.read_table(spark, target).count() == 2


def test_chunked_files_hold_at_most_the_bound(spark, scratch):
    path = f"{scratch}/chunked"
    df = spark.range(0, 25000).coalesce(1)
    write_chunked(df, path, 10000)
    counts = sorted(spark.read.parquet(f).count() for f in glob.glob(f"{path}/**/*.parquet", recursive=True))
    assert counts == [5000, 10000, 10000]
