"""Hand-computed cases for conformance, newest-row, join and aggregate operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsure.operators import maintenance as mt
from innsure.operators.aggregates import approx_distinct, first_date, labelled_count, row_count, union_all
from innsure.operators.conform import (conform_by_name, conform_source_types, date_spine, mask_sensitive,
                                       name_rule_type, null_sentinels, warehouse_type)
from innsure.operators.relational import _dealt, existing_rows, join_fanout, large_keys, latest_per_key, new_rows, pack_children, unpack_children

T10 = dt.datetime(2024, 1, 1, 10)
T11 = dt.datetime(2024, 1, 1, 11)


def test_latest_per_key_ties_and_null_first(spark):
    rows = [(1, 7, T10), (2, 7, T11), (3, 7, T11)]
    df = spark.createDataFrame(rows, "id long, k long, ts timestamp_ntz")
    assert latest_per_key(df, ["k"], "ts", "id").first().id == 3
    with_null = df.unionByName(spark.createDataFrame([(4, 7, None)], "id long, k long, ts timestamp_ntz"))
    assert latest_per_key(with_null, ["k"], "ts", "id").first().id == 4


def test_latest_per_key_keeps_null_key_groups_and_columns(spark):
    df = spark.createDataFrame([(1, None, T10), (2, None, T11), (3, "a", T10)], "id long, k string, ts timestamp_ntz")
    out = latest_per_key(df, ["k"], "ts", "id")
    assert out.columns == ["id", "k", "ts"]
    assert sorted(r.id for r in out.collect()) == [2, 3]


def test_latest_per_key_hot_key_is_combined_before_the_shuffle(spark):
    # One key holds almost every row: the plan must aggregate partially before exchanging.
    df = spark.range(0, 20000).select(F.when(F.col("id") < 19000, F.lit(1)).otherwise(F.col("id")).alias("k"),
                                      F.col("id"), F.col("id").cast("timestamp").cast("timestamp_ntz").alias("ts"))
    out = latest_per_key(df, ["k"], "ts", "id")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Aggregate") >= 2
    assert out.where("k = 1").first().id == 18999


def test_batch_split_by_existing_keys(spark):
    batch = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c")], "id long, v string")
    target = spark.createDataFrame([(1,), (3,), (9,)], "id long")
    old = existing_rows(batch, target, ["id"])
    new = new_rows(batch, target, ["id"])
    assert sorted(r.id for r in old.collect()) == [1, 1, 3]
    assert [r.id for r in new.collect()] == [2]


def test_mask_sensitive_keeps_types_and_temporal_columns(spark):
    schema = "password_hash string, bank_account_number string, Password string, password_changed_at timestamp_ntz, name string"
    df = spark.createDataFrame([("h", "123", "p", T10, "n")], schema)
    out = mask_sensitive(df)
    assert out.schema == df.schema
    assert tuple(out.first()) == (None, None, None, T10, "n")


def test_source_type_mapping():
    assert [warehouse_type(t) for t in ("enum", "varchar(255)", "tinyint(1)", "longtext", "datetime", "double",
                                        "bool", "decimal(10,2)", "json", "int", "date", "bigint")] == \
        ["string", "string", "int", "string", "timestamp_ntz", "double", "boolean", "double", "string", "int",
         "date", "bigint"]


def test_conform_source_types_casts(spark):
    df = spark.createDataFrame([("1", "2024-01-01 10:00:00", "1.50")], "room string, created_at string, amount string")
    out = conform_source_types(df, {"room": "tinyint", "created_at": "datetime", "amount": "decimal(10,2)"})
    assert [f.dataType for f in out.schema.fields] == [T.IntegerType(), T.TimestampNTZType(), T.DoubleType()]


def test_name_rules():
    s = T.StringType()
    assert [name_rule_type(n, s) for n in ("start_date", "payment_time", "datetime_x", "timezone", "updated_at")] == \
        ["date", "timestamp_ntz", "timestamp_ntz", "string", "date"]
    assert name_rule_type("lifetime_value", T.DoubleType(), {"lifetime_value": "double"}) == "double"


def test_conform_by_name_reads_text_times(spark):
    df = spark.createDataFrame([("2024-06-30T10:00:00Z", T11, "UTC"), ("NaT", None, "UTC")],
                               "endorse_time string, updated_at timestamp_ntz, timezone string")
    out = conform_by_name(df).collect()
    assert tuple(out[0]) == (dt.datetime(2024, 6, 30, 10), dt.date(2024, 1, 1), "UTC")
    assert tuple(out[1]) == (None, None, "UTC")


def test_null_sentinels_exact_match(spark):
    df = spark.createDataFrame([("None", "None"), ("nan", "x"), ("NaT", "x"), ("NONE", "x"), ("", "x")],
                               "end_date string, note string")
    out = [tuple(r) for r in null_sentinels(df).collect()]
    assert out == [(None, "None"), (None, "x"), (None, "x"), ("NONE", "x"), ("", "x")]


def test_date_spine_bounds(spark):
    one = spark.range(1)
    days = date_spine(one, F.lit(dt.date(2020, 8, 14)), F.lit(dt.date(2020, 10, 13))).collect()
    assert len(days) == 61 and days[0].day == dt.date(2020, 8, 14)
    assert date_spine(one, F.lit(dt.date(2020, 10, 14)), F.lit(dt.date(2020, 10, 13))).count() == 0


def test_counts_and_first_date(spark):
    df = spark.createDataFrame([(T10,), (T10,), (None,)], "ts timestamp_ntz")
    assert row_count(df).first().total == 3
    assert first_date(df, "ts").first().first_date == dt.date(2024, 1, 1)
    assert first_date(df.where("ts is null"), "ts").first().first_date is None
    stacked = union_all([labelled_count(df, "query", "a"), labelled_count(df, "query", "a")])
    assert [tuple(r) for r in stacked.collect()] == [("query", "a", 3), ("query", "a", 3)]


def test_approx_distinct_within_two_percent(spark):
    df = spark.range(0, 50000).select((F.col("id") % 20000).alias("k"))
    est = approx_distinct(df, "t", "k").first().approx_distinct
    assert abs(est - 20000) / 20000 <= 0.02


def test_schema_drift_rules():
    base = T.StructType([T.StructField("id", T.LongType()), T.StructField("room", T.IntegerType())])
    assert not mt.schema_drifted(base, T.StructType(list(reversed(base.fields))))
    assert not mt.schema_drifted(base, T.StructType([base.fields[0], T.StructField("Room", T.IntegerType())]))
    assert mt.schema_drifted(base, T.StructType([base.fields[0]]))
    assert mt.schema_drifted(base, T.StructType([base.fields[0], T.StructField("room", T.LongType())]))
    assert mt.schema_drifted(base, None)


def test_choose_strategy_thresholds():
    assert [mt.choose_strategy(n, 10) for n in (0, 9, 10, 11)] == ["skip", "full", "full", "rolling"]


def _fanout_case(spark):
    # Made-up rows: key 1 is hot in the first child and missing from the second;
    # key 2 is ordinary; key 3 has no children; a NULL key on both sides.
    parent = spark.createDataFrame([(1, "p1"), (1, "p1b"), (2, "p2"), (3, "p3"), (None, "pn")],
                                   "k long, p string")
    lines = spark.createDataFrame([(1, i % 7) for i in range(300)] + [(2, 1), (2, 1), (None, 9)],
                                  "k long, line long")
    users = spark.createDataFrame([(2, "u1"), (2, "u2"), (3, None)], "k long, user string")
    return parent, [lines, users]


def _rows(df):
    return sorted(tuple(r) for r in df.fillna(-1).fillna("-").collect())


@pytest.mark.parametrize("bounded", [[], [1]])
@pytest.mark.parametrize("part_rows", [2, 7, 50, 10_000, None])
def test_fanout_equals_plain_left_joins_however_keys_are_cut(spark, part_rows, bounded):
    parent, children = _fanout_case(spark)
    expected = _rows(parent.join(children[0], "k", "left").join(children[1], "k", "left"))
    joined = join_fanout(parent, children, "k", part_rows=part_rows, bounded=bounded)
    assert joined.columns == ["k", "p", "line", "user"]
    assert _rows(joined) == expected


def test_fanout_deals_a_large_key_to_several_tasks(spark):
    # Made-up rows: one key has 2,000 rows in each child, all equal in the second.
    parent = spark.createDataFrame([(1,), (2,)], "k long")
    left = spark.range(2_000).select(F.lit(1).cast("long").alias("k"), "id")
    right = spark.range(2_000).select(F.lit(1).cast("long").alias("k"), F.lit("same").alias("user"))
    cells = _dealt(left, 1, large_keys([parent, left, right], "k", 40_000), "k").groupBy("_cell").count().collect()
    assert len(cells) >= 100 and max(r["count"] for r in cells) < 2_000 / 5
    joined = join_fanout(parent, [left, right], "k", part_rows=40_000)
    assert joined.groupBy("k").count().sort("k").collect() == [(1, 4_000_000), (2, 1)]
    assert joined.where("k = 1").groupBy("id").count().where("count <> 2000").isEmpty()


def test_packed_children_of_null_repeated_and_missing_keys(spark):
    parent = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "k long, name string")
    left = spark.createDataFrame([(1, 10), (1, 10), (1, None), (None, 12), (3, 13)], "k long, x long")
    right = spark.createDataFrame([(2, "r", T10)], "k long, y string, at timestamp_ntz")
    packed = pack_children(parent, {"left": left, "right": right}, "k")
    found = sorted(packed.select("name", "n_left", "n_right", F.col("left").isNull(), F.col("right").isNull()).collect())
    assert [tuple(r) for r in found] == [
        ("a", 3, None, False, True), ("a", 3, None, False, True), ("b", None, 1, True, False), ("c", None, None, True, True)]
    rows = unpack_children(packed.drop("n_left", "n_right"), ["left", "right"])
    expected = join_fanout(parent, [left, right], "k", part_rows=None)
    assert rows.columns == expected.columns and rows.exceptAll(expected).isEmpty() and expected.exceptAll(rows).isEmpty()


def test_all_children_are_packed_by_one_grouping_and_one_join(spark):
    parent = spark.createDataFrame([(1,), (2,)], "k long")
    children = {name: spark.createDataFrame([(1, 5), (None, 6)], "k long, x long") for name in ("left", "middle", "right")}
    plan = pack_children(parent, children, "k")._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("Join"), plan.count("Aggregate"), plan.count("RepartitionByExpression")) == (1, 1, 1)
    # Each child's rows without a key are left out before the shuffle.
    assert plan[plan.index("RepartitionByExpression"):].count("Filter isnotnull(k") == 3
