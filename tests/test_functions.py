"""Hand-computed cases for the column functions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from innsure.functions.claim_stage import approved_time, claim_stage
from innsure.functions.json_text import BOOKING_DETAIL_PATHS, json_text_fields, parse_json_lenient
from innsure.functions.markers import is_live_transaction
from innsure.functions.money import gross_premium, net_revenue, premium_per_night, to_usd
from innsure.functions.temporal import on_days, parse_exact_seconds, parse_wall_time, truncate_to_second


def test_test_traffic_markers(spark):
    ids = ["TX-1", "TEST-1", "RATES-1", "test-1", "PARTNER-RELEASE-1", None]
    df = spark.createDataFrame([(i,) for i in ids], "t string")
    kept = [r.t for r in df.where(is_live_transaction("t")).collect()]
    assert sorted(kept) == ["TX-1", "test-1"]


@pytest.mark.parametrize("status,note,stage", [
    ("REQUEST_DOCUMENT", "PLATFORM INSURER", "PLATFORM PROCESS"),
    ("REQUEST_DOCUMENT", "INSURER", "INSURANCE PROCESS"),
    ("REQUEST_DOCUMENT", None, "REQUEST_DOCUMENT"),
    ("INSURANCE_REJECTED", None, "5.REJECTED"),
    ("REJECTED_BY_PLATFORM", "PLATFORM", "5.REJECTED"),
    ("INITIATED", None, "1.INITIATED"),
    ("INSURANCE_APPROVED", None, "3.INSURER APPROVED"),
    ("PLATFORM_APPROVED", None, "2.PLATFORM VERIFIED"),
    ("PAID", "PLATFORM", "4.PAID"),
    ("ON_HOLD", None, "ON_HOLD"),
    ("paid", None, "paid"),
    (None, "PLATFORM", None),
])
def test_claim_stage_rules(spark, status, note, stage):
    df = spark.createDataFrame([(status, note)], "status string, note string")
    assert df.select(claim_stage().alias("s")).first().s == stage


def test_approved_time_only_while_approved(spark):
    t = dt.datetime(2024, 1, 2, 3, 4, 5)
    df = spark.createDataFrame([("3.INSURER APPROVED", t), ("4.PAID", t)], "stage string, ts timestamp_ntz")
    assert [r.a for r in df.select(approved_time("stage", "ts").alias("a")).collect()] == [t, None]


def test_premium_revenue_and_usd(spark):
    df = spark.createDataFrame([(7000.0, 2, 3)], "price double, room int, days int")
    r = df.select(premium_per_night("price", "room").alias("night"),
                  gross_premium("price", "room", "days").alias("total")).first()
    assert (r.night, r.total) == (14000.0, 42000.0)
    assert df.select(net_revenue(gross_premium("price", "room", "days")).alias("n")).first().n == pytest.approx(4200.0)


@pytest.mark.parametrize("country,with_rate,expected", [
    (96, True, 3.0), (217, True, 1.806), (160, True, 840.0), (8, True, 1350.0), (999, True, 0.0),
    (96, False, None), (217, False, 1.806), (160, False, None), (8, False, None), (999, False, 0.0),
    (None, True, 0.0),
])
def test_usd_conversion(spark, country, with_rate, expected):
    rates = (14000.0, 280.0, 450.0) if with_rate else (None, None, None)
    df = spark.createDataFrame([(42000.0, country, *rates)], "x double, c int, usd double, php double, thb double")
    got = df.select(to_usd("x", "c").alias("v")).first().v
    assert got == (None if expected is None else pytest.approx(expected))


def test_usd_zero_rate_gives_null(spark):
    df = spark.createDataFrame([(42000.0, 96, 0.0, 280.0, 450.0)], "x double, c int, usd double, php double, thb double")
    assert df.select(to_usd("x", "c").alias("v")).first().v is None


def test_unknown_country_converts_to_zero_even_without_amount(spark):
    df = spark.createDataFrame([(None, 5, 14000.0, 280.0, 450.0)], "x double, c int, usd double, php double, thb double")
    assert df.select(to_usd("x", "c").alias("v")).first().v == 0.0


def test_booking_detail_fields(spark):
    # Made-up booking details, the last one deliberately cut off mid-document.
    docs = [
        ('{"rooms": {"count": 2, "passengerCount": {"adult": 3}}, "totalBookingPrice": 12500000.5, '
         '"category": "Hotel", "city": "Hu\\u1ebf"}',),
        ('{"rooms": {"count": 1}, "totalBookingPrice": 3405050.0, "city": null}',),
        ("{}",), (None,), ('{"rooms": {"count": 1, "pass',),
    ]
    df = spark.createDataFrame(docs, "details string").select(parse_json_lenient("details").alias("d"))
    rows = [tuple(r) for r in df.select(*json_text_fields("d", BOOKING_DETAIL_PATHS)).collect()]
    assert rows[0] == ("2", "3", "12500000.5", "Hotel", "Huế")
    assert rows[1] == ("1", None, "3405050.0", None, None)
    assert rows[2] == rows[3] == rows[4] == (None,) * 5


def test_day_range_is_inclusive_and_null_safe(spark):
    ts = [dt.datetime(2024, 6, 30, 23, 59, 59, 999999), dt.datetime(2024, 7, 1), dt.datetime(2024, 5, 1), None]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    kept = df.where(on_days("t", "2024-05-01", "2024-06-30")).count()
    assert kept == 2


def test_truncate_to_second(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 0, 5, 999999),), (None,)], "t timestamp_ntz")
    got = [r.s for r in df.select(truncate_to_second("t").alias("s")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 10, 0, 5), None]


@pytest.mark.parametrize("text,exact,wall", [
    ("2024-06-30 10:11:12", dt.datetime(2024, 6, 30, 10, 11, 12), dt.datetime(2024, 6, 30, 10, 11, 12)),
    ("2024-06-30T10:11:12Z", None, dt.datetime(2024, 6, 30, 10, 11, 12)),
    ("2024-06-30 10:11:12.250000", None, dt.datetime(2024, 6, 30, 10, 11, 12, 250000)),
    (" 2024-06-30 10:11:12", None, None),
    ("2024-02-30 10:11:12", None, None),
    ("None", None, None), ("NONE", None, None), ("NaT", None, None), ("nan", None, None), ("", None, None),
    (None, None, None),
])
def test_timestamp_text_parsing(spark, text, exact, wall):
    df = spark.createDataFrame([(text,)], "t string")
    r = df.select(parse_exact_seconds("t").alias("e"), parse_wall_time("t").alias("w")).first()
    assert (r.e, r.w) == (exact, wall)


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("x", None)], "status string, note string").select(
        claim_stage().alias("s"), F.lit(1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_json_with_text_behind_it_is_invalid(spark):
    # Made-up documents, some damaged on purpose.
    texts = ['{"city":"a"}', '{"city":"a"}xyz', '{"city":"a"} ', '{"city":"a"},1', '{"city":"a"},"b":1', "{", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_json_lenient("t").isNotNull().alias("ok"))
    assert [r.ok for r in df.collect()] == [True, False, True, False, False, False, False, False]


def test_exact_times_have_no_newline_behind_them(spark):
    df = spark.createDataFrame([("2024-01-02 03:04:05",), ("2024-01-02 03:04:05\n",)], "t string")
    assert [r[0] is not None for r in df.select(parse_exact_seconds("t")).collect()] == [True, False]


def test_repeated_json_keys_take_the_last_value_where_the_session_allows_them(spark):
    df = spark.createDataFrame([('{"city": "a", "city": "b", "totalBookingPrice": 45000000.0}',)], "details string")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    try:
        row = df.select(parse_json_lenient("details").alias("d")).select(*json_text_fields("d")).first()
    finally:
        spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    assert (row.city, row.total_booking_price) == ("b", "45000000.0")
