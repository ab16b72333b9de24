"""Reconciliation of model counts against stored tables, on small made-up tables."""

from __future__ import annotations

import datetime as dt

from innsure.operators import maintenance as mt
from innsure.plans.audit import audit_marts, content_differences
from innsure.plans.reconcile import reconcile_counts, write_report
from innsure.sources import warehouse as wh


def test_equal_short_and_missing_tables(spark, scratch):
    five = spark.range(5).toDF("id")
    models = {"equal": five, "short": five, "missing": five}
    stored = {name: f"{scratch}/marts/{name}" for name in models}
    wh.replace_table(spark.range(5).toDF("id"), stored["equal"])
    wh.replace_table(spark.range(4).toDF("id"), stored["short"])
    report = write_report(reconcile_counts(spark, models, stored), f"{scratch}/report")
    rows = {r.tables_source_query: r for r in report.collect()}
    assert (rows["equal"].total_source_query, rows["equal"].total_source_datamart, rows["equal"].condition) == \
        (5, 5, True)
    assert (rows["short"].total_source_datamart, rows["short"].condition) == (4, False)
    assert (rows["missing"].total_source_datamart, rows["missing"].condition) == (None, False)
    assert {r.schemas_source_query for r in rows.values()} == {"query"}
    assert {r.schemas_source_datamart for r in rows.values()} == {"datamart"}


def test_known_totals_skip_the_model_count(spark, scratch):
    model = spark.range(3).toDF("id")
    wh.replace_table(model, f"{scratch}/m")
    report = reconcile_counts(spark, {"m": model}, {"m": f"{scratch}/m"}, known_totals={"m": 3})
    r = report.first()
    assert (r.total_source_query, r.total_source_datamart, r.condition) == (3, 3, True)


def test_content_audit_finds_changed_values_and_reloads_their_days(spark, scratch):
    """Row counts agree on every day but one; repeats and a NULL day count, too."""
    rows = lambda *of: spark.createDataFrame([(i, None if d is None else dt.datetime(2024, 1, d), x) for i, d, x in of], "id long, at timestamp_ntz, value string")
    model = rows((1, 1, "a"), (1, 1, "a"), (2, 2, "b"), (3, 3, None), (4, None, "d"), (5, 5, "e"))
    path = f"{scratch}/m"
    wh.replace_table(mt.partitioned(rows((1, 1, "a"), (9, 1, "a"), (2, 2, "b"), (3, 3, "c"), (4, None, "x"), (6, 6, "f")), "at"), path, mt.DAY)
    audit = lambda: {r.day and r.day.day: tuple(r)[2:] for r in audit_marts(spark, {"m": (model, "at")}, {"m": path}, f"{scratch}/report").collect()}
    assert audit() == {1: (2, 2, 1, 1), 3: (1, 1, 1, 1), None: (1, 1, 1, 1), 5: (1, 0, 1, 0), 6: (0, 1, 0, 1)}
    assert sorted(map(repr, wh.read_table(spark, path).collect())) == sorted(map(repr, model.collect()))
    assert audit() == {}


def test_content_audit_reads_each_side_once(spark, scratch):
    spark.range(9).selectExpr("id", "timestamp_seconds(id) at").write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    found = content_differences(rows, rows.where("id > 1"), "at")
    assert [tuple(r)[1:] for r in found.collect()] == [(9, 7, 2, 0)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2
