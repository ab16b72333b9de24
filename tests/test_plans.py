"""Physical plans: pushed filters, pruned columns, no Cartesian products and no Python UDFs."""

from __future__ import annotations

import pytest

from innsure.plans import jobs


def formatted(df) -> str:
    qe = df._jdf.queryExecution()
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return qe.explainString(mode)


def scan_sections(plan: str, table: str) -> list[str]:
    blocks = plan.split("\n\n")
    return [b for b in blocks if f"/{table}.parquet]" in b and "Scan parquet" in b]


@pytest.mark.parametrize("job", [jobs.mart_claims, jobs.mart_master_transaction, jobs.mart_revised,
                                 jobs.claims_payout_view, jobs.mart_grain_report])
def test_marts_have_no_cartesian_products_or_python(spark, sf001, job):
    plan = formatted(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "ArrowEvalPython", "BatchEvalPython"):
        assert bad not in plan


def test_test_traffic_filter_reaches_the_policy_scan(spark, sf001):
    plan = formatted(jobs.mart_master_transaction(spark, sf001))
    scans = scan_sections(plan, "policies")
    assert scans and all("Not(StringContains(transaction_id,TEST))" in s for s in scans)


def test_endorsement_payload_is_never_read_by_the_marts(spark, sf001):
    plan = formatted(jobs.mart_revised(spark, sf001))
    scans = scan_sections(plan, "endorsments")
    assert scans and all("payload" not in s.split("ReadSchema:")[1] for s in scans)
    assert all("IsNotNull(partner_transaction_id)" in s for s in scans)


def test_day_scan_is_a_pushed_range(spark, sf001):
    plan = formatted(jobs.scan_claims_day(spark, sf001))
    scan = scan_sections(plan, "claims")[0]
    assert "GreaterThanOrEqual(updated_at,2024-06-30T00:00)" in scan
    assert "LessThan(updated_at,2024-07-01T00:00)" in scan


def test_newest_row_is_combined_before_the_shuffle(spark, sf001):
    # A partial aggregate below the exchange and a final one above it.
    tree = formatted(jobs.latest_endorsement_per_type(spark, sf001)).split("\n\n")[0]
    lines = [ln for ln in tree.splitlines() if "Aggregate" in ln or "Exchange" in ln]
    kinds = ["Exchange" if "Exchange" in ln else "Aggregate" for ln in lines]
    first_exchange = kinds.index("Exchange")
    assert "Aggregate" in kinds[:first_exchange] and "Aggregate" in kinds[first_exchange + 1:]
