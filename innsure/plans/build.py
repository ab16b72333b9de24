"""Materialise every configured mart for a run date, then reconcile them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from innsure.operators import maintenance as mt
from innsure.plans.marts import MART_SPECS, MartSpec, mart_models
from innsure.plans.reconcile import reconcile_counts, write_report
from innsure.sources.tables import SourceTables
from innsure.sources.warehouse import HadoopFS
from innsure.workspace import new_run_dir


def mart_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/marts/{name}"


def build_marts(spark: SparkSession, source: str | SourceTables, warehouse: str, run_date: dt.date | str,
                specs: Sequence[MartSpec] = MART_SPECS,
                threshold: int = mt.DEFAULT_FULL_REFRESH_MAX_ROWS,
                lookback_days: int = mt.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Refresh each mart by its size (skip, full or rolling; see
    :func:`innsure.operators.maintenance.refresh_auto`), each stored partitioned by the
    day of its refresh column, then store and return the count reconciliation report.

    The marts refresh concurrently, as independent Spark jobs. Their models share one pass over
    the sources (see :func:`innsure.plans.marts.mart_models`), and are made only for the days to refresh.
    """
    packed = new_run_dir(spark, "packed-policies")
    try:
        models = mart_models(SourceTables.of(spark, source), specs, packed, days=lambda spec, schema, rows: mt.days_to_refresh(
            spark, schema, mart_path(warehouse, spec.name), run_date, rows, threshold, lookback_days))

        def refresh(spec: MartSpec) -> tuple[str, int]:
            model = models[spec.name]
            return mt.refresh_auto(model.by_day, mart_path(warehouse, spec.name), spec.refresh_column, run_date,
                                   threshold, lookback_days, model.total, model.rebalance)

        # The marts are independent tables: their jobs are submitted together.
        with ThreadPoolExecutor(max_workers=max(1, len(specs))) as pool:
            outcomes = dict(zip([s.name for s in specs], pool.map(refresh, specs)))
        known = {name: rows for name, (_, rows) in outcomes.items()}
        report = reconcile_counts(spark, {name: m.rows for name, m in models.items()},
                                  {s.name: mart_path(warehouse, s.name) for s in specs}, known)
        return write_report(report, f"{warehouse.rstrip('/')}/reports/mart_reconciliation")
    finally:
        HadoopFS(spark, packed).delete_own(packed)
