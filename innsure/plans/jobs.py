"""Job entry points: each takes a Spark session and the folder of source tables.

These are the jobs a scheduler runs. Each reads the sources with their
declared schemas and returns a DataFrame: the job's result for read-only
jobs, or, for jobs that write, the written table as stored. Written tables
go to a fresh run folder under the session's shared checkpoint folder (see
:mod:`innsure.workspace`) unless a warehouse folder is given.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsure.functions.temporal import as_date, parse_exact_seconds, wall_time
from innsure.operators import maintenance as mt
from innsure.operators.aggregates import approx_distinct, first_date, labelled_count, row_count, union_all
from innsure.operators.conform import (date_spine, exclude_patterns, filter_date_range, format_temporals,
                                       mask_sensitive, null_sentinels, stamp_run_date)
from innsure.plans import closing, marts, views
from innsure.plans.build import build_marts, mart_path
from innsure.plans.claim_changes import build_claim_rows, refresh_changed_claims
from innsure.plans.replication import (REPLICATION_SPECS, replay_days, replica_path, replicate_all,
                                       replicate_table)
from innsure.plans.settlement import insurer_loss_ratio as settlement_months
from innsure.plans.sql_marts import SqlMart, refresh_sql_mart
from innsure.sources import warehouse as wh
from innsure.sources.files import read_ndjson, write_chunked, write_ndjson
from innsure.sources.scans import catalog_columns, probe_nonempty, scan_table_day
from innsure.sources.tables import SOURCE_SCHEMAS, SOURCE_TABLES, SourceTables, read_source, source_path
from innsure.streaming import replicas as streams
from innsure.workspace import new_run_dir

LOG = logging.getLogger(__name__)

# Defaults of the scheduled jobs: the run date, the reporting period of the
# date-range report and the rolling refresh's lookback.
DEFAULT_RUN_DATE = dt.date(2024, 6, 30)
DEFAULT_MART_RUN_DATE = dt.date(2024, 12, 31)
DEFAULT_PERIOD = (dt.date(2024, 5, 1), dt.date(2024, 6, 30))


def _src(spark: SparkSession, root: str) -> SourceTables:
    return SourceTables(spark, root)


def _warehouse(spark: SparkSession, warehouse: str | None, label: str) -> str:
    return warehouse or new_run_dir(spark, label)


def _live_model(spark: SparkSession, root: str) -> DataFrame:
    """The policy model the refresh jobs maintain: live (non-test) policies."""
    return views.live_policies(read_source(spark, root, "policies"))


# ---------------------------------------------------------------- conformance

def exclude_test_transactions(spark: SparkSession, root: str) -> DataFrame:
    return exclude_patterns(read_source(spark, root, "policies"))


def filter_policies_by_period(spark: SparkSession, root: str, start: dt.date = DEFAULT_PERIOD[0],
                              end: dt.date = DEFAULT_PERIOD[1]) -> DataFrame:
    return filter_date_range(read_source(spark, root, "policies"), "created_at", start, end)


def stamp_claims_run_date(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    return stamp_run_date(read_source(spark, root, "claims"), run_date)


def mask_payment_secrets(spark: SparkSession, root: str) -> DataFrame:
    return mask_sensitive(read_source(spark, root, "claim_payment_amounts"))


def endorsement_null_sentinels(spark: SparkSession, root: str) -> DataFrame:
    return null_sentinels(read_source(spark, root, "endorsments"))


def parse_endorsement_times(spark: SparkSession, root: str) -> DataFrame:
    e = read_source(spark, root, "endorsments")
    return e.select("id", "endorsment_time", parse_exact_seconds("endorsment_time").alias("endorsed_at"))


def policies_to_seconds(spark: SparkSession, root: str) -> DataFrame:
    return format_temporals(read_source(spark, root, "policies"))


# ---------------------------------------------------------------- marts and views

def mart_claims(spark: SparkSession, root: str) -> DataFrame:
    return marts.mart_claims(_src(spark, root))


def mart_master_transaction(spark: SparkSession, root: str) -> DataFrame:
    return marts.mart_master_transaction(_src(spark, root))


def mart_revised(spark: SparkSession, root: str) -> DataFrame:
    return marts.mart_revised(_src(spark, root))


def current_claims(spark: SparkSession, root: str) -> DataFrame:
    return views.current_claims(read_source(spark, root, "claims"))


def claim_history_stages(spark: SparkSession, root: str) -> DataFrame:
    return views.claim_history_stages(read_source(spark, root, "claim_histories"))


def latest_claim_stage(spark: SparkSession, root: str) -> DataFrame:
    return views.latest_claim_stage(read_source(spark, root, "claim_histories"))


def claim_approved_time(spark: SparkSession, root: str) -> DataFrame:
    return views.claim_approved_time(read_source(spark, root, "claim_histories"))


def latest_endorsement_per_type(spark: SparkSession, root: str) -> DataFrame:
    return views.latest_endorsement_per_type(read_source(spark, root, "endorsments"))


def policy_latest_endorsements(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return views.policy_latest_endorsements(s.policies, s.endorsments)


def booking_details(spark: SparkSession, root: str) -> DataFrame:
    return views.booking_details(read_source(spark, root, "bookings"))


def quarantine_bad_details(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store bookings whose details are not valid JSON in their own table; return it as stored.

    The number of quarantined rows is logged. The table holds those of the last run
    only, so it is empty once all rows are valid.
    """
    bad = views.quarantine_bad_details(read_source(spark, root, "bookings"))
    path = f"{_warehouse(spark, warehouse, 'quarantine')}/quarantine/bookings_bad_details"
    wh.replace_table(bad, path, allow_empty=True)
    stored = wh.read_table(spark, path)
    LOG.warning("%d bookings have details that are not valid JSON: %s", stored.count(), path)
    return stored


def gross_premium(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return views.gross_premium_lines(s.policies, s.products_policies, s.bookings)


def net_revenue(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return views.net_revenue_lines(s.policies, s.products_policies, s.bookings)


def convert_to_usd(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return views.usd_lines(s.policies, s.products_policies, s.bookings, s.fx_rates)


def policy_rate_of_day(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return views.policy_rate_of_day(s.policies, s.fx_rates)


def policy_lookup_names(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return views.policy_lookup_names(s.policies, s.bookings, s.lookups)


def policy_fanout_rows(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return views.policy_fanout_rows(s.policies, s.products_policies, s.covered_users)


def policies_with_claims(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return views.policies_with_claims(s.policies, s.claims)


def claims_payout_view(spark: SparkSession, root: str) -> DataFrame:
    return views.claims_payout_view(_src(spark, root))


def insurer_loss_ratio(spark: SparkSession, root: str) -> DataFrame:
    return settlement_months(_src(spark, root))


def earned_premium_by_month(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Premium spread over the nights of each stay, by insurer, country, month of sale and of stay.

    Lines without a premium, a start date or at least one day earn nothing; they are stored
    in a table of their own, and their number is logged.
    """
    lines = closing.night_lines(_src(spark, root))
    path = f"{_warehouse(spark, warehouse, 'closing')}/quarantine/lines_without_nights"
    wh.replace_table(lines.where("not earnable").drop("earnable"), path, allow_empty=True)
    LOG.warning("%d product lines earn no premium: %s", wh.read_table(spark, path).count(), path)
    return closing.earned_premium_by_month(lines)


def claims_at_month_end(spark: SparkSession, root: str) -> DataFrame:
    return closing.claims_at_month_end(_src(spark, root))


#: A mart as a user writes it: policies with their booking's country and amount.
ISSUED_POLICIES = SqlMart("issued_policies", """
    select p.id as policy_id, p.created_at as policy_time, p.status, b.country_id, b.amount
    from policies p left join bookings b on b.id = p.booking_id
    where p.created_at < :until
""", "policy_time")


def sql_text_mart(spark: SparkSession, root: str, warehouse: str | None = None, mart: SqlMart = ISSUED_POLICIES) -> DataFrame:
    """Build a mart from its SQL text at the end of May 2024, refresh May and June a month
    later, and return it as stored. Each run stores a report of row counts."""
    store = _warehouse(spark, warehouse, "sql-mart")
    for run_date in (dt.date(2024, 5, 31), dt.date(2024, 6, 30)):
        until = dt.datetime.combine(run_date + dt.timedelta(days=1), dt.time())
        refresh_sql_mart(spark, root, store, mart, run_date, (run_date - dt.date(2024, 5, 1)).days, {"until": until})
    return wh.read_table(spark, mart_path(store, mart.name))


#: The same mart before and after its user asks for other columns.
POLICY_CODES = SqlMart("policy_status", """
    select id as policy_id, created_at as policy_time, status, code from policies where created_at < :until
""", "policy_time")
POLICY_COUNTRIES = SqlMart("policy_status", """
    select p.id as policy_id, p.created_at as policy_time, p.status, b.country_id, :run_date as sent_time
    from policies p left join bookings b on b.id = p.booking_id
    where p.created_at < :until
""", "policy_time")


def changed_sql_mart(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """A mart whose SELECT changes between its runs at the ends of May and June 2024: June's run
    builds it anew with all history, July's replaces June and July only."""
    store = _warehouse(spark, warehouse, "changed-sql-mart")
    for mart, run_date in ((POLICY_CODES, dt.date(2024, 5, 31)), (POLICY_COUNTRIES, dt.date(2024, 6, 30)), (POLICY_COUNTRIES, dt.date(2024, 7, 31))):
        until = dt.datetime.combine(run_date + dt.timedelta(days=1), dt.time())
        refresh_sql_mart(spark, root, store, mart, run_date, values={"until": until, "run_date": run_date})
    return wh.read_table(spark, mart_path(store, POLICY_COUNTRIES.name))


def refresh_claims_by_change(spark: SparkSession, root: str, warehouse: str | None = None,
                             run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Bring the stored claim rows up to the end of the run date, computing only claims with a
    change that day. Without stored rows, those of the day's beginning are built first."""
    path = mart_path(_warehouse(spark, warehouse, "claim-changes"), "claim_rows")
    if not wh.table_exists(spark, path):
        build_claim_rows(_src(spark, root), path, run_date)
    refresh_changed_claims(_src(spark, root), path, run_date)
    return wh.read_table(spark, path)


def mart_grain_report(spark: SparkSession, root: str) -> DataFrame:
    return views.mart_grain_report(_src(spark, root))


# ---------------------------------------------------------------- counts and probes

def model_row_count(spark: SparkSession, root: str) -> DataFrame:
    return row_count(_live_model(spark, root))


def model_first_date(spark: SparkSession, root: str) -> DataFrame:
    return first_date(_live_model(spark, root), "created_at")


def labelled_source_counts(spark: SparkSession, root: str) -> DataFrame:
    return union_all([labelled_count(read_source(spark, root, t), "source", t) for t in SOURCE_TABLES])


def approx_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    return union_all([
        approx_distinct(read_source(spark, root, "claims"), "claims", "id"),
        approx_distinct(read_source(spark, root, "endorsments"), "endorsments", "partner_transaction_id"),
        approx_distinct(read_source(spark, root, "transaction_histories"), "transaction_histories",
                        "partner_transaction_id"),
    ])


def probe_sources(spark: SparkSession, root: str) -> DataFrame:
    sources = {t: read_source(spark, root, t) for t in SOURCE_TABLES}
    sources["policies_2030"] = read_source(spark, root, "policies").where(
        F.col("booking_date") >= wall_time(dt.date(2030, 1, 1)))
    return probe_nonempty(sources)


def scan_claims_day(spark: SparkSession, root: str, day: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    return scan_table_day(read_source(spark, root, "claims"), "updated_at", day)


def scan_bookings_catalog(spark: SparkSession, root: str, table: str = "bookings") -> DataFrame:
    """Columns of a stored source table; an absent table gives no rows."""
    fs = wh.HadoopFS(spark, root)
    schema = spark.read.parquet(source_path(root, table)).schema if fs.exists(source_path(root, table)) else None
    return catalog_columns(spark, schema)


def refresh_date_spine(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE,
                       lookback_days: int = mt.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Days a rolling refresh reloads: max(first date, run date - lookback) through the run date."""
    d = as_date(run_date)
    first = first_date(_live_model(spark, root), "created_at")
    start = F.greatest(F.coalesce(F.col("first_date"), F.lit(d)), F.lit(d - dt.timedelta(days=lookback_days)))
    return date_spine(first, start, F.lit(d))


# ---------------------------------------------------------------- exports

def export_bookings_ndjson(spark: SparkSession, root: str, export_dir: str | None = None) -> DataFrame:
    """Export bookings as JSON lines (replacing a previous export) and read the export back."""
    path = export_dir or f"{new_run_dir(spark, 'export')}/bookings_ndjson"
    write_ndjson(read_source(spark, root, "bookings"), path)
    return read_ndjson(spark, path, SOURCE_SCHEMAS["bookings"])


def write_claims_chunked(spark: SparkSession, root: str, warehouse: str | None = None,
                         rows_per_file: int = 10_000) -> DataFrame:
    path = f"{_warehouse(spark, warehouse, 'chunked')}/claims_chunked"
    write_chunked(read_source(spark, root, "claims"), path, rows_per_file)
    return wh.read_table(spark, path)


# ---------------------------------------------------------------- refresh and replication

def backfill_policy_mart(spark: SparkSession, root: str, warehouse: str | None = None,
                         run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Rebuild the day-partitioned policy mart from its first date through the run date."""
    path = f"{_warehouse(spark, warehouse, 'backfill')}/marts/policies"
    mt.backfill(_live_model(spark, root), path, "created_at", run_date)
    return wh.read_table(spark, path)


def build_all_marts(spark: SparkSession, root: str, warehouse: str | None = None,
                    run_date: dt.date = DEFAULT_MART_RUN_DATE) -> DataFrame:
    """Materialise the three marts by their refresh strategy and return the reconciliation report."""
    return build_marts(spark, root, _warehouse(spark, warehouse, "marts"), run_date)


def replicate_payments_full(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Full reload of the claim payouts replica, conformed and masked."""
    wh_root = _warehouse(spark, warehouse, "replicas")
    spec = next(s for s in REPLICATION_SPECS if s.table == "claim_payment_amounts")
    full = type(spec)(spec.table, None, spec.keys)
    replicate_table(spark, root, wh_root, full, DEFAULT_RUN_DATE)
    return wh.read_table(spark, replica_path(wh_root, spec.table))


def replicate_run_all(spark: SparkSession, root: str, warehouse: str | None = None,
                      run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    return replicate_all(spark, root, _warehouse(spark, warehouse, "replicas"), run_date)


def replay_daily_increments(spark: SparkSession, root: str, warehouse: str | None = None,
                            first_day: dt.date = dt.date(2023, 1, 1),
                            last_day: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Catch up the claims replica after a stop: apply each missed day's increment in order,
    each merge written before the next starts."""
    wh_root = _warehouse(spark, warehouse, "replay")
    spec = next(s for s in REPLICATION_SPECS if s.table == "claims")
    replay_days(read_source(spark, root, "claims"), replica_path(wh_root, "claims"), spec, first_day, last_day)
    return wh.read_table(spark, replica_path(wh_root, "claims"))


# ---------------------------------------------------------------- streaming

def _stream_dirs(spark: SparkSession, warehouse: str | None, label: str) -> tuple[str, str]:
    """Where a stream keeps its replica and its progress. With the same `warehouse`, the next
    run reads only files that are new."""
    run = f"{warehouse.rstrip('/')}/streams/{label}" if warehouse else new_run_dir(spark, label)
    return f"{run}/replica", f"{run}/checkpoint"


def stream_claim_versions_upsert(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    replica, ck = _stream_dirs(spark, warehouse, "stream-claims")
    streams.claim_versions_replica(spark, root, replica, ck)
    return streams.read_replica(spark, replica)


def stream_latest_claim_stage(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    replica, ck = _stream_dirs(spark, warehouse, "stream-claim-stage")
    streams.latest_claim_stage_replica(spark, root, replica, ck)
    return streams.read_replica(spark, replica)


def stream_latest_endorsements(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    replica, ck = _stream_dirs(spark, warehouse, "stream-endorsements")
    streams.latest_endorsements_replica(spark, root, replica, ck)
    return streams.read_replica(spark, replica)


def stream_dedupe_claim_versions(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, warehouse, "stream-dedupe")
    streams.dedupe_claim_versions(spark, root, out, ck)
    return streams.read_file_sink(spark, out, "claims")


def stream_policy_day_replica(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, warehouse, "stream-policies")
    streams.policy_day_replica(spark, root, out, ck)
    return streams.read_file_sink(spark, out, "policies")
