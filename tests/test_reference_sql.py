"""Each read-only job against its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from conftest import duck
from innsure.plans import jobs
from innsure.plans.reference_sql import query

# Job of each reference SQL file.
JOBS = {
    "exclude_test_transactions": jobs.exclude_test_transactions,
    "filter_date_range": jobs.filter_policies_by_period,
    "stamp_run_date": jobs.stamp_claims_run_date,
    "mask_sensitive_columns": jobs.mask_payment_secrets,
    "null_date_sentinels": jobs.endorsement_null_sentinels,
    "parse_endorsement_times": jobs.parse_endorsement_times,
    "truncate_to_seconds": jobs.policies_to_seconds,
    "current_claims": jobs.current_claims,
    "map_claim_stage": jobs.claim_history_stages,
    "latest_claim_stage": jobs.latest_claim_stage,
    "claim_approved_time": jobs.claim_approved_time,
    "latest_endorsement_per_type": jobs.latest_endorsement_per_type,
    "policy_latest_endorsements": jobs.policy_latest_endorsements,
    "extract_booking_details": jobs.booking_details,
    "quarantine_bad_details": jobs.quarantine_bad_details,
    "gross_premium": jobs.gross_premium,
    "net_revenue": jobs.net_revenue,
    "convert_to_usd": jobs.convert_to_usd,
    "policy_rate_of_day": jobs.policy_rate_of_day,
    "policy_lookup_names": jobs.policy_lookup_names,
    "policy_fanout_rows": jobs.policy_fanout_rows,
    "policies_with_claims": jobs.policies_with_claims,
    "claims_payout_view": jobs.claims_payout_view,
    "mart_grain_report": jobs.mart_grain_report,
    "insurer_loss_ratio": jobs.insurer_loss_ratio,
    "earned_premium_by_month": jobs.earned_premium_by_month,
    "claims_at_month_end": jobs.claims_at_month_end,
    "sql_text_mart": jobs.sql_text_mart,
    "sql_mart_changed_select": jobs.changed_sql_mart,
    "refresh_claims_by_change": jobs.refresh_claims_by_change,
    "model_row_count": jobs.model_row_count,
    "model_first_date": jobs.model_first_date,
    "labelled_counts": jobs.labelled_source_counts,
    "scan_table_day": jobs.scan_claims_day,
    "refresh_date_spine": jobs.refresh_date_spine,
    "probe_nonempty": jobs.probe_sources,
    "export_ndjson": jobs.export_bookings_ndjson,
    "write_chunked_files": jobs.write_claims_chunked,
    "backfill_mart": jobs.backfill_policy_mart,
    "replicate_full_table": jobs.replicate_payments_full,
    "stream_claim_versions_upsert": jobs.stream_claim_versions_upsert,
    "stream_latest_claim_stage": jobs.stream_latest_claim_stage,
    "stream_latest_endorsements": jobs.stream_latest_endorsements,
    "stream_dedupe_claim_versions": jobs.stream_dedupe_claim_versions,
    "stream_policy_day_replica": jobs.stream_policy_day_replica,
    "replicate_run_all": jobs.replicate_run_all,
}


@pytest.mark.parametrize(("job", "rows"), [(jobs.mart_master_transaction, "master_rows"), (jobs.mart_revised, "revised_rows")])
def test_marts_have_the_rows_that_the_grain_report_foresees(spark, odd, job, rows):
    expected = duck(odd, f"SELECT sum({rows}) AS n FROM ({query('mart_grain_report')})").n[0]
    assert job(spark, odd).count() == expected
