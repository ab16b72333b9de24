"""Every column of the three marts against rows computed by hand from made-up tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from innsure.functions.temporal import on_days
from innsure.plans import marts
from innsure.sources.tables import SOURCE_SCHEMAS, SourceTables

DAY = dt.datetime(2024, 3, 1)


def at(hour: int) -> dt.datetime:
    return DAY + dt.timedelta(hours=hour)


# One policy with a row in every table, whose values all differ, and one with none.
ROWS = {
    "policies": [(7, "77", "T-7", "CODE", 70, 1, 2, "INS", "OLD", "ACTIVE", at(1), at(2), at(3)),
                 (8, "POL-8", "T-8", None, None, None, None, None, None, None, None, None, None)],
    "bookings": [(70, at(4), at(5), 2, 3, 1000.5, "IDR", 96,
                  '{"rooms": {"count": 4, "passengerCount": {"adult": 5}}, "totalBookingPrice": 99.5, "category": "Hotel", "city": "Hue"}',
                  "app", "App", "Ana", "555", at(6), at(7))],
    "products_policies": [(7, 3, 10.0)],
    "covered_users": [(71, 7, "Bo", "1", None, None, None)],
    "user_policies": [(77, "none", 501, None), (78, "77", 502, None)],
    "transaction_histories": [(72, "T-7", "CARD", "OK", at(8))],
    "endorsments": [(73, "T-7", "RESCHEDULE", "2024-03-01 09:00:00", "{}", at(10))],
    "claims": [(74, "CLM", 7, 4, "OPEN", 5.0, at(11), at(12))],
    "claim_histories": [(75, 74, "INSURANCE_APPROVED", None, at(13))],
    "claim_payment_amounts": [(76, 74, 44.5, "secret", "secret", at(14), at(15))],
    "lookups": [(1, "partner", "Partner", None), (2, "insurer", "Insurer", None), (3, "product", "Product", None),
                (4, "benefit", "Benefit", 250.0), (96, "country", "Home", None)],
    "fx_rates": [(DAY.date(), 15.0, 2.0, 3.0)],
}

BOOKING = {
    "booker_name": "Ana", "booker_phone": "555", "booking_code": "CODE", "booking_price": 1000.5, "days": 3, "room": 2,
    "total_people": "4", "total_adult": "5", "total_booking_price": "99.5", "category": "Hotel", "city": "Hue",
    "sales_channel": "app", "sales_channel_name": "App", "partner_name": "Partner", "insurance_name": "Insurer",
    "product_name": "Product", "insurance_policy_number": "INS", "insurance_old_policy_number": "OLD",
    "policy_number": "77", "policy_id": 7, "transaction_id": "T-7", "policy_status": "ACTIVE", "payment_time": at(8),
}
TIMES = {"policy_activation_time": at(2), "policy_started_time": at(4), "policy_expired_time": at(5)}
NO_INVOICE = {"refno": None, "invoice_id": None, "invoice_number": None, "partner_transaction_id": "CODE"}
ENDORSED = {"last_endorse_time": at(10), "endorsment_type": "RESCHEDULE", "endorse_started_time": "2024-03-01 09:00:00"}
NOTHING_PAID = ("nwp", "total_commission", "total_commission_to_partner", "platform_earned")

EXPECTED = {
    marts.mart_claims: BOOKING | TIMES | NO_INVOICE | {
        "purchase_time": at(1), "recon_time": at(1), "partner_id": 1, "insurance_id": 2, "channel": "Partnership API",
        "category_lob": "Accomodation", "user_id": 71, "gwp": 60.0, "claim_id": 74, "claim_number": "CLM",
        "claim_submission_time": at(11), "claim_approved": at(13), "claim_last_status": "3.INSURER APPROVED",
        "claim_amount": 44.5, "claim_benefit": "Benefit", "claim_payment_time": at(14), "benefit_amount": 250.0, "status_time": at(13),
    },
    marts.mart_master_transaction: BOOKING | ENDORSED | {
        "gwp": 20.0, "total_gwp": 60.0, "nwp": "", "net_revenue": 6.0, "user_id": 501, "country_id": 96, "country": "Home",
        "currency": "IDR", "purchase_time": at(1), "policies_created_time": at(2), "payment_type": "CARD",
    },
    marts.mart_revised: BOOKING | TIMES | NO_INVOICE | ENDORSED | {
        "policy_purchase_time": at(1), "partner_id": 1, "insurance_id": 2, "channel": "Partnership API", "client_category": "Travel",
        "product_category": "Accomodation", "product_group": "Accomodation", "user_id": 71, "payment_type": "CARD", "payment_bank": None,
        "currency": "IDR", "country": "Home", "gwp_local": 60.0, "gwp_usd": 4.0, "nett_revenue_local": 6.0, "nett_revenue_usd": 0.4,
        "policy_issued_time": at(2), "insurance_recon_time": at(1), "partner_recon_time": at(1), "timezone": "UTC", "mjp": "true",
        "number_of_segment": 1, "integration_type": "API", "app_user_id": 502,
    } | {f"{name}_{unit}": 0 for name in NOTHING_PAID for unit in ("local", "usd")},
}


@pytest.mark.parametrize("mart", EXPECTED, ids=lambda m: m.__name__)
def test_every_column(spark, mart):
    given = {t: spark.createDataFrame(rows, SOURCE_SCHEMAS[t]) for t, rows in ROWS.items()}
    found = {r.policy_id: r.asDict() for r in mart(SourceTables(spark, "", given)).collect()}
    assert {k: round(v, 9) if isinstance(v, float) else v for k, v in found[7].items()} == EXPECTED[mart]
    if mart is marts.mart_claims:
        assert set(found) == {7}
    else:
        present = {k: v for k, v in found[8].items() if v is not None}
        constants = {k: v for k, v in EXPECTED[mart].items() if k in present and k not in ("policy_number", "policy_id", "transaction_id")}
        assert present == constants | {"policy_number": "POL-8", "policy_id": 8, "transaction_id": "T-8"} | {k: 0 for k in present if k.endswith("_usd")}


@pytest.mark.parametrize("part_rows", [1_000_000, 8])
def test_packed_policies_give_the_marts_rows(spark, sf001, scratch, part_rows):
    src = SourceTables(spark, sf001)
    for name, model in marts.mart_models(src, marts.MART_SPECS, f"{scratch}/packed", part_rows).items():
        expected = next(s for s in marts.MART_SPECS if s.name == name).build(src)
        assert model.rows.columns == expected.columns
        for rows in (model.rows, model.by_day):
            assert rows.exceptAll(expected).isEmpty() and rows.count() == expected.count() == model.total


def test_mart_rows_are_not_shuffled_once_they_multiply(spark, sf001, scratch):
    for model in marts.mart_models(SourceTables(spark, sf001), marts.MART_SPECS, f"{scratch}/packed").values():
        plan = model.by_day._jdf.queryExecution().optimizedPlan().toString()
        assert not model.rebalance and plan.rindex("Generate") < plan.index("RepartitionByExpression")


def test_models_of_some_days_pack_only_what_these_need(spark, sf001, scratch):
    src, window = SourceTables(spark, sf001), (dt.date(2024, 5, 1), dt.date(2024, 6, 30))
    whole = ["mart_claims"]
    models = marts.mart_models(src, marts.MART_SPECS, f"{scratch}/packed", days=lambda spec, *_: None if spec.name in whole else window)
    for s in marts.MART_SPECS:
        every = s.build(src)
        expected = every if s.name in whole else every.where(on_days(s.refresh_column, *window))
        assert models[s.name].total == every.count()
        assert Counter(models[s.name].by_day.collect()) == Counter(expected.collect())
    packed = spark.read.parquet(f"{scratch}/packed/policies")
    assert packed.where(~on_days("created_at", *window) & F.col("n_claims").isNull()).isEmpty()
