"""Building blocks of the marts, each a lazy DataFrame over the source tables.

Keys and grain
--------------
- Policies, bookings and claims are one row per id once claim versions are
  reduced (:func:`current_claims`).
- Children keyed by something other than the policy id (payments and
  endorsements by partner transaction id, app-user links by policy number)
  are re-keyed to ``policy_id`` here, on their narrow columns, before any mart
  multiplies rows. Every fan-out join of a mart is then on ``policy_id``, so
  Spark shuffles each input once by that key and never reshuffles the
  multiplied output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsure.functions.claim_stage import DEFAULT_PLATFORM, approved_time, claim_stage
from innsure.functions.json_text import BOOKING_DETAIL_PATHS, json_text_fields, parse_json_lenient
from innsure.functions.markers import DEFAULT_TEST_MARKERS, is_live_transaction
from innsure.functions.money import (DEFAULT_USD_RULES, gross_premium, net_revenue, premium_per_night,
                                     to_usd)
from innsure.operators.relational import join_fanout, latest_per_key
from innsure.sources.tables import SourceTables


class Lookups:
    """Names from the small reference list, one DataFrame per kind."""

    def __init__(self, lookups: DataFrame):
        self._df = lookups

    def kind(self, kind: str, id_name: str, name_name: str, threshold_name: str | None = None) -> DataFrame:
        cols = [F.col("id").alias(id_name), F.col("name").alias(name_name)]
        if threshold_name:
            cols.append(F.col("threshold").alias(threshold_name))
        return self._df.where(F.col("kind") == F.lit(kind)).select(*cols)


def live_policies(policies: DataFrame, markers: Sequence[str] = DEFAULT_TEST_MARKERS) -> DataFrame:
    """Policies whose partner transaction id is set and is not test traffic."""
    return policies.where(is_live_transaction("transaction_id", markers))


# ---------------------------------------------------------------- claims

def current_claims(claims: DataFrame) -> DataFrame:
    """Newest extracted version of each claim (greatest ``updated_at`` per id)."""
    return latest_per_key(claims, ["id"], "updated_at", null_order_first=False)


def claim_history_stages(claim_histories: DataFrame, platform: str = DEFAULT_PLATFORM) -> DataFrame:
    """Reporting stage of every claim history row."""
    return claim_histories.select("id", "claim_id", claim_stage("status", "note", platform).alias("stage"))


def latest_claim_stage(claim_histories: DataFrame, platform: str = DEFAULT_PLATFORM) -> DataFrame:
    """Latest history row per claim (NULL time ranks first, ties to the greatest id), with its stage."""
    newest = latest_per_key(claim_histories.select("id", "claim_id", "status", "note", "updated_at"),
                            ["claim_id"], "updated_at", "id", null_order_first=True)
    return newest.select("claim_id", F.col("id").alias("history_id"),
                         claim_stage("status", "note", platform).alias("stage"),
                         F.col("updated_at").alias("status_time"))


def claim_approved_time(claim_histories: DataFrame, platform: str = DEFAULT_PLATFORM) -> DataFrame:
    """Insurer-approval time per claim, kept only while the latest stage is insurer approved."""
    latest = latest_claim_stage(claim_histories, platform)
    return latest.select("claim_id", approved_time("stage", "status_time").alias("claim_approved"))


def policies_with_claims(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """One row per current claim whose policy exists."""
    cur = current_claims(claims).select(
        F.col("id").alias("claim_id"), F.col("number").alias("claim_number"), "policy_id",
        "benefit_id", F.col("created_at").alias("claim_created_at"))
    pol = policies.select(F.col("id").alias("policy_id"), F.col("number").alias("policy_number"))
    return cur.join(pol, "policy_id", "inner").select(
        "claim_id", "claim_number", "policy_id", "policy_number", "benefit_id", "claim_created_at")


def claims_payout_rows(src: SourceTables, lookups: Lookups, markers: Sequence[str] = DEFAULT_TEST_MARKERS,
                       platform: str = DEFAULT_PLATFORM) -> DataFrame:
    """Claims of live policies with benefit, latest stage, approval time and each payout.

    Also carries ``claim_number`` and ``claim_created_at`` for the claims mart.
    """
    live_ids = live_policies(src.policies, markers).select(F.col("id").alias("policy_id"))
    claims = current_claims(src.claims).select(
        F.col("id").alias("claim_id"), F.col("number").alias("claim_number"), "policy_id",
        "benefit_id", F.col("created_at").alias("claim_created_at")).join(live_ids, "policy_id", "inner")
    benefits = lookups.kind("benefit", "benefit_id", "claim_benefit", "benefit_amount")
    latest = latest_claim_stage(src.claim_histories, platform).select(
        "claim_id", F.col("stage").alias("claim_last_status"), "status_time",
        approved_time("stage", "status_time").alias("claim_approved"))
    payments = src.claim_payment_amounts.select(
        "claim_id", F.col("id").alias("payment_id"), F.col("amount").alias("claim_amount"),
        F.col("created_at").alias("claim_payment_time"))
    return (claims.join(benefits, "benefit_id", "left")
            .join(latest, "claim_id", "left")
            .join(payments, "claim_id", "left")
            .select("claim_id", "policy_id", "claim_benefit", "benefit_amount", "claim_last_status",
                    "status_time", "claim_approved", "payment_id", "claim_amount", "claim_payment_time",
                    "claim_number", "claim_created_at"))


def claims_payout_view(src: SourceTables, markers: Sequence[str] = DEFAULT_TEST_MARKERS,
                       platform: str = DEFAULT_PLATFORM) -> DataFrame:
    """The claim half of the claims mart: one row per (claim, payment)."""
    return claims_payout_rows(src, Lookups(src.lookups), markers, platform).drop(
        "claim_number", "claim_created_at")


# ---------------------------------------------------------------- endorsements

# Endorsement columns the marts use; the payload is never read for them.
ENDORSEMENT_COLUMNS = ("id", "partner_transaction_id", "endorsment_type", "endorsment_time", "updated_at")

def latest_endorsement_per_type(endorsments: DataFrame) -> DataFrame:
    """Newest endorsement row per (partner transaction, type); NULL time ranks first, ties to
    the greatest id. Pre-aggregated before the shuffle, so a retry storm on one transaction
    costs one row per task, not one hot reducer."""
    return latest_per_key(endorsments, ["partner_transaction_id", "endorsment_type"], "updated_at", "id",
                          null_order_first=True)


def policy_latest_endorsements(policies: DataFrame, endorsments: DataFrame,
                               markers: Sequence[str] = DEFAULT_TEST_MARKERS) -> DataFrame:
    """Live policies left-joined on transaction id alone to the latest endorsement of each type."""
    latest = latest_endorsement_per_type(endorsments.select(*ENDORSEMENT_COLUMNS)).select(
        F.col("partner_transaction_id").alias("transaction_id"), "endorsment_type",
        F.col("updated_at").alias("last_endorse_time"), F.col("endorsment_time").alias("endorse_started_time"),
        F.col("id").alias("endorsement_id"))
    pol = live_policies(policies, markers).select(F.col("id").alias("policy_id"), "transaction_id")
    return pol.join(latest, "transaction_id", "left").select(
        "policy_id", "transaction_id", "endorsment_type", "last_endorse_time", "endorse_started_time",
        "endorsement_id")


# ---------------------------------------------------------------- bookings

def booking_details(bookings: DataFrame, paths=BOOKING_DETAIL_PATHS) -> DataFrame:
    """The five booking detail fields as text, one row per booking; invalid JSON gives NULLs."""
    parsed = bookings.select("id", parse_json_lenient("details").alias("_doc"))
    return parsed.select("id", *json_text_fields("_doc", paths))


def quarantine_bad_details(bookings: DataFrame) -> DataFrame:
    """Bookings whose details text is present but is not a valid JSON document."""
    return (bookings.where(F.col("details").isNotNull() & parse_json_lenient("details").isNull())
            .select("id", "details", F.length("details").cast("int").alias("details_length")))


def booking_attributes(bookings: DataFrame) -> DataFrame:
    """Booking columns the marts report, keyed as ``booking_id``, details parsed once."""
    parsed = bookings.select(
        F.col("id").alias("booking_id"), "start_date", "end_date", "room", "days", "amount", "currency",
        "country_id", "sales_channel", "sales_channel_name", "booker_name", "booker_phone",
        parse_json_lenient("details").alias("_doc"))
    return parsed.select(*[c for c in parsed.columns if c != "_doc"], *json_text_fields("_doc"))


# ---------------------------------------------------------------- premium and currency

def premium_lines(policies: DataFrame, products_policies: DataFrame, bookings: DataFrame,
                  fx_rates: DataFrame | None = None) -> DataFrame:
    """One row per product line whose policy exists (repeated lines stay repeated), with the
    booking's rooms, days and country and, when ``fx_rates`` is given, the booking day's rates."""
    pol_cols = [F.col("id").alias("policy_id"), "booking_id"]
    if fx_rates is not None:
        pol_cols.append(F.to_date("booking_date").alias("booking_day"))
    pol = policies.select(*pol_cols)
    bk = bookings.select(F.col("id").alias("booking_id"), "room", "days", "country_id")
    lines = (products_policies.select("policy_id", "product_id", "product_price")
             .join(pol, "policy_id", "inner")
             .join(bk, "booking_id", "left"))
    if fx_rates is not None:
        rates = fx_rates.select(F.col("trx_date").alias("booking_day"), F.col("trx_date"), "usd", "php", "thb")
        lines = lines.join(rates, "booking_day", "left")
    return lines.withColumns({
        "gwp": premium_per_night("product_price", "room"),
        "total_gwp": gross_premium("product_price", "room", "days"),
    })


def gross_premium_lines(policies: DataFrame, products_policies: DataFrame, bookings: DataFrame) -> DataFrame:
    """Gross written premium per product line: per night and in total."""
    lines = premium_lines(policies, products_policies, bookings)
    return lines.select("policy_id", "product_id", "product_price", "room", "days", "gwp", "total_gwp")


def net_revenue_lines(policies: DataFrame, products_policies: DataFrame, bookings: DataFrame) -> DataFrame:
    """Net revenue per product line: a tenth of total premium, unrounded."""
    lines = premium_lines(policies, products_policies, bookings)
    return lines.select("policy_id", "product_id", "total_gwp", net_revenue("total_gwp").alias("net_revenue"))


def usd_lines(policies: DataFrame, products_policies: DataFrame, bookings: DataFrame, fx_rates: DataFrame,
              rules=DEFAULT_USD_RULES) -> DataFrame:
    """Premium and net revenue per product line in local currency and in USD."""
    lines = premium_lines(policies, products_policies, bookings, fx_rates)
    nr = net_revenue("total_gwp")
    return lines.select(
        "policy_id", "product_id", "country_id", "trx_date",
        F.col("total_gwp").alias("gwp_local"),
        to_usd("total_gwp", "country_id", rules).alias("gwp_usd"),
        nr.alias("nett_revenue_local"),
        to_usd(nr, "country_id", rules).alias("nett_revenue_usd"))


def policy_rate_of_day(policies: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Each policy with the rates of its booking day; a missing day stays NULL."""
    rates = fx_rates.select(F.col("trx_date").alias("booking_day"), "usd", "php", "thb")
    return (policies.select("id", F.to_date("booking_date").alias("booking_day"))
            .join(rates, "booking_day", "left")
            .select("id", "booking_day", "usd", "php", "thb"))


def policy_lookup_names(policies: DataFrame, bookings: DataFrame, lookups: DataFrame) -> DataFrame:
    """Partner, insurer and booking country names of each policy."""
    lk = Lookups(lookups)
    bk = bookings.select(F.col("id").alias("booking_id"), "country_id")
    return (policies.select("id", "booking_id", "partner_id", "insurance_partner_id")
            .join(lk.kind("partner", "partner_id", "partner_name"), "partner_id", "left")
            .join(lk.kind("insurer", "insurance_partner_id", "insurance_name"), "insurance_partner_id", "left")
            .join(bk, "booking_id", "left")
            .join(lk.kind("country", "country_id", "country").withColumn(
                "country_id", F.col("country_id").cast("int")), "country_id", "left")
            .select("id", "partner_name", "insurance_name", "country_id", "country"))


# ---------------------------------------------------------------- fan-out

def policy_fanout_rows(policies: DataFrame, products_policies: DataFrame, covered_users: DataFrame) -> DataFrame:
    """Every policy times its product lines times its covered users, NULL where a side is empty."""
    lines = products_policies.select("policy_id", "product_id", "product_price")
    users = covered_users.select("policy_id", F.col("id").alias("covered_user_id"))
    return (join_fanout(policies.select(F.col("id").alias("policy_id")), [lines, users], "policy_id")
            .select("policy_id", "product_id", "product_price", "covered_user_id"))


def payments_by_policy(live: DataFrame, transaction_histories: DataFrame) -> DataFrame:
    """Payment attempts re-keyed from partner transaction id to ``policy_id``."""
    keys = live.select(F.col("id").alias("policy_id"), "transaction_id")
    th = transaction_histories.select(F.col("partner_transaction_id").alias("transaction_id"),
                                      "payment_type", F.col("created_at").alias("payment_time"))
    return keys.join(th, "transaction_id", "inner").select("policy_id", "payment_type", "payment_time")


def endorsements_by_policy(live: DataFrame, endorsments: DataFrame) -> DataFrame:
    """Latest endorsement per type re-keyed to ``policy_id`` (inner: only policies that have one)."""
    latest = latest_endorsement_per_type(endorsments.select(*ENDORSEMENT_COLUMNS)).select(
        F.col("partner_transaction_id").alias("transaction_id"), "endorsment_type",
        F.col("updated_at").alias("last_endorse_time"), F.col("endorsment_time").alias("endorse_started_time"))
    keys = live.select(F.col("id").alias("policy_id"), "transaction_id")
    return keys.join(latest, "transaction_id", "inner").drop("transaction_id")


def user_links_by_policy(live: DataFrame, user_policies: DataFrame, by: str = "policy_number") -> DataFrame:
    """App users linked to each policy, by the link's ``policy_number`` or, with ``by='id'``,
    by the link id read as text; compared with the policy number as text, exactly."""
    key = F.col("policy_number") if by == "policy_number" else F.col("id").cast("string")
    links = user_policies.select(key.alias("number"), "user_id")
    keys = live.select(F.col("id").alias("policy_id"), "number")
    return keys.join(links, "number", "inner").select("policy_id", "user_id")


def mart_grain_report(src: SourceTables, markers: Sequence[str] = DEFAULT_TEST_MARKERS) -> DataFrame:
    """Per live policy, the rows each child contributes and the resulting mart rows."""
    live = live_policies(src.policies, markers)

    def per_policy(df: DataFrame, name: str) -> DataFrame:
        # Counted per key before the join: a partial aggregate, so a hot key shuffles one row per task.
        return df.groupBy("policy_id").agg(F.count(F.lit(1)).cast("bigint").alias(name))

    pp = src.products_policies.select("policy_id")
    cu = src.covered_users.select("policy_id")
    counts = [
        per_policy(pp, "product_lines"),
        per_policy(cu, "covered"),
        per_policy(user_links_by_policy(live, src.user_policies, "policy_number"), "user_links"),
        per_policy(user_links_by_policy(live, src.user_policies, "id"), "id_links"),
        per_policy(endorsements_by_policy(live, src.endorsments), "endorsements"),
        per_policy(payments_by_policy(live, src.transaction_histories), "payments"),
    ]
    out = live.select(F.col("id").alias("policy_id"))
    for c in counts:
        out = out.join(c, "policy_id", "left")
    names = ["product_lines", "covered", "user_links", "id_links", "endorsements", "payments"]
    out = out.fillna(0, subset=names)

    def m(c: str):
        return F.greatest(F.col(c), F.lit(1).cast("bigint"))

    return out.select(
        "policy_id", *names,
        (m("product_lines") * m("id_links") * m("endorsements") * m("payments")).alias("master_rows"),
        (m("product_lines") * m("covered") * m("user_links") * m("endorsements") * m("payments"))
        .alias("revised_rows"))
