"""The three reporting marts: claims, master transaction and revised (finance layout).

Each mart starts from the live (non-test) policies, attaches the booking and
the partner and insurer names once per policy, then multiplies by each child
table of the policy. Rows multiply on purpose: a mart row is one combination
of a policy's product line, covered user, payment attempt, latest endorsement
of each type (and claim payout for the claims mart), so summing premium over
a mart counts a policy more than once. All multiplying joins are on
``policy_id``; see :mod:`innsure.plans.views`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsure.functions.claim_stage import DEFAULT_PLATFORM
from innsure.functions.markers import DEFAULT_TEST_MARKERS
from innsure.functions.money import DEFAULT_USD_RULES, gross_premium, net_revenue, premium_per_night, to_usd
from innsure.functions.temporal import on_days
from innsure.operators.aggregates import union_all
from innsure.operators.conform import typed_constant
from innsure.operators.relational import (KEY_PART_ROWS, join_daily_rate, join_fanout, join_inner, join_lookups,
                                          large_counts, pack_children, rows_per_key, unpack_children)
from innsure.plans.views import (Lookups, booking_attributes, claims_payout_rows, endorsements_by_policy,
                                 live_policies, payments_by_policy, user_links_by_policy)
from innsure.sources.tables import SourceTables


# Mart rows that one task of a write makes, about.
TASK_ROWS = 500_000


def _null_text():
    return typed_constant(None, "string")


def _policy_frame(src: SourceTables, lookups: Lookups, markers: Sequence[str]) -> DataFrame:
    """Live policies with their booking, partner and insurer names: one row per policy."""
    pol = live_policies(src.policies, markers).withColumnRenamed("id", "policy_id")
    return join_lookups(pol, [
        (booking_attributes(src.bookings), "booking_id"),
        (lookups.kind("partner", "partner_id", "partner_name"), "partner_id"),
        (lookups.kind("insurer", "insurance_partner_id", "insurance_name"), "insurance_partner_id"),
    ])


def _product_lines(src: SourceTables, lookups: Lookups) -> DataFrame:
    lines = src.products_policies.select("policy_id", "product_id", "product_price")
    return join_lookups(lines, [(lookups.kind("product", "product_id", "product_name"), "product_id")])


def _covered_users(src: SourceTables) -> DataFrame:
    return src.covered_users.select("policy_id", F.col("id").alias("covered_user_id"))


def _country_names(lookups: Lookups) -> DataFrame:
    return lookups.kind("country", "country_id", "country").withColumn("country_id", F.col("country_id").cast("int"))


def _with_country(src: SourceTables, policies: DataFrame) -> DataFrame:
    return join_lookups(policies, [(_country_names(Lookups(src.lookups)), "country_id")])


def _with_rates(src: SourceTables, policies: DataFrame) -> DataFrame:
    """Policies with their country's name and the exchange rates of the booking day."""
    rates = src.fx_rates.select("trx_date", "usd", "php", "thb")
    return _with_country(src, join_daily_rate(policies, rates, "booking_date"))


def _details() -> list[Column]:
    return [F.col(c) for c in ("total_people", "total_adult", "total_booking_price")]


# ---------------------------------------------------------------- claims mart

def mart_claims(src: SourceTables, markers: Sequence[str] = DEFAULT_TEST_MARKERS,
                platform: str = DEFAULT_PLATFORM) -> DataFrame:
    """Claims mart: every current claim of a live policy, times the policy's product lines,
    covered users and payment attempts, with booking, benefit, payout and latest stage."""
    lookups = Lookups(src.lookups)
    live = live_policies(src.policies, markers)
    claims = claims_payout_rows(src, lookups, markers, platform)
    rows = join_fanout(join_inner(claims, _policy_frame(src, lookups, markers), "policy_id"), [
        _product_lines(src, lookups),
        _covered_users(src),
        payments_by_policy(live, src.transaction_histories),
    ], "policy_id")
    return _claims_columns(rows)


def _claims_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("number").alias("policy_number"), "transaction_id", _null_text().alias("refno"),
        F.col("booking_date").alias("purchase_time"), F.col("created_at").alias("policy_activation_time"),
        F.col("start_date").alias("policy_started_time"), F.col("end_date").alias("policy_expired_time"),
        "partner_id", "partner_name", F.lit("Partnership API").alias("channel"),
        F.lit("Accomodation").alias("category_lob"), F.col("insurance_partner_id").alias("insurance_id"),
        "insurance_name", F.col("booking_date").alias("recon_time"), F.col("covered_user_id").alias("user_id"),
        "policy_id", _null_text().alias("invoice_id"), _null_text().alias("invoice_number"),
        F.col("code").alias("partner_transaction_id"),
        gross_premium("product_price", "room", "days").alias("gwp"),
        "claim_id", "claim_number", F.col("claim_created_at").alias("claim_submission_time"),
        "claim_approved", "claim_last_status", "claim_amount", "claim_benefit", "claim_payment_time",
        "product_name", F.col("insurance_number").alias("insurance_policy_number"),
        F.col("insurance_old_number").alias("insurance_old_policy_number"), "booker_name", "booker_phone",
        F.col("code").alias("booking_code"), F.col("amount").alias("booking_price"), "days", "room",
        *_details(), "payment_time", "category", "city", "sales_channel", "sales_channel_name",
        F.col("status").alias("policy_status"), "benefit_amount", "status_time",
    )


# ---------------------------------------------------------------- master transaction mart

def mart_master_transaction(src: SourceTables, markers: Sequence[str] = DEFAULT_TEST_MARKERS,
                            user_link: str = "id") -> DataFrame:
    """Master transaction mart: live policies times product lines, linked app users,
    latest endorsement per type and payment attempts, with premium and net revenue.

    App users are linked by the link's id read as text against the policy
    number (``user_link='id'``), as the business's mart always has; pass
    ``'policy_number'`` to link them as the revised mart does.
    """
    lookups = Lookups(src.lookups)
    live = live_policies(src.policies, markers)
    rows = join_fanout(_with_country(src, _policy_frame(src, lookups, markers)), [
        _product_lines(src, lookups),
        user_links_by_policy(live, src.user_policies, user_link),
        endorsements_by_policy(live, src.endorsments),
        payments_by_policy(live, src.transaction_histories),
    ], "policy_id", bounded=[2])
    return _master_columns(rows)


def _master_columns(rows: DataFrame) -> DataFrame:
    total = gross_premium("product_price", "room", "days")
    return rows.select(
        F.col("number").alias("policy_number"), "policy_id", "transaction_id",
        F.col("insurance_number").alias("insurance_policy_number"),
        F.col("insurance_old_number").alias("insurance_old_policy_number"), "product_name",
        premium_per_night("product_price", "room").alias("gwp"), total.alias("total_gwp"),
        F.lit("").alias("nwp"), net_revenue(total).alias("net_revenue"), "insurance_name", "partner_name",
        "booker_name", "user_id", "booker_phone", "country_id", "country", "currency",
        F.col("code").alias("booking_code"), F.col("amount").alias("booking_price"), "days", "room",
        *_details(), F.col("booking_date").alias("purchase_time"),
        F.col("created_at").alias("policies_created_time"), "payment_type", "payment_time", "category", "city",
        "sales_channel", "sales_channel_name", F.col("status").alias("policy_status"), "last_endorse_time",
        "endorsment_type", "endorse_started_time",
    )


# ---------------------------------------------------------------- revised mart

def mart_revised(src: SourceTables, markers: Sequence[str] = DEFAULT_TEST_MARKERS,
                 usd_rules=DEFAULT_USD_RULES, platform_prefix: str = "platform") -> DataFrame:
    """Revised mart: live policies in the standard finance layout, premium and net revenue in
    local currency and USD, times product lines, covered users, app users linked by policy
    number, latest endorsement per type and payment attempts."""
    lookups = Lookups(src.lookups)
    live = live_policies(src.policies, markers)
    rows = join_fanout(_with_rates(src, _policy_frame(src, lookups, markers)), [
        _product_lines(src, lookups),
        _covered_users(src),
        user_links_by_policy(live, src.user_policies, "policy_number").withColumnRenamed("user_id", "app_user_id"),
        endorsements_by_policy(live, src.endorsments),
        payments_by_policy(live, src.transaction_histories),
    ], "policy_id", bounded=[3])
    return _revised_columns(rows, usd_rules, platform_prefix)


def _revised_columns(rows: DataFrame, usd_rules=DEFAULT_USD_RULES, platform_prefix: str = "platform") -> DataFrame:
    total = gross_premium("product_price", "room", "days")
    revenue = net_revenue(total)
    zero = F.lit(0)
    return rows.select(
        F.col("number").alias("policy_number"), "transaction_id", _null_text().alias("refno"),
        F.col("booking_date").alias("policy_purchase_time"), F.col("created_at").alias("policy_activation_time"),
        F.col("start_date").alias("policy_started_time"), F.col("end_date").alias("policy_expired_time"),
        F.col("status").alias("policy_status"), "partner_id", "partner_name",
        F.lit("Partnership API").alias("channel"), F.lit("Travel").alias("client_category"),
        F.lit("Accomodation").alias("product_category"), F.lit("Accomodation").alias("product_group"),
        F.col("insurance_partner_id").alias("insurance_id"), "insurance_name",
        F.col("covered_user_id").alias("user_id"), "policy_id", _null_text().alias("invoice_id"),
        _null_text().alias("invoice_number"), F.col("code").alias("partner_transaction_id"), "payment_type",
        _null_text().alias("payment_bank"), "currency", "country",
        total.alias("gwp_local"), to_usd(total, "country_id", usd_rules).alias("gwp_usd"),
        zero.alias("nwp_local"), zero.alias("nwp_usd"), zero.alias("total_commission_local"),
        zero.alias("total_commission_usd"), zero.alias("total_commission_to_partner_local"),
        zero.alias("total_commission_to_partner_usd"), zero.alias(f"{platform_prefix}_earned_local"),
        zero.alias(f"{platform_prefix}_earned_usd"), revenue.alias("nett_revenue_local"),
        to_usd(revenue, "country_id", usd_rules).alias("nett_revenue_usd"),
        F.col("created_at").alias("policy_issued_time"), F.col("booking_date").alias("insurance_recon_time"),
        F.col("booking_date").alias("partner_recon_time"), F.lit("UTC").alias("timezone"),
        F.lit("true").alias("mjp"), F.lit(1).alias("number_of_segment"), "product_name",
        F.lit("API").alias("integration_type"), F.col("insurance_number").alias("insurance_policy_number"),
        F.col("insurance_old_number").alias("insurance_old_policy_number"), "booker_name", "booker_phone",
        F.col("code").alias("booking_code"), F.col("amount").alias("booking_price"), "days", "room",
        *_details(), "payment_time", "category", "city", "sales_channel", "sales_channel_name",
        "last_endorse_time", "endorsment_type", "endorse_started_time", "app_user_id",
    )


# ---------------------------------------------------------------- marts from packed policies

def policy_children(src: SourceTables) -> dict[str, DataFrame]:
    """Every table that multiplies a live policy's rows in some mart, keyed by ``policy_id``."""
    lookups, live = Lookups(src.lookups), live_policies(src.policies)
    return {
        "claims": claims_payout_rows(src, lookups),
        "lines": _product_lines(src, lookups),
        "users": _covered_users(src),
        "id_links": user_links_by_policy(live, src.user_policies, "id"),
        "links": user_links_by_policy(live, src.user_policies, "policy_number").withColumnRenamed("user_id", "app_user_id"),
        "endorsements": endorsements_by_policy(live, src.endorsments),
        "payments": payments_by_policy(live, src.transaction_histories),
    }


@dataclass(frozen=True)
class MartSpec:
    """A configured mart: its name, the model building it, and its refresh column.

    A model that multiplies live policies by ``children`` (names of :func:`policy_children`) can
    also be made from packed policies: ``prepare`` completes a policy's row before, and
    ``columns`` picks the mart's columns after. Policies without a row in ``required`` drop.
    """

    name: str
    build: Callable[[SourceTables], DataFrame]
    refresh_column: str
    children: tuple[str, ...] = ()
    prepare: Callable[[SourceTables, DataFrame], DataFrame] = lambda src, policies: policies
    columns: Callable[[DataFrame], DataFrame] | None = None
    required: str | None = None


MART_SPECS: tuple[MartSpec, ...] = (
    MartSpec("mart_claims", mart_claims, "policy_activation_time",
             ("claims", "lines", "users", "payments"), columns=_claims_columns, required="claims"),
    MartSpec("mart_master_transaction", mart_master_transaction, "policies_created_time",
             ("lines", "id_links", "endorsements", "payments"), _with_country, _master_columns),
    MartSpec("mart_revised", mart_revised, "policy_activation_time",
             ("lines", "users", "links", "endorsements", "payments"), _with_rates, _revised_columns),
)


@dataclass(frozen=True)
class MartModel:
    """A mart's rows and how many they are. ``by_day`` has the same rows for a table stored by
    day: without ``rebalance`` they lie together by day already."""

    rows: DataFrame
    total: int
    by_day: DataFrame
    rebalance: bool = False


def _of_policies(src: SourceTables, wanted: DataFrame) -> SourceTables:
    """The source tables with only the policies in ``wanted`` (``policy_id``, ``transaction_id``
    and ``booking_id``). Of tables that are parsed or grouped before they meet a policy, only their rows."""
    ids, transactions = wanted.select("policy_id"), wanted.select(F.col("transaction_id").alias("partner_transaction_id"))
    return SourceTables(src.spark, src.root, {
        **src.given,
        "policies": src.policies.join(ids, F.col("id").eqNullSafe(F.col("policy_id")), "left_semi"),
        "bookings": src.bookings.join(wanted.select(F.col("booking_id").alias("id")), "id", "left_semi"),
        "products_policies": src.products_policies.join(ids, "policy_id", "left_semi"),
        "covered_users": src.covered_users.join(ids, "policy_id", "left_semi"),
        "endorsments": src.endorsments.join(transactions, "partner_transaction_id", "left_semi")})


def mart_models(src: SourceTables, specs: Sequence[MartSpec], path: str, part_rows: int = KEY_PART_ROWS,
                days: Callable[[MartSpec, T.StructType, int], tuple[dt.date, dt.date] | None] = lambda *_: None,
                ) -> dict[str, MartModel]:
    """The models of several marts, from one pass over the sources.

    Live policies are stored at ``path``, each with its children's rows packed into arrays. A mart
    multiplies them only where its rows are used, so what is shuffled by day is one row per
    policy. The number of a mart's rows follows from how many rows each policy has in every child,
    which are counted first. Policies whose
    rows combine to more than ``part_rows`` are not packed; the marts' own joins deal them to several tasks.
    The models can be read as long as ``path`` exists.

    ``days`` is asked, with a mart's columns and its number of rows, for the first and last day of
    policy creation that are needed, or None for all. Only what some mart needs is packed, and a model
    then has the rows of its days; its ``total`` is still that of the whole mart.
    """
    spark = src.spark
    packable = [s for s in specs if s.columns]
    models = {s.name: MartModel(df := s.build(src), df.count(), df, True) for s in specs if not s.columns}
    if not packable:
        return models
    names = [c for c in policy_children(src) if any(c in s.children for s in packable)]

    def policies_and_children(tables: SourceTables) -> tuple[DataFrame, dict[str, DataFrame]]:
        found = policy_children(tables)
        return _policy_frame(tables, Lookups(tables.lookups), DEFAULT_TEST_MARKERS), {c: found[c] for c in names}

    def mart_rows(s: MartSpec, packed: DataFrame) -> DataFrame:
        return s.columns(unpack_children(s.prepare(src, packed), s.children))

    policies, children = policies_and_children(src)
    rows_per_key([policies, *children.values()], "policy_id").write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    n = lambda child: F.col("counts")[names.index(child) + 1]
    times = lambda s, n: reduce(Column.__mul__, [F.greatest(n(c), F.lit(int(c != s.required)).cast("long")) for c in s.children])
    totals = counts.agg(*[F.coalesce(F.sum(F.col("counts")[0] * times(s, n)), F.lit(0)).alias(s.name) for s in packable]).first()

    whole = pack_children(policies, children, "policy_id")
    needed = {s.name: days(s, mart_rows(s, whole.select(*policies.columns, *s.children)).schema, totals[s.name]) for s in packable}
    if any(needed.values()):
        ids = live_policies(src.policies).select(F.col("id").alias("policy_id"), "transaction_id", "booking_id", "created_at")
        wanted = [ids.where(on_days("created_at", *needed[s.name])) if needed[s.name] else
                  ids.join(counts.where(n(s.required) > 0), "policy_id", "left_semi") if s.required else ids for s in packable]
        union_all([w.drop("created_at") for w in wanted]).distinct().write.parquet(f"{path}/wanted")
        src = _of_policies(src, spark.read.parquet(f"{path}/wanted"))
        policies, children = policies_and_children(src)

    large_counts(counts, "policy_id", part_rows).select("policy_id").write.parquet(f"{path}/large")
    large = spark.read.parquet(f"{path}/large")
    some_large = not large.isEmpty()
    if some_large:
        policies, *rest = (df.join(large, "policy_id", "left_anti") for df in (policies, *children.values()))
        children = dict(zip(children, rest))
    pack_children(policies, children, "policy_id").write.parquet(f"{path}/policies")
    packed = spark.read.parquet(f"{path}/policies")

    kept = {s.name: packed.where(on_days("created_at", *needed[s.name])) if needed[s.name] else packed for s in packable}
    for s in packable:
        used = kept[s.name].where(F.col(f"n_{s.required}") > 0) if s.required else kept[s.name]
        made = used.agg(F.sum(times(s, lambda c: F.col(f"n_{c}")))).first()[0] if needed[s.name] else totals[s.name]
        parts = max(spark.sparkContext.defaultParallelism, -(-(made or 0) // TASK_ROWS))
        used = used.select(*policies.columns, *s.children)
        rows, by_day = (mart_rows(s, df) for df in (used, used.repartitionByRange(parts, "created_at", "policy_id")))
        if some_large:
            of_large = s.build(SourceTables(spark, src.root, {
                **src.given, "policies": src.policies.join(large.withColumnRenamed("policy_id", "id"), "id", "left_semi")}))
            if needed[s.name]:
                of_large = of_large.where(on_days(s.refresh_column, *needed[s.name]))
            by_day = rows = rows.unionByName(of_large)
        models[s.name] = MartModel(rows, totals[s.name], by_day, some_large)
    return models
