"""Monthly settlement with the insurers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from innsure.plans.views import current_claims, gross_premium_lines, live_policies
from innsure.sources.tables import SourceTables


def insurer_loss_ratio(src: SourceTables) -> DataFrame:
    """Policies, premium, claims, payouts and loss ratio per insurer, country and sales month.

    Premiums and claims are summed per policy before they are joined to it, so each counts
    once however many others its policy has. Amounts are in the currency they are stored in.
    """
    live = live_policies(src.policies)
    premium = gross_premium_lines(src.policies, src.products_policies, src.bookings).groupBy("policy_id").agg(F.sum("total_gwp").alias("premium"))
    payouts = src.claim_payment_amounts.groupBy("claim_id").agg(F.sum("amount").alias("amount"))
    claims = current_claims(src.claims).select("id", "policy_id").join(payouts, F.col("id") == F.col("claim_id"), "left")
    claims = claims.groupBy("policy_id").agg(F.count("*").alias("claims"), F.sum("amount").alias("paid"))
    countries = src.bookings.select(F.col("id").alias("booking_id"), "country_id")
    policies = live.select(F.col("id").alias("policy_id"), "booking_id", "insurance_partner_id", F.trunc("booking_date", "month").alias("month"))
    rows = policies.join(countries, "booking_id", "left").join(premium, "policy_id", "left").join(claims, "policy_id", "left")
    total = lambda name, zero: F.coalesce(F.sum(name), F.lit(zero)).alias(name)
    months = rows.groupBy("insurance_partner_id", "country_id", "month").agg(
        F.count("*").alias("policies"), total("premium", 0.0), total("claims", 0), total("paid", 0.0))
    return months.withColumn("loss_ratio", F.when(F.col("premium") != 0, F.col("paid") / F.col("premium")))
