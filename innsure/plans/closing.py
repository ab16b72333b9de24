"""Figures of the monthly closing: premium earned by nights, and claims as they stood."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from innsure.functions.money import premium_per_night
from innsure.plans.views import live_policies
from innsure.sources.tables import SourceTables

def _month(ts: str | Column) -> Column:
    return F.trunc(ts, "month")


def night_lines(src: SourceTables) -> DataFrame:
    """Product lines of live policies with the nights that they insure; repeated lines stay repeated.

    The first night is that of the booking's start date. ``earnable`` is false for a line
    without a premium, a start date or at least one day.
    """
    sold = live_policies(src.policies).select(F.col("id").alias("policy_id"), "booking_id", "insurance_partner_id", _month("booking_date").alias("sold_month"))
    stays = src.bookings.select(F.col("id").alias("booking_id"), "country_id", "room", "days", F.to_date("start_date").alias("first_night"))
    lines = src.products_policies.select("policy_id", "product_id", "product_price").join(sold, "policy_id").join(stays, "booking_id", "left")
    lines = lines.withColumn("gwp", premium_per_night("product_price", "room"))
    known = F.col("gwp").isNotNull() & F.col("first_night").isNotNull()
    return lines.withColumn("earnable", F.coalesce(known & (F.col("days") >= 1), F.lit(False)))


def earned_premium_by_month(lines: DataFrame) -> DataFrame:
    """Premium of the earnable lines by insurer, country, month of sale and month of stay.

    A line is repeated once for each month that it touches, not for each night.
    """
    last = F.date_add("first_night", F.col("days") - 1)
    months = lines.where("earnable").select("*", last.alias("last_night"), F.explode(F.sequence(_month("first_night"), _month(last), F.expr("interval 1 month"))).alias("stay_month"))
    nights = F.datediff(F.least("last_night", F.last_day("stay_month")), F.greatest("first_night", "stay_month")) + 1
    return months.groupBy("insurance_partner_id", "country_id", "sold_month", "stay_month").agg(
        F.sum(nights).alias("nights"), F.sum(F.col("gwp") * nights).alias("earned"))


def claims_at_month_end(src: SourceTables) -> DataFrame:
    """Claims by their status at the end of each month, with the amounts requested and paid by then.

    Each claim's versions become spans of months with one status. Spans are summed before they
    are spread over their months, so no step holds a row for every claim and month.
    """
    changed = src.claims.where("id is not null and updated_at is not null")
    newest = (changed.groupBy("id", _month("updated_at").alias("since"))
              .agg(F.max(F.struct("updated_at", "status", "requested_amount")).alias("version")))
    last = changed.agg(_month(F.max("updated_at")).alias("last_month"))
    following = F.lead("since").over(Window.partitionBy("id").orderBy("since"))
    spans = newest.withColumn("following", following).crossJoin(last).select(
        "id", "since", F.coalesce(F.add_months("following", -1), "last_month").alias("until"), "version.status", "version.requested_amount")
    payouts = (src.claim_payment_amounts.where("created_at is not null")
               .groupBy(F.col("claim_id").alias("id"), _month("created_at").alias("paid_month")).agg(F.sum("amount").alias("paid")))
    paid = spans.join(payouts, "id").select("status", F.greatest("since", "paid_month").alias("since"), "until", F.lit(0).alias("claims"), F.lit(0.0).alias("requested"), "paid")
    stood = spans.select("status", "since", "until", F.lit(1).alias("claims"), F.col("requested_amount").alias("requested"), F.lit(0.0).alias("paid"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("claims", "requested", "paid")]
    rows = stood.unionByName(paid).where("since <= until").groupBy("status", "since", "until").agg(*sums)
    months = rows.withColumn("month_end", F.explode(F.transform(F.sequence("since", "until", F.expr("interval 1 month")), F.last_day)))
    return months.groupBy("month_end", "status").agg(*sums)
