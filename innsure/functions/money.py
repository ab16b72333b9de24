"""Premium, revenue and currency rules of the finance marts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NET_REVENUE_RATE = 0.1

# How each booking country's local amount becomes USD. Rates are units of the
# home currency per one USD, PHP or THB on the booking day.
#   "per_usd":      x / usd
#   ("fixed", k):   x * k              (no daily rate needed)
#   ("cross", c):   (x * c) / usd      (via the rate of currency c)
# Any other or NULL country converts to 0.
DEFAULT_USD_RULES: Mapping[int, object] = {
    96: "per_usd",
    217: ("fixed", 0.000043),
    160: ("cross", "php"),
    8: ("cross", "thb"),
}


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def premium_per_night(price: str | Column, rooms: str | Column) -> Column:
    """Gross written premium per night: price times rooms."""
    return _c(price) * _c(rooms)


def gross_premium(price: str | Column, rooms: str | Column, days: str | Column) -> Column:
    """Total gross written premium: (price * rooms) * days, in double precision."""
    return (_c(price) * _c(rooms)) * _c(days)


def net_revenue(premium: str | Column, rate: float = NET_REVENUE_RATE) -> Column:
    """Net revenue: a fixed share of total premium, unrounded."""
    return _c(premium) * F.lit(float(rate))


def _safe_div(num: Column, den: Column) -> Column:
    # A missing or zero rate gives NULL instead of failing the job.
    return F.try_divide(num, F.nullif(den, F.lit(0.0)))


def to_usd(amount: str | Column, country: str | Column, rules: Mapping[int, object] = DEFAULT_USD_RULES,
           usd: str | Column = "usd", rates: Mapping[str, str | Column] | None = None) -> Column:
    """Convert a local amount to USD by the booking country's rule."""
    x = _c(amount)
    ctry = _c(country)
    u = _c(usd)
    rates = rates or {}
    expr = None
    for code, rule in rules.items():
        if rule == "per_usd":
            value = _safe_div(x, u)
        elif rule[0] == "fixed":
            value = x * F.lit(float(rule[1]))
        elif rule[0] == "cross":
            value = _safe_div(x * _c(rates.get(rule[1], rule[1])), u)
        else:
            raise ValueError(f"unknown conversion rule {rule!r}")
        cond = ctry == F.lit(code)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(0.0))
