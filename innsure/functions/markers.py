"""Recognising test traffic in partner transaction ids."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that mark a partner transaction id as test traffic. Matching is
# case-sensitive, so "TES" also catches ids such as "RATES-1" while "test-1"
# passes; this mirrors how the business has always filtered its marts.
DEFAULT_TEST_MARKERS: tuple[str, ...] = ("TEST", "TES", "PARTNER-RELEASE")


def is_live_transaction(column: str | Column, markers: Sequence[str] = DEFAULT_TEST_MARKERS) -> Column:
    """True when the id is not NULL and contains none of ``markers``.

    Built from ``contains`` so each marker is pushed to the Parquet scan as a
    ``Not(StringContains)`` filter.
    """
    c = F.col(column) if isinstance(column, str) else column
    return reduce(lambda acc, m: acc & ~c.contains(m), markers, c.isNotNull())
