"""Reporting stage of a claim from its status and the note of the change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PLATFORM = "PLATFORM"

# Stage rules in priority order; the first match wins and an unmatched status is
# reported unchanged. Each rule is (status equals, status contains, note
# contains, stage). "{p}" stands for the platform name. A NULL note matches no
# note rule. An insurer rejection is already caught by the "REJECT" rule.
CLAIM_STAGE_RULES: tuple[tuple[str | None, str | None, str | None, str], ...] = (
    ("REQUEST_DOCUMENT", None, "{p}", "{p} PROCESS"),
    (None, "REJECT", None, "5.REJECTED"),
    ("REQUEST_DOCUMENT", None, "INSURER", "INSURANCE PROCESS"),
    ("INITIATED", None, None, "1.INITIATED"),
    ("INSURANCE_APPROVED", None, None, "3.INSURER APPROVED"),
    ("{p}_APPROVED", None, None, "2.{p} VERIFIED"),
    ("PAID", None, None, "4.PAID"),
)

INSURER_APPROVED_STAGE = "3.INSURER APPROVED"


def claim_stage(status: str | Column = "status", note: str | Column = "note",
                platform: str = DEFAULT_PLATFORM) -> Column:
    """One ``CASE WHEN`` chain over status and note; comparisons are exact and case-sensitive."""
    s = F.col(status) if isinstance(status, str) else status
    n = F.col(note) if isinstance(note, str) else note
    expr = None
    for equals, contains, note_contains, stage in CLAIM_STAGE_RULES:
        cond = F.lit(True)
        if equals is not None:
            cond = cond & (s == F.lit(equals.format(p=platform)))
        if contains is not None:
            cond = cond & s.contains(contains.format(p=platform))
        if note_contains is not None:
            cond = cond & F.coalesce(n.contains(note_contains.format(p=platform)), F.lit(False))
        value = F.lit(stage.format(p=platform))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(s)


def approved_time(stage: str | Column, ts: str | Column) -> Column:
    """The time of the latest change when that change left the claim insurer-approved."""
    st = F.col(stage) if isinstance(stage, str) else stage
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.when(st == F.lit(INSURER_APPROVED_STAGE), t)
