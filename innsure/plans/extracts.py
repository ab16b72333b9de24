"""Daily extract upsert: stamp one run day's extract and merge it into a target by key."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from innsure.operators import maintenance as mt
from innsure.operators.conform import stamp_run_date
from innsure.sources.scans import scan_table_day


def upsert_day_extract(source: DataFrame, target: str, keys: Sequence[str], date_column: str,
                       run_date: dt.date | str, stamp_column: str = "sent_time") -> tuple[bool, int]:
    """Extract the rows of ``source`` dated on the run day, stamp the run date as a DATE,
    append rows of new keys and replace rows of existing keys whole; never delete.

    Several rows for one key keep the greatest ``date_column``; NULL keys are
    rejected. Returns whether rows were appended and how many were replaced.
    """
    batch = stamp_run_date(scan_table_day(source, date_column, run_date), run_date, stamp_column)
    return mt.upsert_split(batch, target, keys, order=date_column)
