"""Keeps stored claim rows current by following each day's changes to the claims they affect.

A rolling refresh replaces recent policies only; a claim on an older one would keep its old
rows. Here only claims with a change are computed anew, however old their policy is.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsure.functions.temporal import as_date, before_day, on_day
from innsure.plans.views import claims_payout_view
from innsure.sources import warehouse as wh
from innsure.sources.tables import SourceTables

# Where a claim's changes are recorded, with the column that holds its id.
CHANGE_TABLES = {"claims": "id", "claim_histories": "claim_id", "claim_payment_amounts": "claim_id"}
# Claims are stored in ranges of their ids: claims of one time lie together, and so do most changes.
RANGE = "part_range"
RANGE_CLAIMS = 1_000_000


def _ranged(rows: DataFrame) -> DataFrame:
    return rows.withColumn(RANGE, F.floor(F.col("claim_id") / RANGE_CLAIMS))


def _known_before(src: SourceTables, day: dt.date) -> dict[str, DataFrame]:
    """The change tables as they were when a day began; rows without a time always count."""
    return {t: src.table(t).where(before_day("updated_at", day) | F.col("updated_at").isNull()) for t in CHANGE_TABLES}


def build_claim_rows(src: SourceTables, path: str, day: dt.date | str) -> None:
    """Store all claim rows as they were when a day began."""
    known = SourceTables(src.spark, src.root, {**src.given, **_known_before(src, as_date(day))})
    wh.replace_table(_ranged(claims_payout_view(known)), path, RANGE, allow_empty=True)


def refresh_changed_claims(src: SourceTables, path: str, day: dt.date | str) -> None:
    """Bring the stored claim rows up to the end of a day. Ranges without a changed claim are not
    read or written, and running a day again changes nothing."""
    spark, day = src.spark, as_date(day)
    changes = f"{path.rstrip('/')}.changes-{uuid.uuid4().hex[:12]}"
    of_day = [src.table(t).where(on_day("updated_at", day)).select(F.col(c).alias("claim_id")) for t, c in CHANGE_TABLES.items()]
    of_day[0].union(of_day[1]).union(of_day[2]).where("claim_id is not null").distinct().write.parquet(changes)
    try:
        changed = spark.read.parquet(changes)
        known = _known_before(src, day + dt.timedelta(days=1))
        for table, column in CHANGE_TABLES.items():
            known[table] = known[table].join(changed.withColumnRenamed("claim_id", column), column, "left_semi")
        rows = _ranged(claims_payout_view(SourceTables(spark, src.root, {**src.given, **known})))
        touched = [str(r[0]) for r in _ranged(changed).select(RANGE).distinct().collect()]
        kept = wh.read_partitions(spark, path, touched).join(changed, "claim_id", "left_anti")
        wh.replace_partitions(kept.unionByName(rows), path, RANGE, values=touched)
    finally:
        wh.HadoopFS(spark, changes).delete_own(changes)
