"""Joins and the newest row per key.

The newest-row operators reduce with an aggregate instead of a window: the
partial aggregate runs before the shuffle, so a key that holds a large share
of all rows (a partner transaction retrying thousands of times) arrives at
its reducer as one row per map task rather than as one enormous group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsure.workspace import new_run_dir

# Joined rows of one key that a single task of a fan-out join makes at most; a key
# with more is dealt to several tasks (see join_fanout).
KEY_PART_ROWS = 1_000_000


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str, tiebreak: str | None = None,
                   null_order_first: bool = True) -> DataFrame:
    """The newest whole row per key.

    Newest means the greatest ``order``; with ``null_order_first`` a NULL
    ``order`` ranks above every value (a change whose time was never written
    counts as the latest). Ties go to the greatest ``tiebreak``. NULL keys form
    their own group. Output columns and types equal the input's.
    """
    o = F.col(order)
    rank: list[Column] = []
    if null_order_first:
        rank.append(o.isNull().alias("_null_first"))
    rank.append(o.alias("_order"))
    if tiebreak is not None:
        rank.append(F.col(tiebreak).alias("_tiebreak"))
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*rank, F.struct(*[F.col(c) for c in rest]).alias("_row"))
    # Keys come out of the grouping itself, so filters on them (for example the
    # join keys of a later join) are pushed below the aggregate to the scan.
    newest = df.groupBy(*keys).agg(F.max(packed).alias("_newest"))
    return newest.select(*[F.col(c) if c in keys else F.col(f"_newest._row.{c}").alias(c) for c in df.columns])


def join_lookups(fact: DataFrame, lookups: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Chain of many-to-one left joins to dimensions, each ``(dimension, key column)``.

    Unmatched fact rows stay, with NULL dimension columns. Spark
    broadcasts those that are small in bytes, so the chain then needs no shuffle.
    """
    out = fact
    for dim, key in lookups:
        out = out.join(dim, key, "left")
    return out


def _left_chain(parent: DataFrame, children: Sequence[DataFrame], key: str) -> DataFrame:
    out = parent
    for child in children:
        out = out.join(child, key, "left")
    return out


def rows_per_key(sides: Sequence[DataFrame], key: str) -> DataFrame:
    """For each key of the first side, ``counts``: its rows in each of ``sides``, counted inside each task first."""
    rows = [s.select(key, *[F.lit(int(i == j)).alias(f"n{j}") for j in range(len(sides))]) for i, s in enumerate(sides)]
    # A NULL key matches nothing in the other sides.
    matching = [rows[0], *(r.where(F.col(key).isNotNull()) for r in rows[1:])]
    return reduce(DataFrame.union, matching).groupBy(key).agg(
        F.array(*[F.sum(f"n{j}") for j in range(len(sides))]).alias("counts")).where(F.col("counts")[0] > 0)


def large_keys(sides: Sequence[DataFrame], key: str, part_rows: int = KEY_PART_ROWS) -> DataFrame:
    """Keys of the first side with more than ``part_rows`` combinations of their rows in ``sides``."""
    return large_counts(rows_per_key(sides, key), key, part_rows)


def large_counts(counts: DataFrame, key: str, part_rows: int = KEY_PART_ROWS) -> DataFrame:
    """Those rows of :func:`rows_per_key` whose key has more than ``part_rows`` combinations.

    ``cuts`` says into how many parts each side's rows of the key are cut, so that a combination
    of parts makes about ``part_rows`` rows.
    """
    size = F.aggregate("counts", F.lit(1.0), lambda product, n: product * F.greatest(n, F.lit(1)))
    # Every side is cut in proportion to the digits of its row count.
    share = 1 - F.log(F.lit(float(part_rows))) / F.log("size")
    return counts.where(F.col(key).isNotNull()).withColumn("size", size).where(F.col("size") > part_rows).select(
        key, "counts", F.transform("counts", lambda n: F.ceil(F.pow(F.greatest(n, F.lit(1)), share))).alias("cuts"))


def _dealt(side: DataFrame, position: int, large: DataFrame, key: str) -> DataFrame:
    """Rows of large keys, each once for every ``_cell`` that its part of the side belongs to.

    A cell is one combination of the sides' parts, numbered like digits of a number.
    A key without rows in the side gets one row of NULLs.
    """
    # Equal rows are numbered, so that they do not all fall into one part.
    columns = [F.col(f"`{c}`") for c in side.columns]
    kept = side.join(large.select(key), key, "left_semi").groupBy(*columns).count()
    numbered = kept.select(*columns, F.explode(F.sequence(F.lit(1), "count")).alias("_copy"))
    absent = large.where(F.col("counts")[position] == 0).select(key)
    rows = numbered.unionByName(absent, allowMissingColumns=True).join(large, key)
    product = lambda cuts: F.aggregate(cuts, F.lit(1).cast("long"), lambda a, n: a * n)
    cut, below = F.col("cuts")[position], product(F.slice("cuts", 1, position))
    part = F.pmod(F.xxhash64(*columns, "_copy"), cut)
    placed = rows.select(*columns, part.alias("_part"), cut.alias("_cut"), below.alias("_below"), (product("cuts") / cut).cast("long").alias("_others"))
    cell = lambda i: F.floor(i / F.col("_below")) * F.col("_below") * F.col("_cut") + F.col("_part") * F.col("_below") + i % F.col("_below")
    cells = F.transform(F.sequence(F.lit(0).cast("long"), F.col("_others") - 1), cell)
    return placed.select(*columns, F.explode(cells).alias("_cell"))


def _whole(side: DataFrame, large: DataFrame, key: str) -> DataFrame:
    """All rows of large keys in every cell."""
    cells = F.aggregate("cuts", F.lit(1).cast("long"), lambda a, n: a * n)
    return side.join(large.select(key, F.explode(F.sequence(F.lit(0).cast("long"), cells - 1)).alias("_cell")), key)


def join_fanout(parent: DataFrame, children: Sequence[DataFrame], key: str,
                part_rows: int | None = KEY_PART_ROWS, bounded: Sequence[int] = ()) -> DataFrame:
    """One-to-many left joins of several child tables on one key: each parent row is
    repeated once per combination of its children's rows, or kept once with NULLs
    for a child it has none of.

    All joins share ``key``, so Spark shuffles each input once by it and never
    reshuffles the multiplied rows. A key with more than ``part_rows`` combinations would
    make all of them in one task. Its rows are instead cut into parts on every side, and each
    combination of parts is joined by itself, with the same result.

    Finding such keys reads the key columns once, when this function is called. They are
    stored in the shared folder, so however many there are, Spark knows their size and none
    passes through the driver. ``part_rows=None`` skips this. Children whose positions
    are in ``bounded`` (a few rows per key by construction, such as a
    newest-row-per-type reduction) count as one row.
    """
    if part_rows is None:
        return _left_chain(parent, children, key)
    spark = parent.sparkSession
    sides = [parent, *children]
    few = [i + 1 for i in bounded]
    path = new_run_dir(spark, "large-keys")
    large_keys([s.where(F.lit(i not in few)) for i, s in enumerate(sides)], key, part_rows).write.parquet(path)
    large = spark.read.parquet(path)
    if large.isEmpty():
        return _left_chain(parent, children, key)
    rest = [s.join(large.select(key), key, "left_anti") for s in sides]
    out = _dealt(parent, 0, large, key)
    for i, child in enumerate(children, 1):
        # A bounded child is not cut: every cell has all of its rows, so a left join is exact.
        rows = _whole(child, large, key) if i in few else _dealt(child, i, large, key)
        out = out.join(rows, [key, "_cell"], "left" if i in few else "inner")
    return _left_chain(rest[0], rest[1:], key).unionByName(out.drop("_cell"))


def pack_children(parent: DataFrame, children: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Each parent row once, with its children's rows: for every child an array named after it
    (NULL if there are none) and its length, ``n_`` and the name. One key's rows must fit in a task.

    All children are grouped and joined together, so a task sorts their rows once."""
    rows = [child.select(key, F.struct(*[c for c in child.columns if c != key]).alias(name)) for name, child in children.items()]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    # Shuffled as plain rows: lists that each task made before would not be fewer.
    packed = together.repartition(key).groupBy(key).agg(
        *[F.when(F.count(name) > 0, F.collect_list(name)).alias(name) for name in children],
        *[F.nullif(F.count(name), F.lit(0)).alias(f"n_{name}") for name in children])
    return parent.join(packed, key, "left")


def unpack_children(packed: DataFrame, names: Sequence[str]) -> DataFrame:
    """The rows of :func:`join_fanout` from those of :func:`pack_children`."""
    for name in names:
        packed = packed.select(*[c for c in packed.columns if c != name], F.inline_outer(name))
    return packed


def join_inner(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``left`` that have a match in ``right``, once per match."""
    return left.join(right, on, "inner")


def join_daily_rate(df: DataFrame, rates: DataFrame, ts: str, rate_day: str = "trx_date") -> DataFrame:
    """Left join each row to the rate row of the calendar day of ``ts``; a day without a
    rate stays NULL (nothing is carried forward). Rates are one row per day,
    so Spark broadcasts them."""
    day = F.to_date(F.col(ts))
    keyed = df.withColumn("_rate_day", day)
    return keyed.join(rates.withColumnRenamed(rate_day, "_rate_day"), "_rate_day", "left").drop("_rate_day")


def existing_rows(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is already in ``target`` (a semi-join; repeats kept)."""
    return batch.join(target.select(*keys), list(keys), "left_semi")


def new_rows(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not yet in ``target`` (an anti-join; repeats kept)."""
    return batch.join(target.select(*keys), list(keys), "left_anti")


def merge_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key the batch does not carry, plus every batch row."""
    return new_rows(target, batch, keys).unionByName(batch.select(*target.columns))
