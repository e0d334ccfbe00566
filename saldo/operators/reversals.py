"""Which entry each reversal cancels: the latest equal one still open.

Entries open brackets and reversals close them.  The number of open entries
tells which ones belong together: an entry that raises it to n is cancelled by
the next reversal that lowers it from n.  At each such level entries and
reversals take turns, so a reversal's partner is simply the row before it.

The number of open entries is a running sum that cannot fall below zero.  A group
of ordinary size is summed and matched by one task, so its items are shuffled once.
A busy group may hold any share of the rows.  It is summed within slices of time
first and then over its slices, and equal items of one moment are one row until
their levels are told apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.session import stored

SLICE_SECONDS = 60
# Groups with more items than this are busy.
BUSY_ITEMS = 100_000


def _same(keys: Sequence[str]) -> Column:
    """Rows agree in all keys, NULL with NULL."""
    same = F.lit(True)
    for k in keys:
        same &= F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
    return same


def _with_open(moments: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``open``: how many entries of the group are open before each moment.

    With all moments summed up, this is the sum less the lowest sum so far, if that is below zero.
    """
    upto = Window.partitionBy(*keys, "slice").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = stored(moments.withColumn("sum", F.sum(F.col("entries") - F.col("reversals")).over(upto)).withColumn("low", F.min("sum").over(upto)), "moments")
    slices = local.groupBy(*keys, "slice").agg(F.max_by("sum", "at").alias("whole"), F.min("low").alias("lowest"))
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("base", F.coalesce(F.sum("whole").over(earlier), F.lit(0)))
    slices = slices.withColumn("floor", F.least(F.coalesce(F.min(F.col("base") + F.col("lowest")).over(earlier), F.lit(0)), F.lit(0)))
    joined = local.alias("a").join(slices.alias("b"), _same([*keys, "slice"])).select("a.*", "b.base", "b.floor")
    after = F.col("base") + F.col("sum") - F.least(F.col("floor"), F.col("base") + F.col("low"))
    # Before the moment: the state that its own entries and reversals turned into the one after it.
    before = Window.partitionBy(*keys, "slice").orderBy("at")
    return joined.withColumn("after", after).withColumn(
        "open", F.coalesce(F.lag("after").over(before), F.col("base") - F.col("floor"))).select(*moments.columns, "open")


def _moments(items: DataFrame, keys: list[str], at: str, reversal: str) -> DataFrame:
    """How many entries and reversals each group has at each time."""
    return items.groupBy(*keys, F.col(at).alias("at")).agg(F.count_if(~F.col(reversal)).alias("entries"), F.count_if(F.col(reversal)).alias("reversals"))


def _levels(known: DataFrame, *cols: str) -> DataFrame:
    """One row per item of each moment with the level that it opens or ``closes``; reversals that find no open entry have level 0."""
    top = F.col("open") + F.col("entries")
    matched = F.least(top, F.col("reversals"))

    def steps(first: Column, last: Column, closes: bool) -> Column:
        found = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(found, lambda level: F.struct(level.alias("level"), F.lit(closes).alias("closes")))

    alone = F.array_repeat(F.struct(F.lit(0).cast("bigint").alias("level"), F.lit(True).alias("closes")), (F.col("reversals") - matched).cast("int"))
    return known.select(*cols, "at", F.inline(F.concat(steps(F.col("open") + 1, top, False), steps(top - matched + 1, top, True), alone)))


def _row_before(*parts: str) -> Column:
    """Time of the row before at the same level."""
    return F.when(F.col("level") > 0, F.lag("at").over(Window.partitionBy(*parts).orderBy("at", "closes")))


def _match_groups(items: DataFrame, keys: list[str], at: str, reversal: str) -> DataFrame:
    """Match groups that each fit one task."""
    by_time = Window.partitionBy(*keys).orderBy("at")
    upto = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moments = _moments(items.repartition(*keys), keys, at, reversal)
    sums = moments.withColumn("sum", F.sum(F.col("entries") - F.col("reversals")).over(upto)).withColumn("low", F.min("sum").over(upto))
    after = F.col("sum") - F.least(F.col("low"), F.lit(0))
    rows = _levels(sums.withColumn("after", after).withColumn("open", F.lag("after", 1, 0).over(by_time)), *keys)
    return rows.withColumn("entry_at", _row_before(*keys, "level")).where("closes").select(*keys, F.col("at").alias("reversed_at"), "entry_at")


def _match_busy_groups(items: DataFrame, keys: list[str], at: str, reversal: str, slice_seconds: int) -> DataFrame:
    """Match groups of any size by slices of time."""
    moments = _moments(items, keys, at, reversal)
    moments = moments.withColumn("slice", F.floor(F.unix_micros(F.col("at").cast("timestamp")) / (slice_seconds * 1_000_000)))
    rows = stored(_levels(_with_open(moments, keys), *keys, "slice"), "levels")
    paired = rows.withColumn("entry_at", _row_before(*keys, "level", "slice")).where("closes")
    # The first of its slice looks for its partner in the last slice before that has this level.
    ends = rows.where("level > 0").groupBy(*keys, "level", "slice").agg(F.max(F.struct("at", "closes"))["at"].alias("last_at"))
    ends = ends.withColumn("earlier_at", F.lag("last_at").over(Window.partitionBy(*keys, "level").orderBy("slice")))
    return paired.alias("a").join(ends.alias("b"), _same([*keys, "level", "slice"]), "left").select(
        *[F.col(f"a.{k}") for k in keys], F.col("a.at").alias("reversed_at"), F.coalesce("a.entry_at", "b.earlier_at").alias("entry_at"))


def match_reversals(items: DataFrame, keys: Sequence[str], at: str = "at", reversal: str = "reversal", slice_seconds: int = SLICE_SECONDS,
                    busy_items: int = BUSY_ITEMS) -> DataFrame:
    """One row per reversal: its ``keys``, ``reversed_at``, and ``entry_at`` of the entry it cancels, NULL if none is open.

    ``items`` hold entries and reversals, told apart by the boolean ``reversal``.
    Reversals cancel entries with equal keys, NULL with NULL, in the order of
    ``at``; at equal times entries come first.  A reversal that finds no open
    entry stays unmatched.  Repeated rows are items of their own.  Groups of more
    than ``busy_items`` items are matched by slices of ``slice_seconds``.
    """
    keys = list(keys)
    busy = stored(items.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > busy_items).select(*keys), "busy-groups")
    if busy.isEmpty():
        return _match_groups(items, keys, at, reversal)
    named, found = items.alias("a"), busy.alias("b")
    return _match_groups(named.join(found, _same(keys), "left_anti"), keys, at, reversal).unionByName(
        _match_busy_groups(named.join(found, _same(keys), "left_semi"), keys, at, reversal, slice_seconds))
