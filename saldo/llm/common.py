"""Helpers shared by the corpus operators: running totals and word patterns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldo.session import stored

__all__ = ["SPACE_RUN", "WORD", "bind", "running_total", "short_batches", "stored", "text_udf"]

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_RUN = r"[ \t-\r]+"
WORD = r"[^ \t-\r]+"

# Cells that a group is split into when its rows are numbered.  A group of a
# billion rows then has about 250,000 rows in each window partition.
CELLS = 4096

# Most bytes of texts that a Python worker is handed at once.
BATCH_BYTES = 4 << 20


def short_batches() -> None:
    """Hand rows to Python in batches bounded by size, from now on in this session.

    The default bound suits short rows; with texts, workers would hold many megabytes several times over.
    """
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def text_udf(returns: str):
    """An Arrow function over whole columns that gets :func:`short_batches`."""
    short_batches()
    return F.arrow_udf(returns)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_total(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    name: str,
    amount: Column | None = None,
    cells: int = CELLS,
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows that come earlier in the row's group.

    Without ``amount`` this numbers the rows of each group from 0.  The order
    is a fixed shuffle: a hash of the ``order`` columns deals rows into cells,
    and within a cell rows stand by those columns.  No task sees more than one
    cell, so a group may hold any share of the rows.  ``df`` is read twice and
    should be a stored table.  Rows equal in all ``order`` columns may swap
    places.  NULL is a group and an order value like any other.
    """
    amount = F.lit(1).cast("long") if amount is None else amount
    dealt = df.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)).cast("int")).withColumn("_amount", amount)
    before = (Window.unboundedPreceding, -1)
    totals = dealt.groupBy(*group, "_cell").agg(F.sum("_amount").alias("_total"))
    cells_before = Window.partitionBy(*group).orderBy("_cell").rowsBetween(*before)
    offsets = totals.select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)],
        F.col("_cell").alias("_c"),
        F.coalesce(F.sum("_total").over(cells_before), F.lit(0)).alias("_offset"),
    )
    rows_before = Window.partitionBy(*group, "_cell").orderBy(*order).rowsBetween(*before)
    inner = dealt.withColumn("_inner", F.coalesce(F.sum("_amount").over(rows_before), F.lit(0)))
    same = F.col("_cell") == F.col("_c")
    for i, c in enumerate(group):
        same &= F.col(c).eqNullSafe(F.col(f"_g{i}"))
    return inner.join(offsets, same).select(*df.columns, (F.col("_inner") + F.col("_offset")).alias(name))
