"""Pairs of postings between the same accounts with nearly the same amount and date: payments that may have been entered twice.

Dates and amounts are cut into bands several times as wide as the allowed
difference.  A posting looks for its partner in its own band, and in the next one
only if it lies that near to the border.  The exact limits decide.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ["debet_account_rk", "credit_account_rk", "currency_rk"]
# Width of a band in allowed differences: wider ones send fewer rows to two bands, narrower ones compare fewer rows.
BAND = 4


def _banded(postings: DataFrame, days: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Each distinct posting in every band where a partner may lie (``first``), and in its own band (``second``)."""
    # The largest allowed distance between logarithms of amounts, with room for rounding.
    reach = -1.001 * math.log(1 - percent / 100) + 1e-9
    log = F.ln(F.col("credit_amount").cast("double"))

    def day_band(later: int) -> Column:
        return F.floor((F.unix_date("oper_date") + later) / (BAND * (days + 1)))

    def amount_band(further: float) -> Column:
        return F.floor((log + further) / (BAND * reach))

    rows = postings.where(F.col("credit_amount") > 0).groupBy(*KEYS, "oper_date", "credit_amount").agg(F.count(F.lit(1)).alias("n"))
    posting = F.struct(F.col("oper_date").alias("date"), F.col("credit_amount").alias("amount"))
    near_days = rows.select(*KEYS, posting.alias("first"), F.col("n").alias("n_first"), F.explode(F.sequence(day_band(0), day_band(days))).alias("day_band"),
                            F.sequence(amount_band(-reach), amount_band(reach)).alias("amount_bands"))
    first = near_days.withColumn("amount_band", F.explode("amount_bands")).drop("amount_bands")
    second = rows.select(*KEYS, posting.alias("second"), F.col("n").alias("n_second"), day_band(0).alias("day_band"), amount_band(0).alias("amount_band"))
    return first, second


def near_equal_pairs(postings: DataFrame, days: int = 3, percent: int = 1) -> DataFrame:
    """One row per pair of postings at most ``days`` apart whose positive amounts differ by at most ``percent`` of the larger.

    Accounts and currency are equal, NULL with NULL.  The first posting of a pair
    is the earlier or, on one day, the smaller one.  Repeated rows are postings of
    their own.  Columns: the keys, first_date, second_date, first_amount,
    second_amount.
    """
    first, second = _banded(postings, days, percent)
    first, second = first.alias("a"), second.alias("b")
    same = (F.col("a.day_band") == F.col("b.day_band")) & (F.col("a.amount_band") == F.col("b.amount_band"))
    for k in KEYS:
        same &= F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
    larger = F.greatest("first.amount", "second.amount")
    close = (F.datediff("second.date", "first.date") <= days) & (100 * F.abs(F.col("second.amount") - F.col("first.amount")) <= percent * larger)
    # Copies of one posting also pair with each other.
    times = F.when(F.col("first") == F.col("second"), F.expr("n_first * (n_first - 1) div 2")).otherwise(F.col("n_first") * F.col("n_second"))
    pairs = first.join(second, same & (F.col("first") <= F.col("second")) & close).withColumn("times", times).where("times > 0")
    return pairs.select(*[F.col(f"a.{k}") for k in KEYS], "first", "second", F.explode(F.sequence(F.lit(1), F.col("times")))).select(
        *KEYS, F.col("first.date").alias("first_date"), F.col("second.date").alias("second_date"),
        F.col("first.amount").alias("first_amount"), F.col("second.amount").alias("second_amount"))
