"""How many others an account dealt with lately, from summaries kept per day.

A summary holds a sketch of the account's counterparties of one day.  Sketches
merge without counting anybody twice, so a window over any days needs only their
summaries, never the postings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.dates import as_date, day_number, from_day_number, to_py_date

# Size of a sketch as a power of two.  Merged ones err by 0.8% as a rule, and
# a sketch takes 16 KB at most; those of few counterparties are small and exact.
SKETCH_BITS = 14


def daily_counterparties(postings: DataFrame) -> DataFrame:
    """One summary per account and day: ``n_postings`` and the sketch ``counterparties``.

    Both accounts of a posting are each other's counterparty; a posting within one account is left out.
    """
    sides = F.array(
        F.struct(F.col("debet_account_rk").alias("account_rk"), F.col("credit_account_rk").alias("other")),
        F.struct(F.col("credit_account_rk").alias("account_rk"), F.col("debet_account_rk").alias("other")),
    )
    between = postings.where("debet_account_rk <> credit_account_rk").select(F.col("oper_date").alias("on_date"), F.inline(sides))
    return between.groupBy("on_date", "account_rk").agg(
        F.count(F.lit(1)).alias("n_postings"), F.hll_sketch_agg("other", SKETCH_BITS).alias("counterparties")
    )


def rolling_counterparties(summaries: DataFrame, lo: str | dt.date, hi: str | dt.date, days: int = 30) -> DataFrame:
    """Postings and approximate distinct counterparties of the last ``days`` days, for each day of lo..hi.

    An account has a row for every day whose window holds a posting of it, also
    if that day itself has none.  Rows are shuffled once, by account.
    """
    first = to_py_date(lo) - dt.timedelta(days=days - 1)
    used = summaries.where(F.col("on_date").between(F.lit(first), as_date(hi))).withColumn("day", day_number(F.col("on_date")))
    by_day = Window.partitionBy("account_rk").orderBy("day")
    # Each summary answers for the days up to the next one, as long as it is in the window.
    last = F.least(F.col("day") + (days - 1), F.coalesce(F.lead("day").over(by_day) - 1, F.col("day") + (days - 1)), day_number(as_date(hi)))
    filled = used.withColumn("last", last).select(
        "account_rk", F.posexplode(F.sequence("day", "last")).alias("gap", "day"), "n_postings", "counterparties"
    )
    own = F.col("gap") == 0
    window = by_day.rangeBetween(-(days - 1), 0)
    rolled = filled.select(
        from_day_number(F.col("day")).alias("on_date"), "account_rk",
        F.sum(F.when(own, F.col("n_postings"))).over(window).alias("n_postings"),
        F.hll_sketch_estimate(F.hll_union_agg(F.when(own, F.col("counterparties"))).over(window)).cast("double").alias("approx_counterparties"),
    )
    return rolled.where(F.col("on_date") >= as_date(lo))
