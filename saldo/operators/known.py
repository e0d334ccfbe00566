"""Daily balances as they were known on each later day.

A posting that arrives late changes the balances of every day since its business
day.  What a report showed on some day is therefore found by taking away from
today's balances whatever had not arrived by then.  Only late arrivals are
spread over the days that they changed; all other balances have one version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.dates import as_date
from saldo.functions.money import ASSET, LIABILITY, money, side_sign
from saldo.operators.fx import exact_rate_lookup, with_rate
from saldo.schemas import MONEY

AMOUNTS = ("balance_out", "balance_out_rub")


def late_turnover(postings: DataFrame, rates: DataFrame, lo: str | dt.date, hi: str | dt.date) -> DataFrame:
    """Debit minus credit per credited account, business day and later day of arrival.

    A day's balance is first known a day later, so postings that arrive by then
    are not late.  A posting without a time of arrival counts as known from the start.
    """
    arrived = F.to_date("loaded_at")
    late = postings.where(F.col("oper_date").between(as_date(lo), as_date(hi)) & (arrived > F.date_add("oper_date", 1)))
    sums = late.groupBy("oper_date", F.col("credit_account_rk").alias("account_rk"), "currency_rk", arrived.alias("arrived")).agg(
        (F.coalesce(F.sum("debet_amount"), F.lit(0)) - F.coalesce(F.sum("credit_amount"), F.lit(0))).alias("net")
    )
    return with_rate(sums, exact_rate_lookup(rates), "oper_date", "currency_rk").groupBy("account_rk", "oper_date", "arrived").agg(
        money(F.sum("net")).alias("net"), money(F.sum(F.col("net") * F.col("rate"))).alias("net_rub")
    )


def balances_as_known(balances: DataFrame, late: DataFrame) -> DataFrame:
    """One row per account, day and longest run of days on which the day's balance was known to be the same.

    ``balances`` has today's balances with ``char_type``, and ``late`` is what
    :func:`late_turnover` gives.  A balance is known from the next day on; the
    last run has no end.  A late posting changes the days from its own up to the
    account's next restart from zero: a day without a valid version or of unknown side.
    Both tables are read twice and should be stored.
    """
    signed = balances.withColumn("sign", side_sign(F.col("char_type"), ASSET, LIABILITY))
    by_account = Window.partitionBy("account_rk").orderBy("on_date")
    carried = signed.where(F.col("sign").isNotNull()).withColumn("run", F.date_sub("on_date", F.row_number().over(by_account)))
    carried = carried.withColumn("run_end", F.max("on_date").over(Window.partitionBy("account_rk", "run")))

    reached = late.join(carried.select("account_rk", F.col("on_date").alias("oper_date"), "sign", "run_end"), ["account_rk", "oper_date"])
    # A day whose balance was not known before the posting arrived has no other version.
    days = F.sequence("oper_date", F.least("run_end", F.date_sub("arrived", 2)))
    changes = reached.select("account_rk", F.explode(days).alias("on_date"), F.col("arrived").alias("known_from"),
                             (F.col("sign") * F.col("net")).alias("change"), (F.col("sign") * F.col("net_rub")).alias("change_rub"))
    changes = changes.groupBy("account_rk", "on_date", "known_from").agg(
        F.sum("change").cast(MONEY).alias("change"), F.sum("change_rub").cast(MONEY).alias("change_rub")
    ).where("change <> 0 OR change_rub <> 0")

    first = signed.select("account_rk", "on_date", F.date_add("on_date", 1).alias("known_from"), *AMOUNTS)
    versions = first.unionByName(changes, allowMissingColumns=True)
    one_day = Window.partitionBy("account_rk", "on_date")
    in_order = one_day.orderBy("known_from")
    after = in_order.rowsBetween(1, Window.unboundedFollowing)

    def known(amount: str, change: str):
        return money(F.max(amount).over(one_day) - F.coalesce(F.sum(change).over(after), F.lit(0))).alias(amount)

    return versions.select(
        "on_date", "account_rk", "known_from", F.date_sub(F.lead("known_from").over(in_order), 1).alias("known_to"),
        known("balance_out", "change"), known("balance_out_rub", "change_rub"),
    )
