"""Exchange gain on foreign-currency accounts, first in, first out.

Money that leaves an account uses up what came in before it, in order, and is
valued at the rates of the days it came in.  Laid end to end, all inflows of an
account form one line of money, and all outflows another; an outflow covers the
same stretch on both.  The cost of the first x units of the line rises evenly
within each inflow, so an outflow's cost is the difference of two points on that
curve.  Finding the inflow that holds a point takes one sort, and no inflow is
ever paired with an outflow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.dates import as_date, to_py_date
from saldo.functions.money import ASSET, LIABILITY, money
from saldo.operators.accounts import version_on_day
from saldo.operators.balances import opening_snapshot
from saldo.operators.fx import validity_rate_lookup, with_rate

KEY = ["account_rk", "currency_rk"]


def daily_flows(postings: DataFrame, balances: DataFrame, accounts: DataFrame, rates: DataFrame,
                opening: str | dt.date, hi: str | dt.date) -> DataFrame:
    """Money that came into and left each foreign-currency account per day, from the opening balance on.

    The opening balance comes in on its date, or leaves if it is negative.  A
    posting leg counts if the account's version of that day has a side and the
    posting's currency.  Columns: on_date, account_rk, currency_rk, inflow, outflow.
    """
    foreign = rates.select("currency_rk").distinct()
    lo = F.date_add(as_date(opening), 1)
    legs = F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"), F.col("credit_amount").alias("moved")),
        F.struct(F.col("debet_account_rk").alias("account_rk"), (-F.col("debet_amount")).cast(postings.schema["credit_amount"].dataType).alias("moved")),
    )
    moved = F.col("moved")
    up, down = F.sum(F.when(moved > 0, moved).otherwise(0)).alias("up"), F.sum(F.when(moved < 0, -moved).otherwise(0)).alias("down")
    # Summed per day first: a busy account meets its versions as a few rows a day.
    by_day = postings.where(F.col("oper_date").between(lo, as_date(hi))).join(F.broadcast(foreign), "currency_rk", "left_semi").select(
        F.col("oper_date").alias("on_date"), "currency_rk", F.inline(legs)).groupBy("on_date", *KEY).agg(up, down)
    first = to_py_date(opening) + dt.timedelta(days=1)
    sided = version_on_day(by_day, accounts, "account_rk", "on_date", first, hi, ["char_type", "currency_rk"])
    sided = sided.where((F.col("_v_currency_rk") == F.col("currency_rk")) & F.col("_v_char_type").isin(ASSET, LIABILITY))
    swapped = F.col("_v_char_type") == ASSET
    flows = sided.select("on_date", *KEY, F.when(swapped, F.col("down")).otherwise(F.col("up")).alias("inflow"),
                         F.when(swapped, F.col("up")).otherwise(F.col("down")).alias("outflow"))
    start, zero = F.col("balance_out"), F.lit(0)
    opened = opening_snapshot(balances, opening).join(F.broadcast(foreign), "currency_rk", "left_semi").where(start.isNotNull()).select(
        "on_date", *KEY, F.greatest(start, zero).alias("inflow"), F.greatest(-start, zero).alias("outflow"))
    return flows.unionByName(opened).select("on_date", *KEY, money(F.col("inflow")).alias("inflow"), money(F.col("outflow")).alias("outflow"))


def fifo_gains(flows: DataFrame, rates: DataFrame, opening: str | dt.date, hi: str | dt.date) -> DataFrame:
    """One row per account, currency and day with an outflow after ``opening``.

    ``covered`` is the part of the outflow that had come in by that day.  The rest
    stays without cost, also if money comes in later.  ``cost_rub`` is the covered
    part at the rates of the days it came in, and ``gain_rub`` what it was worth
    more on the day it left.  Days without a rate count at 1.
    """
    by_account = Window.partitionBy(*KEY)
    so_far = by_account.orderBy("on_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rated = with_rate(flows, validity_rate_lookup(rates, opening, hi), "on_date", "currency_rk")
    sums = rated.select(
        "*", F.sum("inflow").over(so_far).alias("came"), F.sum("outflow").over(so_far).alias("left"),
        F.sum(F.col("inflow") * F.col("rate")).over(so_far).alias("cost"))
    # Each day gives up to three places on the line: where its inflow begins, and where its outflow begins and ends.
    inflow = F.struct(
        (F.col("came") - F.col("inflow")).alias("start"), F.col("rate").alias("rate"), (F.col("cost") - F.col("inflow") * F.col("rate")).alias("before"))

    def place(at, lot, sign):
        return F.struct(money(at).alias("at"), lot.alias("lot"), F.lit(sign).alias("sign"))

    no_lot = F.when(F.lit(False), inflow)
    places = F.array_compact(F.array(
        F.when(F.col("inflow") > 0, place(inflow["start"], inflow, 0)),
        F.when(F.col("outflow") > 0, place(F.least(F.col("left") - F.col("outflow"), F.col("came")), no_lot, -1)),
        F.when(F.col("outflow") > 0, place(F.least(F.col("left"), F.col("came")), no_lot, 1)),
    ))
    along = by_account.orderBy("at", F.abs("sign")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = sums.select("on_date", *KEY, "outflow", F.col("rate").alias("day_rate"), F.inline(places)).withColumn(
        "lot", F.last("lot", ignorenulls=True).over(along)).where("sign <> 0")
    cost = F.coalesce(F.col("lot.before") + (F.col("at") - F.col("lot.start")) * F.col("lot.rate"), F.lit(0))
    days = found.where(F.col("on_date") > as_date(opening)).groupBy("on_date", *KEY).agg(
        F.max("outflow").alias("outflow"), F.sum(F.col("sign") * F.col("at")).alias("covered"),
        F.sum(F.col("sign") * cost).alias("cost_rub"), F.max("day_rate").alias("day_rate"))
    return days.select("on_date", *KEY, money(F.col("outflow")).alias("outflow"), money(F.col("covered")).alias("covered"),
                       money(F.col("cost_rub")).alias("cost_rub"), money(F.col("covered") * F.col("day_rate") - F.col("cost_rub")).alias("gain_rub"))
