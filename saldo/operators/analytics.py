"""Analyses over the marts: statements, trial balance, positions and profiles."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.dates import as_date
from saldo.functions.money import ASSET, LIABILITY, is_foreign, money
from saldo.functions.text import ledger_prefix
from saldo.operators.accounts import START, END
from saldo.operators.balances import month_edge_balances, rows_of_months
from saldo.operators.fx import with_rate


def _months_array(months: Iterable[dt.date]):
    return F.array(*[F.lit(m) for m in months])


def accounts_per_month(accounts: DataFrame, months: Iterable[dt.date]) -> DataFrame:
    """Distinct (month_start, account_rk) for accounts with a version valid on some day of the month."""
    ms = F.explode(_months_array(months)).alias("month_start")
    v = accounts.select("account_rk", START, END).dropDuplicates().select("*", ms)
    overlap = (F.col(START) <= F.last_day("month_start")) & (F.col(END).isNull() | (F.col(END) >= F.col("month_start"))) \
        & (F.col(END).isNull() | (F.col(END) >= F.col(START)))
    return v.where(overlap).select("month_start", "account_rk").distinct()


def monthly_turnover(turnover: DataFrame, months: Iterable[dt.date]) -> DataFrame:
    """Per (month_start, account_rk): sums of the four turnover columns over the month."""
    return rows_of_months(turnover, months, "month_start").groupBy("month_start", "account_rk").agg(
        F.sum("debet_amount").alias("db"), F.sum("credit_amount").alias("cr"),
        F.sum("debet_amount_rub").alias("db_rub"), F.sum("credit_amount_rub").alias("cr_rub"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def monthly_statement(accounts: DataFrame, balances: DataFrame, turnover: DataFrame,
                      months: Iterable[dt.date]) -> DataFrame:
    """Opening balance, debit and credit turnover and closing balance per month and account."""
    months = list(months)
    base = accounts_per_month(accounts, months)
    t = monthly_turnover(turnover, months)
    edges = month_edge_balances(balances, months, ["balance_out", "balance_out_rub"])
    z = F.lit(0)
    j = base.join(edges, ["month_start", "account_rk"], "left").join(t, ["month_start", "account_rk"], "left")
    return j.select(
        "month_start", "account_rk",
        money(F.col("open_balance_out")).alias("opening"),
        money(F.coalesce(F.col("db"), z)).alias("debit_turnover"),
        money(F.coalesce(F.col("cr"), z)).alias("credit_turnover"),
        money(F.col("close_balance_out")).alias("closing"),
        money(F.col("open_balance_out_rub")).alias("opening_rub"),
        money(F.coalesce(F.col("db_rub"), z)).alias("debit_turnover_rub"),
        money(F.coalesce(F.col("cr_rub"), z)).alias("credit_turnover_rub"),
        money(F.col("close_balance_out_rub")).alias("closing_rub"),
    )


def trial_balance(balances_with_version: DataFrame) -> DataFrame:
    """Rouble balances per day, ledger account and side over the accounts valid that day."""
    b = balances_with_version
    return b.groupBy(
        "on_date", ledger_prefix(F.col("account_number")).alias("ledger_account"),
        F.col("char_type").alias("characteristic"),
    ).agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.count(F.when(F.col("balance_out_rub").isNull(), 1)).alias("n_null"),
        money(F.sum("balance_out_rub")).alias("balance_rub"),
    )


def reconciliation_breaks(accounts: DataFrame, balances: DataFrame, turnover: DataFrame,
                          months: Iterable[dt.date], asset: str = ASSET, liability: str = LIABILITY) -> DataFrame:
    """Account-months where opening plus signed net turnover differs from the closing balance."""
    months = list(months)
    lasts = {m: (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1) for m in months}
    v = accounts.select("account_rk", START, END, "char_type").dropDuplicates()
    last_days = F.explode(F.array(*[F.struct(F.lit(m).alias("month_start"), F.lit(d).alias("last_day"))
                                    for m, d in lasts.items()])).alias("_m")
    v = v.select("*", last_days).select("*", "_m.*").drop("_m")
    v = v.where((F.col(START) <= F.col("last_day")) & (F.col(END).isNull() | (F.col(END) >= F.col("last_day"))))
    v = v.where(F.col("char_type").isin(asset, liability)).select("month_start", "account_rk", "char_type").dropDuplicates()
    t = monthly_turnover(turnover, months)
    edges = month_edge_balances(balances, months, ["balance_out", "balance_out_rub"])
    z = F.lit(0)
    j = v.join(edges, ["month_start", "account_rk"], "left").join(t, ["month_start", "account_rk"], "left")
    opening = F.coalesce(F.col("open_balance_out"), z)
    net = F.coalesce(F.col("db"), z) - F.coalesce(F.col("cr"), z)
    expected = money(F.when(F.col("char_type") == asset, opening + net).otherwise(opening - net))
    closing = money(F.coalesce(F.col("close_balance_out"), z))
    out = j.select("month_start", "account_rk", expected.alias("expected"), closing.alias("closing"))
    return out.where(F.col("expected") != F.col("closing")).withColumn(
        "difference", money(F.col("closing") - F.col("expected")))


def currency_position(balances_with_version: DataFrame, asset: str = ASSET, liability: str = LIABILITY) -> DataFrame:
    """Asset minus liability balances per day and account currency, in units and roubles."""
    b = balances_with_version.where(F.col("char_type").isin(asset, liability))
    z = F.lit(0)
    is_a, is_l = F.col("char_type") == asset, F.col("char_type") == liability
    g = b.groupBy("on_date", "currency_rk").agg(
        F.coalesce(F.sum(F.when(is_a, F.col("balance_out"))), z).alias("assets"),
        F.coalesce(F.sum(F.when(is_l, F.col("balance_out"))), z).alias("liabilities"),
        F.coalesce(F.sum(F.when(is_a, F.col("balance_out_rub"))), z).alias("assets_rub"),
        F.coalesce(F.sum(F.when(is_l, F.col("balance_out_rub"))), z).alias("liabilities_rub"),
    )
    return g.select(
        "on_date", "currency_rk", money(F.col("assets")).alias("assets"),
        money(F.col("liabilities")).alias("liabilities"),
        money(F.col("assets") - F.col("liabilities")).alias("position"),
        money(F.col("assets_rub") - F.col("liabilities_rub")).alias("position_rub"),
    )


def revaluation(balances_with_version: DataFrame, day_rates: DataFrame) -> DataFrame:
    """Foreign-currency balances revalued at the rate covering each day, with the change."""
    b = balances_with_version.where(is_foreign(F.col("currency_code")))
    r = with_rate(b, day_rates, "on_date", "currency_rk")
    revalued = money(F.col("balance_out") * F.col("rate"))
    return r.select(
        "on_date", "account_rk", "rate", revalued.alias("revalued_rub"),
        money(revalued - F.col("balance_out_rub")).alias("delta"),
    )


def dormant(accounts: DataFrame, postings: DataFrame, balances: DataFrame,
            lo: str | dt.date, hi: str | dt.date) -> DataFrame:
    """Accounts valid on every day of lo..hi with no posting on either side in it."""
    lo_c, hi_c = as_date(lo), as_date(hi)
    v = accounts.select("account_rk", START, END, "account_number").dropDuplicates()
    s = F.greatest(F.col(START), lo_c)
    e = F.least(F.coalesce(F.col(END), hi_c), hi_c)
    n_days = F.datediff(hi_c, lo_c) + 1
    covered = v.where(s <= e).select("account_rk", F.explode(F.sequence(s, e)).alias("d")).distinct() \
        .groupBy("account_rk").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == n_days).select("account_rk")
    p = postings.where(F.col("oper_date").between(lo_c, hi_c))
    touched = p.select(F.explode(F.array("credit_account_rk", "debet_account_rk")).alias("account_rk")).distinct()
    quiet = covered.join(touched, "account_rk", "left_anti")
    number = v.where((F.col(START) <= hi_c) & (F.col(END).isNull() | (F.col(END) >= hi_c))) \
        .groupBy("account_rk").agg(F.max("account_number").alias("account_number"))
    closing = balances.where(F.col("on_date") == hi_c).select("account_rk", F.col("balance_out").alias("closing_balance"))
    return quiet.join(number, "account_rk", "left").join(closing, "account_rk", "left").select(
        "account_rk", "account_number", money(F.col("closing_balance")).alias("closing_balance"))


def top_by_turnover(turnover: DataFrame, months: Iterable[dt.date], k: int = 10) -> DataFrame:
    """Per month, the k accounts with the largest rouble turnover on both sides.

    The rank filter lets the planner cut each month to k rows per task before
    the shuffle, so a month never gathers all of its accounts in one task.
    """
    months = list(months)
    t = turnover.withColumn("month_start", F.trunc("on_date", "MM")).where(F.col("month_start").isin(*months))
    z = F.lit(0)
    per = t.groupBy("month_start", "account_rk").agg(
        (F.coalesce(F.sum("credit_amount_rub"), z) + F.coalesce(F.sum("debet_amount_rub"), z)).alias("turnover_rub"))
    w = Window.partitionBy("month_start").orderBy(F.col("turnover_rub").desc(), F.col("account_rk").asc())
    return per.withColumn("rank_no", F.row_number().over(w)).where(F.col("rank_no") <= k).select(
        "month_start", "rank_no", "account_rk", money(F.col("turnover_rub")).alias("turnover_rub"))


def negative_balances(balances: DataFrame) -> DataFrame:
    """Accounts with a negative daily balance: first such day, number of days and the least balance."""
    neg = balances.where(F.col("balance_out") < 0)
    return neg.groupBy("account_rk").agg(
        F.min("on_date").alias("first_date"), F.count(F.lit(1)).alias("days_negative"),
        money(F.min("balance_out")).alias("min_balance"))
