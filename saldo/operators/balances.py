"""Opening balances and the daily balance mart.

The balance of an account version valid on day d follows the legacy rule::

    prev = balance(d - 1), or 0 when absent or NULL
    net  = Σ debet_amount - Σ credit_amount over the day's turnover rows
    balance(d) = prev + net  for the asset side, prev - net for the liability
                 side, NULL for any other side

so a validity gap or an unknown-side day restarts the account from 0, an
account opening after the first day ignores its snapshot, and turnover on a
day the account is not valid never reaches a balance.

``roll_forward`` evaluates the rule for a whole range at once instead of day
by day: versions, the opening snapshot and daily turnover are brought
together with one shuffle by account, and the recursion becomes running sums
that start again with each restart.  Only rows that change a balance are sorted
and summed; the days on which it stays the same are filled in last.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.dates import as_date, day_number, from_day_number, to_py_date
from saldo.functions.money import ASSET, LIABILITY, money, side_sign
from saldo.operators.accounts import checked_versions, valid_on
from saldo.operators.common import fail_where, key_text
from saldo.operators.fx import exact_rate_lookup, validity_rate_lookup, with_rate
from saldo.schemas import MONEY

# Row kinds inside the roll-forward, in their order within a day.
VERSION, SEED, MOVE = 0, 1, 2


def opening_snapshot(balances: DataFrame, opening: str | dt.date) -> DataFrame:
    """Snapshot rows dated ``opening``; repeated ones count once, and two different ones for an account fail the job."""
    o = as_date(opening)
    snap = (
        balances.where(F.col("on_date") == o)
        .select("on_date", "account_rk", "currency_rk", "balance_out")
        .repartition("account_rk")
        .dropDuplicates()
    )
    snap = snap.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("account_rk")))
    return fail_where(
        snap, F.col("_n") > 1,
        F.concat(F.lit("conflicting opening balances for "), key_text("account_rk")),
    )


def opening_seed(balances: DataFrame, rates: DataFrame, opening: str | dt.date, rate_match: str = "exact") -> DataFrame:
    """Opening balance rows for day ``opening`` with the rouble value at that day's rate.

    Every snapshot row dated ``opening`` gives one row; the account dimension
    is not consulted.  Identical repeated rows count once; two different rows
    for one account fail the job.  Columns: on_date, account_rk, balance_out,
    balance_out_rub (DECIMAL(38,6)).  ``rate_match='validity'`` values the
    snapshot at the rate in force that day instead of one starting on it.
    """
    snap = opening_snapshot(balances, opening)
    lookup = validity_rate_lookup(rates, opening, opening) if rate_match == "validity" else exact_rate_lookup(rates)
    rated = with_rate(snap, lookup, "on_date", "currency_rk")
    return rated.select(
        "on_date", "account_rk",
        money(F.col("balance_out")).alias("balance_out"),
        money(F.col("balance_out") * F.col("rate")).alias("balance_out_rub"),
    )


def roll_forward(accounts: DataFrame, seed: DataFrame, turnover: DataFrame,
                 lo: str | dt.date, hi: str | dt.date,
                 asset: str = ASSET, liability: str = LIABILITY, with_version: bool = False,
                 own_starts: bool = False, in_runs: bool = False) -> DataFrame:
    """Balance mart rows for every valid account version and day of lo..hi.

    ``seed`` holds balances dated lo - 1 (on_date, account_rk, balance_out,
    balance_out_rub); ``turnover`` any number of rows per account and day
    with credit_amount, debet_amount and their _rub columns.  Identical
    repeated versions count once; two different versions valid on one day, or
    two different seed rows for one account, fail the job.  With
    ``with_version`` the attributes of the version valid that day
    (account_number, char_type, currency_rk, currency_code) are appended, so
    callers need no second join with the calendar.  With ``own_starts`` each
    account has its seed on the day before its own first day, and neither
    versions nor turnover before that day.  With ``in_runs`` a balance that holds
    for several days is one row, from ``on_date`` to ``last_date``.
    """
    lo_c, hi_c = as_date(lo), as_date(hi)
    z = F.lit(0).cast(MONEY)

    def unit(df: DataFrame, kind: int, day: Column, version: Column, a: Column, b: Column) -> DataFrame:
        return df.select("account_rk", day_number(day).alias("day"), F.lit(kind).alias("kind"), version.alias("v"),
                         F.coalesce(a.cast(MONEY), z).alias("a"), F.coalesce(b.cast(MONEY), z).alias("b"))

    # A version goes on with the balance of the one before it if no day lies between them and that one's side is known.
    earlier = Window.partitionBy("account_rk").orderBy("from_date", "to_date")
    goes_on = F.lag(F.when(F.col("char_type").isin(asset, liability), F.date_add("to_date", 1))).over(earlier).eqNullSafe(F.col("from_date"))
    attributes = ["account_number", "char_type", "currency_rk", "currency_code"] if with_version else []
    versions = checked_versions(accounts, lo, hi).withColumn("v", F.struct(
        day_number(F.col("from_date")).alias("first"), day_number(F.col("to_date")).alias("last"),
        side_sign(F.col("char_type"), asset, liability).alias("sign"), (~goes_on).alias("restarts"), *attributes))
    v_rows = unit(versions, VERSION, F.col("from_date"), F.col("v"), z, z)
    no_version = F.lit(None).cast(v_rows.schema["v"].dataType)

    amounts = F.struct("balance_out", "balance_out_rub")
    opening = (seed if own_starts else seed.where(F.col("on_date") == F.date_sub(lo_c, 1))).groupBy("account_rk", "on_date").agg(
        F.min(amounts).alias("least"), F.max(amounts).alias("most"))
    opening = fail_where(opening, F.col("least") != F.col("most"),
                         F.concat(F.lit("conflicting opening balances for "), key_text("account_rk")))
    s_rows = unit(opening, SEED, F.date_add("on_date", 1), no_version, F.col("most.balance_out"), F.col("most.balance_out_rub"))
    m_rows = unit(
        turnover.where(F.col("on_date").between(lo_c, hi_c)), MOVE, F.col("on_date"), no_version,
        F.coalesce(F.col("debet_amount"), z) - F.coalesce(F.col("credit_amount"), z),
        F.coalesce(F.col("debet_amount_rub"), z) - F.coalesce(F.col("credit_amount_rub"), z),
    )

    # One shuffle and one sort by account, over the rows that change a balance.
    rows = v_rows.unionByName(s_rows).unionByName(m_rows).repartition("account_rk")
    by_day = Window.partitionBy("account_rk").orderBy("day", "kind")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({"v": F.last("v", ignorenulls=True).over(so_far), "next_day": F.lead("day").over(by_day)})

    def counted(amount: str) -> Column:
        """What the row adds to the balance: nothing on a day without a valid version of a known side."""
        opens = (F.col("kind") == SEED) & F.col("v.restarts") & (F.col("v.first") == F.col("day"))
        moves = (F.col("kind") == MOVE) & (F.col("day") <= F.col("v.last"))
        signed = F.when(F.col("v.sign") == 1, F.col(amount)).when(F.col("v.sign") == -1, -F.col(amount))
        return F.coalesce(F.when(opens, F.col(amount)).when(moves, signed), z)

    sums = rows.select("account_rk", "day", "kind", "v", "next_day",
                       F.sum(counted("a")).over(so_far).alias("sum"), F.sum(counted("b")).over(so_far).alias("sum_rub"))
    restart = F.when((F.col("kind") == VERSION) & F.col("v.restarts"), F.struct("sum", "sum_rub"))
    held = sums.withColumn("before", F.last(restart, ignorenulls=True).over(so_far))
    # A balance holds until the day before the account's next row, or until its version ends.
    until = F.least(F.col("v.last"), F.col("next_day") - 1)
    is_known = F.col("v.sign").isNotNull()
    runs = held.where((F.col("day") <= F.col("v.last")) & (F.col("day") <= until))
    balances = [
        "account_rk",
        money(F.when(is_known, F.col("sum") - F.col("before.sum"))).alias("balance_out"),
        money(F.when(is_known, F.col("sum_rub") - F.col("before.sum_rub"))).alias("balance_out_rub"),
        *[F.col(f"v.{c}").alias(c) for c in attributes],
    ]
    if in_runs:
        return runs.select(from_day_number(F.col("day")).alias("on_date"), from_day_number(until).alias("last_date"), *balances)
    return runs.select(F.explode(F.sequence("day", until)).alias("day"), *balances).withColumn(
        "day", from_day_number(F.col("day"))).withColumnRenamed("day", "on_date")


def balance_step(accounts: DataFrame, previous: DataFrame, turnover: DataFrame, d: str | dt.date,
                 asset: str = ASSET, liability: str = LIABILITY) -> DataFrame:
    """Balances of day ``d`` from stored balances of d - 1 and the turnover of d.

    For each account version valid on d: prev is the stored d - 1 balance (0
    when absent or NULL) and the day's net turnover is added with the side's
    sign.  Equals ``roll_forward`` rows of day d.
    """
    day = to_py_date(d)
    d_c, prev_c = as_date(day), as_date(day - dt.timedelta(days=1))
    versions = checked_versions(accounts, day, day).select("account_rk", "char_type")
    prev = previous.where(F.col("on_date") == prev_c).select(
        "account_rk", F.col("balance_out").alias("p"), F.col("balance_out_rub").alias("p_rub")
    ).dropDuplicates()
    prev = prev.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("account_rk")))
    prev = fail_where(prev, F.col("_n") > 1,
                      F.concat(F.lit("two stored balances for "), key_text("account_rk"))).drop("_n")
    z = F.lit(0)
    net = turnover.where(F.col("on_date") == d_c).groupBy("account_rk").agg(
        (F.coalesce(F.sum("debet_amount"), z) - F.coalesce(F.sum("credit_amount"), z)).alias("net"),
        (F.coalesce(F.sum("debet_amount_rub"), z) - F.coalesce(F.sum("credit_amount_rub"), z)).alias("net_rub"),
    )
    joined = versions.join(prev, "account_rk", "left").join(net, "account_rk", "left")
    sign = side_sign(F.col("char_type"), asset, liability)
    return joined.select(
        d_c.alias("on_date"), "account_rk",
        money(F.coalesce(F.col("p"), z) + sign * F.coalesce(F.col("net"), z)).alias("balance_out"),
        money(F.coalesce(F.col("p_rub"), z) + sign * F.coalesce(F.col("net_rub"), z)).alias("balance_out_rub"),
    )


def prior_day_balances(accounts: DataFrame, balances: DataFrame, d: str | dt.date) -> DataFrame:
    """For every account with a version valid on d, its balance of d - 1 (0 when absent or NULL)."""
    day = to_py_date(d)
    d_c, prev_c = as_date(day), as_date(day - dt.timedelta(days=1))
    accts = valid_on(accounts, day).select("account_rk").distinct()
    prev = balances.where(F.col("on_date") == prev_c).select(
        "account_rk", F.col("balance_out").alias("p"), F.col("balance_out_rub").alias("p_rub")
    )
    z = F.lit(0)
    return accts.join(prev, "account_rk", "left").select(
        d_c.alias("on_date"), "account_rk",
        money(F.coalesce(F.col("p"), z)).alias("prev_balance_out"),
        money(F.coalesce(F.col("p_rub"), z)).alias("prev_balance_out_rub"),
    )


def month_edge_balances(balances: DataFrame, months: Iterable[dt.date], measures: Iterable[str]) -> DataFrame:
    """Per account and month: each measure the day before the month (``open_*``) and on its last day (``close_*``).

    Keyed by ``month_start``.  Both edges come from one pass over the balances,
    so a balance mart computed in the same plan is computed once.
    """
    months, measures = list(months), list(measures)
    before = [m - dt.timedelta(days=1) for m in months]
    last = [(m.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1) for m in months]

    def edge(month: Column, at_open: bool) -> Column:
        values = [F.when(F.lit(at_open == (side == "open")), F.col(m)).alias(f"{side}_{m}") for side in ("open", "close") for m in measures]
        return F.struct(month.alias("month_start"), *values)

    edges = F.array(edge(F.date_add("on_date", 1), True), edge(F.trunc("on_date", "MM"), False))
    rows = balances.where(F.col("on_date").isin(*before, *last)).select("account_rk", "on_date", F.inline(edges))
    rows = rows.where(F.col("month_start").isin(*months) & (F.col("on_date").isin(*last) | (F.col("on_date") < F.col("month_start"))))
    return rows.groupBy("account_rk", "month_start").agg(
        *[F.max(f"{side}_{m}").alias(f"{side}_{m}") for side in ("open", "close") for m in measures])


def rows_of_months(rows: DataFrame, months: Iterable[dt.date], name: str) -> DataFrame:
    """The rows dated in months that start on the given dates, with that start as column ``name``.

    Months in a row are picked as one range of days, and the added column is never
    NULL.  The planner then sees the rows that a roll-forward over the same range
    reads, and computes them once for both.
    """
    firsts = sorted(set(months))
    after = [(m + dt.timedelta(days=31)).replace(day=1) for m in firsts]
    month = F.trunc("on_date", "MM")
    picked = rows.where(F.col("on_date").between(as_date(firsts[0]), as_date(after[-1] - dt.timedelta(days=1))))
    if firsts[1:] != after[:-1]:
        picked = picked.where(month.isin(*firsts))
    return picked.withColumn(name, F.coalesce(month, F.lit(firsts[0])))
