"""Marts kept by account, so that late postings rewrite only the accounts they touch.

Accounts are dealt over a fixed number of parts, and each part is stored on its
own.  Turnover is kept as changes: what a backfill found, and what each later
load added.  Folding in a load stores its turnover under the load's name and then
rewrites the balances of the parts that hold a touched account, each account from
its own earliest day on.  Files of other parts are not written.  A balance that
holds for several days is stored as one row with its first and last day, so what a
load writes grows with the postings and not with the days that follow them.

Both steps replace what an earlier try of the same load wrote, and balances start
from a day that the load leaves as it is, so a stopped load is simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.functions.dates import to_py_date
from saldo.operators import balances as B
from saldo.operators import turnover as TO
from saldo.operators.accounts import END, START
from saldo.plans.storage import Warehouse
from saldo.session import stored
from saldo.sources.tables import Ledger

# Name of the rows that a backfill wrote.
BASE = "base"
TURNOVER, BALANCES = "dm_turnover_by_account", "dm_balance_by_account"


class AccountMarts:
    """Turnover and balances of one warehouse by account, for the days after ``opening`` up to ``hi``.

    ``parts`` is how many parts the accounts are dealt over.  A part should fill
    at least one file, and must keep its meaning for as long as the marts live.
    """

    def __init__(self, spark: SparkSession, root: str, opening: str | dt.date, hi: str | dt.date, parts: int = 64):
        self.wh = Warehouse(spark, root)
        self.opening, self.hi, self.parts = to_py_date(opening), to_py_date(hi), parts
        self.lo = self.opening + dt.timedelta(days=1)

    def _part(self, account: Column) -> Column:
        return F.pmod(F.xxhash64(account), F.lit(self.parts)).cast("int")

    def _dealt(self, rows: DataFrame, load: str) -> DataFrame:
        """The rows with their part, as written by a load."""
        return rows.withColumn("account_part", self._part(F.col("account_rk"))).withColumn("change_id", F.lit(load))

    def turnover(self) -> DataFrame:
        """Daily turnover per account and currency over all changes."""
        sums = [F.sum(c).alias(c) for c in ("credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub")]
        return self.wh.read(TURNOVER).groupBy("on_date", "account_rk", "currency_rk").agg(*sums)

    def balances(self) -> DataFrame:
        """Daily balances; ``restated`` marks those that a later load than the backfill wrote."""
        return self.wh.read(BALANCES).select(
            F.explode(F.sequence("on_date", "last_date")).alias("on_date"), "account_rk", "balance_out", "balance_out_rub",
            (F.col("change_id") != BASE).alias("restated"))

    def backfill(self, lg: Ledger) -> None:
        """Store the opening balances and all turnover and balances, with the legacy rules."""
        parts = range(self.parts)
        later = self.wh.read(TURNOVER).where(F.col("change_id") != BASE).select("account_part", "change_id").distinct()
        self.wh.clear(TURNOVER, [tuple(r) for r in later.collect()])
        turnover = TO.legacy_turnover(lg.postings, lg.rates, self.lo, self.hi)
        self.wh.replace_slices(TURNOVER, self._dealt(turnover, BASE), [(p, BASE) for p in parts])
        seed = stored(B.opening_seed(lg.balances, lg.rates, self.opening), "opening")
        rolled = B.roll_forward(lg.accounts, seed, self.wh.read(TURNOVER), self.lo, self.hi, in_runs=True)
        rows = seed.withColumn("last_date", F.col("on_date")).unionByName(rolled)
        self.wh.replace_slices(BALANCES, self._dealt(rows, BASE), [(p,) for p in parts])

    def fold_in(self, postings: DataFrame, accounts: DataFrame, rates: DataFrame, load: str) -> list[int]:
        """Add late postings under the name ``load``; returns the parts that were rewritten.

        An account is touched if a posting within the days of the marts credits it.
        """
        changes = stored(TO.legacy_turnover(postings, rates, self.lo, self.hi), "late-turnover")
        touched = changes.groupBy("account_rk").agg(F.min("on_date").alias("first_day"))
        touched = stored(touched.withColumn("account_part", self._part(F.col("account_rk"))), "touched-accounts")
        parts = sorted(r["account_part"] for r in touched.select("account_part").distinct().collect())
        if not parts:
            return []
        self.wh.replace_slices(TURNOVER, self._dealt(changes, load), [(p, load) for p in parts])

        first = touched.select("account_rk", "first_day")
        before = self.wh.read(BALANCES).where(F.col("account_part").isin(parts)).join(first, "account_rk", "left")
        day_before = F.date_sub("first_day", 1)
        seed = before.where(day_before.between(F.col("on_date"), F.col("last_date"))).select(
            day_before.alias("on_date"), "account_rk", "balance_out", "balance_out_rub")
        turnover = self.wh.read(TURNOVER).where(F.col("account_part").isin(parts)).join(first, "account_rk").where("on_date >= first_day")
        versions = accounts.join(first, "account_rk").where(F.col(END).isNull() | (F.col(END) >= F.col("first_day")))
        versions = versions.withColumn(START, F.greatest(START, "first_day")).drop("first_day")
        restated = B.roll_forward(versions, seed, turnover, self.lo, self.hi, own_starts=True, in_runs=True)

        kept = before.where("first_day IS NULL OR on_date < first_day").withColumn("last_date", F.least("last_date", day_before)).drop("first_day")
        # Written aside first: the parts are replaced only once all their rows are there.
        self.wh.replace_slices(BALANCES, stored(kept.unionByName(self._dealt(restated, load)), "restated-parts"), [(p,) for p in parts])
        return parts
