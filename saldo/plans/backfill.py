"""Stored daily marts: backfill, single-day steps, resume after a stop and late-data restatement.

Every write replaces exactly the requested dates, so any of these can be
rerun.  The range is stored in stretches of days; both marts of a stretch are
written before its days are marked complete, and the marks of days about to be
rewritten are withdrawn first.  A restart trusts only these marks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.functions.dates import to_py_date
from saldo.operators import balances as B
from saldo.operators import turnover as TO
from saldo.plans.storage import Warehouse, holds_files
from saldo.sources.tables import Ledger

PROGRESS_SCHEMA = "on_date date, complete boolean, entry long"
# Days stored and marked together by a backfill.
STRETCH_DAYS = 31
# Names the turnover that a backfill stored among the changes that streams add to.
BASE_CHANGE = "base"


def days_between(lo: dt.date, hi: dt.date) -> list[dt.date]:
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


class MartStore:
    """The turnover, balance and report tables of one warehouse, plus backfill progress."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.wh = Warehouse(spark, root)
        self.progress_path = f"{self.wh.root}/logs/mart_progress"

    # ------------------------------------------------------------- progress
    def _progress(self) -> DataFrame | None:
        found = holds_files(self.spark, self.progress_path)
        return self.spark.read.schema(PROGRESS_SCHEMA).parquet(self.progress_path) if found else None

    def completed_days(self) -> list[dt.date]:
        """Days whose latest mark says that both marts are stored."""
        marks = self._progress()
        if marks is None:
            return []
        latest = marks.groupBy("on_date").agg(F.max_by("complete", "entry").alias("complete"))
        return sorted(r["on_date"] for r in latest.where("complete").collect())

    def _mark(self, days: list[dt.date], complete: bool) -> None:
        if days:
            marks = self._progress()
            entry = (marks.agg(F.max("entry")).first()[0] or 0) + 1 if marks is not None else 1
            rows = self.spark.createDataFrame([(d, complete, entry) for d in days], PROGRESS_SCHEMA)
            rows.coalesce(1).write.mode("append").parquet(self.progress_path)

    def mark_done(self, days: list[dt.date]) -> None:
        self._mark(days, True)

    def withdraw(self, days: list[dt.date]) -> None:
        """Take back the marks of days that are about to be rewritten."""
        self._mark(sorted(set(days) & set(self.completed_days())), False)

    # ---------------------------------------------------------------- marts
    def write_turnover(self, turnover: DataFrame, lo: dt.date, hi: dt.date) -> None:
        """Replace the turnover of lo..hi, also as the base that streamed postings of these days add to."""
        days = days_between(lo, hi)
        stale = self.wh.read("dm_turnover_delta").where(F.col("on_date").between(F.lit(lo), F.lit(hi)))
        self.wh.clear("dm_turnover_delta", [tuple(r) for r in stale.select("on_date", "change_id").distinct().collect()])
        if "currency_rk" in turnover.columns:
            base = turnover.withColumn("change_id", F.lit(BASE_CHANGE))
            self.wh.replace_slices("dm_turnover_delta", base, [(d, BASE_CHANGE) for d in days])
            turnover = self.wh.read("dm_turnover_delta").where(F.col("on_date").between(F.lit(lo), F.lit(hi)))
        # The stored base has its own files for each day.
        self.wh.replace_slices("dm_account_turnover_f", turnover, [(d,) for d in days], gathered="currency_rk" in turnover.columns)

    def write_balances(self, balances: DataFrame, lo: dt.date, hi: dt.date) -> None:
        """Replace the balances of lo..hi; with a column ``last_date`` a row stands for each day from ``on_date`` to that day."""
        in_runs = "last_date" in balances.columns
        rows = _spread_over_days(balances) if in_runs else balances
        self.wh.replace_slices("dm_account_balance_f", rows, [(d,) for d in days_between(lo, hi)], gathered=in_runs)

    def turnover(self) -> DataFrame:
        return self.wh.read("dm_account_turnover_f")

    def balances(self) -> DataFrame:
        return self.wh.read("dm_account_balance_f")


def _spread_over_days(runs: DataFrame) -> DataFrame:
    """One row a day, with the rows of a day in few tasks: runs are cut by week, gathered, and only then spread over their days."""
    first, last = F.unix_date("on_date"), F.unix_date("last_date")
    weeks = F.sequence(F.floor(first / 7), F.floor(last / 7))
    cut = runs.withColumn("week", F.explode(weeks)).hint("rebalance", "week")
    days = F.sequence(F.greatest(first, F.col("week") * 7), F.least(last, F.col("week") * 7 + 6))
    return cut.withColumn("day", F.explode(days)).withColumn("on_date", F.date_from_unix_date(F.col("day").cast("int"))).drop("last_date", "week", "day")


def backfill(store: MartStore, lg: Ledger, opening: str | dt.date, hi: str | dt.date,
             debit_to: str = "credit_account", stretch_days: int = STRETCH_DAYS) -> None:
    """Store the opening balance, daily turnover and daily balances for opening+1 .. hi.

    Uses the legacy rules by default (``debit_to='credit_account'``).  The
    balances are computed from the stored turnover and seed.  A run that is
    stopped can be continued with :func:`resume`.
    """
    o, h = to_py_date(opening), to_py_date(hi)
    store.withdraw(days_between(o, h))
    store.write_balances(B.opening_seed(lg.balances, lg.rates, o), o, o)
    store.mark_done([o])
    rebuild_from(store, lg, o + dt.timedelta(days=1), h, debit_to, stretch_days)


def rebuild_from(store: MartStore, lg: Ledger, start: dt.date, hi: dt.date,
                 debit_to: str = "credit_account", stretch_days: int = STRETCH_DAYS) -> None:
    """Recompute turnover and balances for start .. hi, seeded from the stored balances of start - 1."""
    store.withdraw(days_between(start, hi))
    while start <= hi:
        end = min(hi, start + dt.timedelta(days=stretch_days - 1))
        t = TO.account_turnover(lg.postings, lg.rates, start, end, debit_to=debit_to)
        store.write_turnover(t, start, end)
        restate_balances(store, lg.accounts, start, end)
        store.mark_done(days_between(start, end))
        start = end + dt.timedelta(days=1)


def restate_balances(store: MartStore, accounts: DataFrame, start: dt.date, hi: dt.date) -> None:
    """Recompute the balances of start .. hi from the stored turnover and the stored balances of start - 1."""
    turnover = store.turnover().where(F.col("on_date").between(F.lit(start), F.lit(hi)))
    seed = store.balances().where(F.col("on_date") == F.lit(start - dt.timedelta(days=1)))
    store.write_balances(B.roll_forward(accounts, seed, turnover, start, hi, in_runs=True), start, hi)


def resume(store: MartStore, lg: Ledger, opening: str | dt.date, hi: str | dt.date) -> dt.date | None:
    """Continue a stopped backfill from the last completely stored day.

    The last complete day is the end of the unbroken run of recorded days
    starting at the opening date.  Every later day is rebuilt (which also
    replaces any partly written day) seeded from that day's stored balances;
    earlier days are not recomputed.  Returns the first rebuilt day, or None
    when nothing was left to do.
    """
    o, h = to_py_date(opening), to_py_date(hi)
    done = set(store.completed_days())
    if o not in done:
        backfill(store, lg, o, h)
        return o + dt.timedelta(days=1)
    last = o
    while last + dt.timedelta(days=1) in done and last < h:
        last += dt.timedelta(days=1)
    if last >= h:
        return None
    start = last + dt.timedelta(days=1)
    rebuild_from(store, lg, start, h)
    return start


def restate_late(store: MartStore, lg_all: Ledger, cutoff: dt.datetime, opening: str | dt.date,
                 hi: str | dt.date) -> dt.date | None:
    """Fold postings loaded at or after ``cutoff`` into marts stored from earlier postings.

    Finds the earliest in-range posting date among the late postings and
    rebuilds turnover and balances from that day on, seeded from the stored
    balance of the day before; earlier days keep their rows.  Returns that
    day, or None when no late posting falls in the range.
    """
    o, h = to_py_date(opening), to_py_date(hi)
    lo = o + dt.timedelta(days=1)
    late = lg_all.postings.where(F.col("loaded_at") >= F.lit(cutoff))
    e = late.where(F.col("oper_date").between(F.lit(lo), F.lit(h))).agg(F.min("oper_date")).first()[0]
    if e is None:
        return None
    rebuild_from(store, lg_all, e, h)
    return e


def balance_step_stored(store: MartStore, lg: Ledger, d: str | dt.date) -> DataFrame:
    """Advance the stored balance mart by day d from its stored d - 1 rows and the stored turnover of d."""
    day = to_py_date(d)
    prev = store.balances().where(F.col("on_date") == F.lit(day - dt.timedelta(days=1)))
    t = store.turnover().where(F.col("on_date") == F.lit(day))
    rows = B.balance_step(lg.accounts, prev, t, day)
    store.write_balances(rows, day, day)
    return store.balances().where(F.col("on_date") == F.lit(day))
