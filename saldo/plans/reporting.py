"""Stored Form 101: each report period is replaced as one unit."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.dates import period_of, to_py_date
from saldo.operators import report as R
from saldo.plans.backfill import MartStore
from saldo.sources.tables import Ledger


def store_report(store: MartStore, lg: Ledger, report_dates: Iterable[str | dt.date]) -> list[tuple]:
    """Compute the legacy Form 101 from the stored marts and replace those periods in the report table.

    Report dates are validated before anything is computed or written.
    Returns the (from_date, to_date) periods written.
    """
    dates = [to_py_date(r) for r in report_dates]
    periods = [period_of(r)[:2] for r in dates]
    rows = R.form101_joined_rows(lg.accounts, lg.ledger, store.balances(), store.turnover(), dates)
    store.wh.replace_slices("dm_f101_round_f", rows, periods)
    return periods


def read_report(store: MartStore, periods: list[tuple] | None = None) -> DataFrame:
    df = store.wh.read("dm_f101_round_f")
    if periods:
        cond = F.lit(False)
        for f, t in periods:
            cond = cond | ((F.col("from_date") == F.lit(f)) & (F.col("to_date") == F.lit(t)))
        df = df.where(cond)
    return df
