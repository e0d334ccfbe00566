"""Turnover and balance marts maintained from a stream of postings.

Each micro-batch is aggregated into turnover changes per (day, account,
currency), which are stored by day under the batch's name; storing a batch
again (as Structured Streaming does when it replays a batch after a restart)
replaces its earlier changes, so every posting counts exactly once.  The
turnover mart rows of the days a batch touched are then re-added up from all
changes of those days, of which backfilled turnover is the first, so late
postings update days already written.

Balances are kept in marts by account.  A micro-batch restates only the accounts
that it credits, each from its own earliest day on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldo.functions.dates import to_py_date
from saldo.operators import turnover as TO
from saldo.plans.backfill import MartStore
from saldo.plans.by_account import AccountMarts
from saldo.session import stored
from saldo.streaming import batch_name


# Into how many tasks the accounts of one day are dealt when its changes are added up.
DAY_SLICES = 8


def _changes(store: MartStore, dates: list[dt.date]) -> DataFrame:
    """Turnover of the days over all changes, with the rows of a day in few tasks: one shuffle serves the sums and the writing."""
    d = store.wh.read("dm_turnover_delta").where(F.col("on_date").isin(*dates))
    d = d.withColumn("slice", F.pmod(F.xxhash64("account_rk"), F.lit(DAY_SLICES))).repartition("on_date", "slice")
    return d.groupBy("on_date", "slice", "account_rk", "currency_rk").agg(
        F.sum("credit_amount").alias("credit_amount"), F.sum("credit_amount_rub").alias("credit_amount_rub"),
        F.sum("debet_amount").alias("debet_amount"), F.sum("debet_amount_rub").alias("debet_amount_rub"))


def apply_postings(store: MartStore, postings: DataFrame, rates: DataFrame, name: str, lo, hi,
                   debit_to: str = "credit_account") -> None:
    """Fold a batch of postings into the stored marts; a batch of the same name is replaced, not added."""
    lo_d, hi_d = to_py_date(lo), to_py_date(hi)
    changes = stored(TO.account_turnover(postings, rates, lo_d, hi_d, debit_to=debit_to), "turnover-changes")
    dates = sorted(r[0] for r in changes.select("on_date").distinct().collect())
    if not dates:
        return
    store.wh.replace_slices("dm_turnover_delta", changes.withColumn("change_id", F.lit(name)), [(d, name) for d in dates])
    store.wh.replace_slices("dm_account_turnover_f", _changes(store, dates), [(d,) for d in dates], gathered=True)


def run_in_batches(postings: DataFrame, checkpoint: str, fold_in: Callable[[DataFrame, str], object]) -> StreamingQuery:
    """Hand each micro-batch with its name to ``fold_in`` until every posting available is processed.

    The checkpoint keeps the progress, so a later call with the same checkpoint
    resumes after the last committed batch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        fold_in(batch, batch_name(postings.sparkSession, checkpoint, batch_id))

    q = (postings.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def run_turnover_stream(postings: DataFrame, store: MartStore, rates: DataFrame, checkpoint: str, lo, hi) -> StreamingQuery:
    """Keep the turnover mart current from a streaming DataFrame of postings, such as a file source over a landing folder."""
    return run_in_batches(postings, checkpoint, lambda batch, name: apply_postings(store, batch, rates, name, lo, hi))


def run_balance_stream(postings: DataFrame, marts: AccountMarts, accounts: DataFrame, rates: DataFrame, checkpoint: str) -> StreamingQuery:
    """Keep backfilled turnover and balances by account current from a streaming DataFrame of postings."""
    return run_in_batches(postings, checkpoint, lambda batch, name: marts.fold_in(batch, accounts, rates, name))
