"""Laws of the balance roll-forward and the report, checked on the smallest tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from saldo.jobs.defaults import OPENING, RANGE_LO
from saldo.operators import balances as B
from saldo.operators import turnover as TO
from saldo.sources.tables import Ledger
from tests.oracle import rows_of_spark


@pytest.fixture(scope="module")
def ledger(spark, small):
    return Ledger.from_folder(spark, small)


def test_roll_forward_equals_repeated_steps(spark, ledger):
    hi = RANGE_LO + dt.timedelta(days=6)
    t = TO.legacy_turnover(ledger.postings, ledger.rates, RANGE_LO, hi).cache()
    seed = B.opening_seed(ledger.balances, ledger.rates, OPENING)
    whole = B.roll_forward(ledger.accounts, seed, t, RANGE_LO, hi)
    prev = seed
    stepped = []
    for k in range(7):
        day = RANGE_LO + dt.timedelta(days=k)
        rows = B.balance_step(ledger.accounts, prev, t, day).cache()
        stepped.append(rows)
        prev = rows
    got = stepped[0]
    for s in stepped[1:]:
        got = got.unionByName(s)
    assert rows_of_spark(got) == rows_of_spark(whole)


def test_split_range_equals_whole(spark, ledger):
    mid, hi = dt.date(2025, 2, 10), dt.date(2025, 3, 31)
    t = TO.legacy_turnover(ledger.postings, ledger.rates, RANGE_LO, hi)
    seed = B.opening_seed(ledger.balances, ledger.rates, OPENING)
    whole = B.roll_forward(ledger.accounts, seed, t, RANGE_LO, hi)
    first = B.roll_forward(ledger.accounts, seed, t, RANGE_LO, mid).cache()
    second = B.roll_forward(ledger.accounts, first.where(F.col("on_date") == F.lit(mid)), t,
                            mid + dt.timedelta(days=1), hi)
    assert rows_of_spark(first.unionByName(second)) == rows_of_spark(whole)
