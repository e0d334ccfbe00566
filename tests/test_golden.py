"""The hand-worked example pins the legacy rules and the repaired grain."""

import datetime as dt

from pyspark.sql import functions as F

from saldo.functions.dates import period_of
from saldo.operators import balances as B
from saldo.operators import turnover as TO
from tests import golden as G


def _num(v):
    return None if v is None else float(v)


def _legacy_marts(spark):
    postings, balances, accounts, rates, ledger = G.frames(spark)
    t = TO.legacy_turnover(postings, rates, G.LO, G.HI)
    seed = B.opening_seed(balances, rates, G.OPEN)
    bal = B.roll_forward(accounts, seed, t, G.LO, G.HI)
    return accounts, ledger, t, bal.unionByName(seed)


def test_legacy_turnover(spark):
    _, _, t, _ = _legacy_marts(spark)
    got = {(r.on_date, r.account_rk): tuple(_num(x) for x in (r.credit_amount, r.credit_amount_rub, r.debet_amount,
                                                               r.debet_amount_rub)) for r in t.collect()}
    assert got == {k: tuple(float(x) for x in v) for k, v in G.TURNOVER.items()}


def test_balance_path(spark):
    _, _, _, bal = _legacy_marts(spark)
    got = {(r.on_date, r.account_rk): (_num(r.balance_out), _num(r.balance_out_rub)) for r in bal.collect()}
    assert got[(G.OPEN, 2)] == (10.0, 500.0)
    for acc, path in G.BALANCE_PATH.items():
        for i, day in enumerate(G.LO + dt.timedelta(days=k) for k in range(31)):
            want = path[min(i, 2)]
            if want is None:
                assert (day, acc) not in got
            else:
                assert got[(day, acc)] == tuple(_num(x) for x in want), (acc, day)


def _form(rows):
    return {(r.chapter, r.ledger_account, r.characteristic): tuple(_num(getattr(r, m)) for m in (
        "balance_in_rub", "balance_in_val", "balance_in_total", "turn_deb_rub", "turn_deb_val", "turn_deb_total",
        "turn_cre_rub", "turn_cre_val", "turn_cre_total", "balance_out_rub", "balance_out_val",
        "balance_out_total")) for r in rows}


def _want(table):
    return {k: tuple(_num(x) for x in v) for k, v in table.items()}


def test_two_sided_preserves_totals(spark):
    postings, _, _, rates, _ = G.frames(spark)
    t = TO.two_sided_turnover(postings, rates, G.LO, G.HI)
    tot = t.agg(F.sum("credit_amount"), F.sum("debet_amount")).first()
    src = postings.agg(F.sum("credit_amount"), F.sum("debet_amount")).first()
    assert tuple(map(float, tot)) == tuple(map(float, src))


def test_report_periods():
    assert period_of("2018-02-01") == (dt.date(2018, 1, 1), dt.date(2018, 1, 31), dt.date(2017, 12, 31))
    assert period_of("2018-02-28") == (dt.date(2018, 1, 1), dt.date(2018, 1, 31), dt.date(2017, 12, 31))
    assert period_of("2024-03-31") == (dt.date(2024, 2, 1), dt.date(2024, 2, 29), dt.date(2024, 1, 31))
    assert period_of("2018-01-15") == (dt.date(2017, 12, 1), dt.date(2017, 12, 31), dt.date(2017, 11, 30))


def test_currency_from_account_versions(spark):
    postings, _, accounts, rates, _ = G.frames(spark)
    bare = postings.drop("currency_rk")
    t = TO.account_turnover(bare, rates, G.LO, G.HI, debit_to="debit_account", accounts=accounts)
    got = {(r.on_date, r.account_rk): (r.currency_rk, float(r.debet_amount_rub) if r.debet_amount_rub is not None else None)
           for r in t.collect()}
    # Account 1 holds currency 1; its debit legs on 01-01 and 01-02 (4 and 3) stay at rate 1.
    assert got[(dt.date(2018, 1, 1), 1)] == (1, 4.0)
    assert got[(dt.date(2018, 1, 2), 1)] == (1, 3.0)
    # Account 4 has no valid version on 01-02 and a NULL currency from 01-03.
    assert got[(dt.date(2018, 1, 3), 4)][0] is None
