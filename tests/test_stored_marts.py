"""Stored marts over stops, reruns and streams, on a few made-up postings."""

import datetime as dt
import pathlib
from decimal import Decimal

import pytest

from saldo.plans import backfill as BF
from saldo.plans.by_account import AccountMarts
from saldo.schemas import FT_BALANCE_F, FT_POSTING_F, MD_ACCOUNT_D, MD_EXCHANGE_RATE_D, MD_LEDGER_ACCOUNT_S
from saldo.session import fresh_folder
from saldo.sources.tables import Ledger
from saldo.streaming import postings as SP

OPENING, FIRST, LAST = dt.date(2024, 12, 31), dt.date(2025, 1, 1), dt.date(2025, 1, 6)


def _posting(day, amount):
    return (dt.date(2025, 1, day), 7, 8, Decimal(amount), Decimal(0), 1, None)


def _ledger(spark, postings):
    accounts = [(dt.date(2024, 1, 1), None, rk, f"3010281000000000000{rk}", "П", 1, "810") for rk in (7, 8)]
    return Ledger(
        postings=spark.createDataFrame(postings, FT_POSTING_F),
        balances=spark.createDataFrame([(OPENING, 7, 1, Decimal(100))], FT_BALANCE_F),
        accounts=spark.createDataFrame(accounts, MD_ACCOUNT_D),
        rates=spark.createDataFrame([], MD_EXCHANGE_RATE_D),
        ledger=spark.createDataFrame([], MD_LEDGER_ACCOUNT_S),
    )


def _store(spark):
    return BF.MartStore(spark, fresh_folder(spark, "test-marts"))


def _balances(store):
    return {r["on_date"].day: int(r["balance_out"]) for r in store.balances().where("account_rk = 7 AND on_date >= '2025-01-01'").collect()}


def _turnover(store, day):
    rows = store.turnover().where(f"account_rk = 7 AND on_date = '2025-01-0{day}'").collect()
    return [int(r["credit_amount"]) for r in rows]


def _source(spark, postings):
    landing = fresh_folder(spark, "test-landing")
    spark.createDataFrame(postings, FT_POSTING_F).write.parquet(landing)
    return spark.readStream.schema(FT_POSTING_F).parquet(landing)


def test_two_streams_add_to_a_backfilled_mart(spark):
    store, lg = _store(spark), _ledger(spark, [_posting(2, 10)])
    BF.backfill(store, lg, OPENING, LAST)
    marts = AccountMarts(spark, fresh_folder(spark, "test-by-account"), OPENING, LAST, parts=3)
    marts.backfill(lg)
    # A second stream starts again at batch 0 and must not replace the first one's rows.
    for amount, total in ((7, 17), (5, 22)):
        SP.run_turnover_stream(_source(spark, [_posting(2, amount)]), store, lg.rates, fresh_folder(spark, "test-checkpoint"), FIRST, LAST)
        SP.run_balance_stream(_source(spark, [_posting(2, amount)]), marts, lg.accounts, lg.rates, fresh_folder(spark, "test-checkpoint"))
        assert _turnover(store, 2) == [total]
        assert _balances(marts) == {1: 100, 2: 100 + total, 3: 100 + total, 4: 100 + total, 5: 100 + total, 6: 100 + total}


def _files(marts, table):
    return {p.parent.name + p.name: p.stat().st_mtime_ns for p in pathlib.Path(marts.wh.path(table).removeprefix("file:")).rglob("*.parquet")}


def test_late_postings_leave_other_accounts_files_alone(spark, monkeypatch):
    lg = _ledger(spark, [_posting(2, 10), _posting(5, 1)])
    marts = AccountMarts(spark, fresh_folder(spark, "test-by-account"), OPENING, LAST, parts=16)
    marts.backfill(lg)
    before, late = _files(marts, "dm_balance_by_account"), spark.createDataFrame([_posting(4, 3), _posting(9, 3)], FT_POSTING_F)
    # Account 7 is credited, account 8 is not; a second try of the same load changes nothing.
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr("saldo.plans.by_account.B.roll_forward", lambda *_, **__: (_ for _ in ()).throw(Stop))
        marts.fold_in(late, lg.accounts, lg.rates, "late")
    for _ in range(2):
        (part,) = marts.fold_in(late, lg.accounts, lg.rates, "late")
    after = _files(marts, "dm_balance_by_account")
    other = {k: v for k, v in before.items() if not k.startswith(f"account_part={part}part")}
    assert other and other == {k: v for k, v in after.items() if not k.startswith(f"account_part={part}part")} and before != after
    assert _balances(marts) == {1: 100, 2: 110, 3: 110, 4: 113, 5: 114, 6: 114}
    assert {r["on_date"].day for r in marts.balances().where("restated").collect()} == {4, 5, 6}
    assert marts.fold_in(late.limit(0), lg.accounts, lg.rates, "none") == []


def test_balance_is_stored_once_for_the_days_on_which_it_holds(spark):
    lg = _ledger(spark, [_posting(2, 10)])
    marts = AccountMarts(spark, fresh_folder(spark, "test-by-account"), OPENING, LAST, parts=2)
    marts.backfill(lg)

    def stored_runs():
        rows = marts.wh.read("dm_balance_by_account").where("account_rk = 7").orderBy("on_date", "account_part").collect()
        return [(r["on_date"], r["last_date"], int(r["balance_out"])) for r in rows]

    day = [OPENING + dt.timedelta(days=i) for i in range(7)]
    assert stored_runs() == [(OPENING, OPENING, 100), (day[1], day[1], 100), (day[2], LAST, 110)]
    # A late posting cuts the run that holds on its day.
    marts.fold_in(spark.createDataFrame([_posting(4, 3)], FT_POSTING_F), lg.accounts, lg.rates, "late")
    assert stored_runs() == [(OPENING, OPENING, 100), (day[1], day[1], 100), (day[2], day[3], 110), (day[4], LAST, 113)]


def test_runs_of_balances_are_written_for_each_of_their_days(spark):
    store, last = _store(spark), dt.date(2025, 1, 20)
    runs = [(dt.date(2025, 1, 1), dt.date(2025, 1, 1), 7, Decimal(1)), (dt.date(2025, 1, 2), last, 7, Decimal(2))]
    rows = spark.createDataFrame(runs, "on_date date, last_date date, account_rk long, balance_out decimal(38,6)")
    store.write_balances(rows.withColumn("balance_out_rub", rows["balance_out"]), FIRST, last)
    assert _balances(store) == {1: 1, **dict.fromkeys(range(2, 21), 2)}


def test_replayed_batch_counts_once(spark):
    store, lg = _store(spark), _ledger(spark, [_posting(2, 10)])
    BF.backfill(store, lg, OPENING, LAST)
    batch = spark.createDataFrame([_posting(2, 7)], FT_POSTING_F)
    for _ in range(2):
        SP.apply_postings(store, batch, lg.rates, "batch-0", FIRST, LAST)
    assert _turnover(store, 2) == [17]


def test_backfill_after_a_stream_replaces_its_changes(spark):
    store, lg = _store(spark), _ledger(spark, [_posting(2, 10), _posting(2, 7)])
    BF.backfill(store, lg, OPENING, LAST)
    SP.apply_postings(store, spark.createDataFrame([_posting(2, 5)], FT_POSTING_F), lg.rates, "batch-0", FIRST, LAST)
    BF.backfill(store, lg, OPENING, LAST)
    assert _turnover(store, 2) == [17]


class Stop(Exception):
    """Raised in the middle of a job, as a lost driver would stop it."""


def _stop_balances_at(store, monkeypatch, day):
    write = store.write_balances

    def stopping(balances, lo, hi):
        if lo <= day <= hi:
            raise Stop
        write(balances, lo, hi)

    monkeypatch.setattr(store, "write_balances", stopping)


def test_restatement_stopped_between_turnover_and_balances(spark, monkeypatch):
    store, before, after = _store(spark), _ledger(spark, [_posting(2, 10)]), _ledger(spark, [_posting(2, 10), _posting(2, 5)])
    BF.backfill(store, before, OPENING, LAST)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        _stop_balances_at(store, patch, dt.date(2025, 1, 2))
        BF.rebuild_from(store, after, dt.date(2025, 1, 2), LAST)
    assert BF.resume(store, after, OPENING, LAST) == dt.date(2025, 1, 2)
    assert _balances(store) == {1: 100, 2: 115, 3: 115, 4: 115, 5: 115, 6: 115}


def test_backfill_stopped_half_way_continues_after_the_last_complete_day(spark, monkeypatch):
    store, lg = _store(spark), _ledger(spark, [_posting(2, 10), _posting(5, 1)])
    with monkeypatch.context() as patch, pytest.raises(Stop):
        _stop_balances_at(store, patch, dt.date(2025, 1, 5))
        BF.backfill(store, lg, OPENING, LAST, stretch_days=2)
    assert store.completed_days()[-1] == dt.date(2025, 1, 4)
    assert BF.resume(store, lg, OPENING, LAST) == dt.date(2025, 1, 5)
    assert _balances(store) == {1: 100, 2: 110, 3: 110, 4: 110, 5: 111, 6: 111}
    assert BF.resume(store, lg, OPENING, LAST) is None
