"""Inputs that must be rejected: each raises with the offending key named."""

import datetime as dt
from decimal import Decimal

import pytest

from saldo.operators import accounts as A
from saldo.operators import balances as B
from saldo.operators import fx
from saldo.operators import turnover as TO
from saldo.schemas import FT_BALANCE_F, FT_POSTING_F, MD_ACCOUNT_D, MD_EXCHANGE_RATE_D, MD_LEDGER_ACCOUNT_S
from saldo.functions.dates import to_py_date

d = dt.date
POSTING = [(d(2025, 1, 2), 1, 2, Decimal("1"), Decimal("1"), 3, None)]


def test_conflicting_rates_fail(spark):
    rates = spark.createDataFrame([(d(2025, 1, 2), None, 3, Decimal("50"), "840"),
                                   (d(2025, 1, 2), None, 3, Decimal("51"), "840")], MD_EXCHANGE_RATE_D)
    postings = spark.createDataFrame(POSTING, FT_POSTING_F)
    with pytest.raises(Exception, match="conflicting exchange rates for currency_rk=3"):
        TO.legacy_turnover(postings, rates, d(2025, 1, 1), d(2025, 1, 31)).collect()


def test_conflicting_rates_fail_on_days_that_are_not_used(spark, tmp_path):
    path = str(tmp_path / "rates")
    spark.createDataFrame([(day, None, 3, Decimal(rate), "840") for day, rate in
                           ((d(2024, 12, 31), "49"), (d(2025, 1, 2), "50"), (d(2024, 11, 5), "50"), (d(2024, 11, 5), "51"))],
                          MD_EXCHANGE_RATE_D).write.parquet(path)
    rates = spark.read.parquet(path)
    postings = spark.createDataFrame(POSTING, FT_POSTING_F)
    snapshot = spark.createDataFrame([(d(2024, 12, 31), 7, 3, Decimal("1"))], FT_BALANCE_F)
    message = "conflicting exchange rates for currency_rk=3, rate_date=2024-11-05"
    for result in (B.opening_seed(snapshot, rates, d(2024, 12, 31)), TO.legacy_turnover(postings, rates, d(2025, 1, 1), d(2025, 1, 31)),
                   TO.two_sided_turnover(postings, rates, d(2025, 1, 1), d(2025, 1, 31))):
        with pytest.raises(Exception, match=message):
            result.collect()


def test_identical_repeated_rates_count_once(spark):
    rates = spark.createDataFrame([(d(2025, 1, 2), None, 3, Decimal("50"), "840")] * 2, MD_EXCHANGE_RATE_D)
    postings = spark.createDataFrame(POSTING, FT_POSTING_F)
    rows = fx.convert_postings(postings, rates).collect()
    assert len(rows) == 1 and rows[0].credit_amount_rub == Decimal("50")


def test_overlapping_validity_rates_fail(spark):
    rates = spark.createDataFrame([(d(2025, 1, 1), d(2025, 1, 5), 3, Decimal("50"), "840"),
                                   (d(2025, 1, 3), None, 3, Decimal("60"), "840")], MD_EXCHANGE_RATE_D)
    # Both rates cover 2025-01-04; only days that are converted are checked.
    postings = spark.createDataFrame([(d(2025, 1, 4), 1, 2, Decimal("1"), Decimal("1"), 3, None)], FT_POSTING_F)
    with pytest.raises(Exception, match="overlapping exchange rates"):
        fx.convert_postings(postings, rates, "validity").collect()


def test_overlapping_versions_fail(spark):
    acc = spark.createDataFrame([(d(2024, 1, 1), None, 7, "30102810000000000007", "А", 1, "810"),
                                 (d(2025, 1, 10), None, 7, "30102810000000000007", "П", 1, "810")], MD_ACCOUNT_D)
    with pytest.raises(Exception, match="overlapping account versions for account_rk=7"):
        A.account_days(acc, d(2025, 1, 1), d(2025, 1, 31)).collect()
    seed = spark.createDataFrame([], "on_date date, account_rk bigint, balance_out decimal(38,6), "
                                     "balance_out_rub decimal(38,6)")
    t = spark.createDataFrame([], "on_date date, account_rk bigint, credit_amount decimal(38,6), "
                                  "credit_amount_rub decimal(38,6), debet_amount decimal(38,6), "
                                  "debet_amount_rub decimal(38,6)")
    with pytest.raises(Exception, match="overlapping account versions for account_rk=7"):
        B.roll_forward(acc, seed, t, d(2025, 1, 1), d(2025, 1, 31)).collect()


def test_conflicting_opening_balances_fail(spark):
    bal = spark.createDataFrame([(d(2024, 12, 31), 7, 1, Decimal("1")), (d(2024, 12, 31), 7, 1, Decimal("2"))],
                                FT_BALANCE_F)
    rates = spark.createDataFrame([], MD_EXCHANGE_RATE_D)
    with pytest.raises(Exception, match="conflicting opening balances for account_rk=7"):
        B.opening_seed(bal, rates, d(2024, 12, 31)).collect()


def test_ledger_key_with_two_chapters_fails(spark):
    row = ("А", None, 1, None, None, "301", None, " 30102", None, "А", None, None)
    other = ("В", None, 1, None, None, "301", None, "30102 ", None, "А", None, None)
    ledger = spark.createDataFrame([row, other], MD_LEDGER_ACCOUNT_S)
    acc = spark.createDataFrame([(d(2024, 1, 1), None, 7, "30102810000000000007", "А", 1, "810")], MD_ACCOUNT_D)
    with pytest.raises(Exception, match="ledger account with two chapters: ledger_key=30102"):
        A.ledger_match(acc, ledger).collect()


def test_invalid_report_date_fails_before_any_work():
    with pytest.raises(ValueError):
        to_py_date("2025-02-30")
