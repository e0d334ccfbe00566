"""Reports that need turnover and balances add up the postings once."""

import datetime as dt

from saldo import session
from saldo.jobs import analytics
from saldo.operators.balances import rows_of_months
from saldo.operators.checks import orphan_legs


def postings_read(df) -> int:
    """How often the finished plan reads the postings."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0].count("ft_posting_f.parquet")


def test_statement_reads_postings_once(spark, small):
    assert postings_read(analytics.account_statement_monthly(spark, small)) == 1


def test_months_with_a_gap(spark):
    days = [dt.date(2025, 1, 31), dt.date(2025, 2, 1), dt.date(2025, 3, 31), dt.date(2025, 4, 1)]
    rows = spark.createDataFrame([(d,) for d in days], "on_date date")
    found = rows_of_months(rows, [dt.date(2025, 3, 1), dt.date(2025, 1, 1)], "month_start").collect()
    assert sorted(map(tuple, found)) == [(days[0], dt.date(2025, 1, 1)), (days[2], dt.date(2025, 3, 1))]


def test_orphan_legs_store_nothing_on_the_way(spark, monkeypatch):
    monkeypatch.setattr(session, "fresh_folder", None)
    day = dt.date(2025, 1, 15)
    postings = spark.createDataFrame([(day, 1, 2, 7), (day, 2, 2, 8), (day, 3, 1, 9), (day, 3, 1, 9)],
                                     "oper_date date, credit_account_rk long, debet_account_rk long, n int")
    accounts = spark.createDataFrame([(1, dt.date(2025, 1, 1), None), (2, dt.date(2025, 1, 1), dt.date(2025, 1, 14)), (2, dt.date(2025, 1, 16), None)],
                                     "account_rk long, data_actual_date date, data_actual_end_date date")
    assert sorted(map(tuple, orphan_legs(postings, accounts).collect())) == [
        (day, 1, 2, 7, "debit", 2, "not_valid"), (day, 2, 2, 8, "credit", 2, "not_valid"), (day, 2, 2, 8, "debit", 2, "not_valid"),
        (day, 3, 1, 9, "credit", 3, "unknown_account"), (day, 3, 1, 9, "credit", 3, "unknown_account")]
