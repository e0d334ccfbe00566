"""A five-account hand-worked example: opening 2017-12-31, January 2018, report date 2018-02-01."""

import datetime as dt
from decimal import Decimal as D

from saldo.schemas import FT_BALANCE_F, FT_POSTING_F, MD_ACCOUNT_D, MD_EXCHANGE_RATE_D, MD_LEDGER_ACCOUNT_S

d = dt.date
OPEN = d(2017, 12, 31)
LO, HI = d(2018, 1, 1), d(2018, 1, 31)
REPORT = d(2018, 2, 1)

ACCOUNTS = [
    (d(2017, 1, 1), None, 1, "30102810000000000001", "А", 1, "810"),
    (d(2017, 1, 1), d(2050, 12, 31), 2, "30102840000000000002", "А", 3, "840"),
    (d(2017, 1, 1), None, 3, "40702643000000000003", "П", 2, "643"),
    (d(2017, 1, 1), d(2018, 1, 1), 4, "40702000000000000004", "П", None, None),
    (d(2018, 1, 3), None, 4, "40702000000000000004", "П", None, None),
    # Latin A: not an asset mark, so the side is unknown.
    (d(2017, 1, 1), None, 5, "47422810000000000005", "A", 1, "810"),
]
BALANCES = [(OPEN, 1, 1, D("1000")), (OPEN, 2, 3, D("10")), (OPEN, 3, 2, D("500")), (OPEN, 4, None, D("70")),
            (OPEN, 5, 1, D("5"))]
RATES = [(d(2017, 12, 31), d(2018, 1, 1), 3, D("50"), "840"), (d(2018, 1, 2), d(2018, 1, 31), 3, D("60"), "840")]
POSTINGS = [
    (d(2018, 1, 1), 1, 3, D("100"), D("30"), 1, None),
    (d(2018, 1, 2), 1, 3, D("20"), D("5"), 1, None),
    (d(2018, 1, 2), 1, 3, D("10"), None, 1, None),
    (d(2018, 1, 1), 2, 1, D("1"), D("4"), 3, None),
    (d(2018, 1, 2), 2, 1, D("2"), D("3"), 3, None),
    (d(2018, 1, 3), 4, 3, D("8"), D("1"), None, None),
]

# Legacy turnover: (day, account) -> credit, credit_rub, debit, debit_rub.
TURNOVER = {
    (d(2018, 1, 1), 1): (100, 100, 30, 30),
    (d(2018, 1, 2), 1): (30, 30, 5, 5),
    (d(2018, 1, 1), 2): (1, 1, 4, 4),
    (d(2018, 1, 2), 2): (2, 120, 3, 180),
    (d(2018, 1, 3), 4): (8, 8, 1, 1),
}

# Balances (balance_out, balance_out_rub) per account on 01-01, 01-02 and every day 01-03 .. 01-31.
BALANCE_PATH = {
    1: [(930, 930), (905, 905), (905, 905)],
    2: [(13, 503), (14, 563), (14, 563)],
    3: [(500, 500), (500, 500), (500, 500)],
    4: [(70, 70), None, (7, 7)],
    5: [(None, None), (None, None), (None, None)],
}

N = None
FORM101_JOINED = {
    ("", "30102", "А"): (2000, 1000, 3000, 35, 184, 219, 130, 121, 251, 1810, 1126, 2936),
    ("", "40702", "П"): (500, 0, 640, 0, 0, 2, 0, 0, 16, 500, 0, 514),
    ("", "47422", "A"): (5, 0, 5, N, 0, N, N, 0, N, N, 0, N),
}
FORM101_BY_ACCOUNT = {
    ("", "30102", "А"): (1000, 500, 1500, 35, 184, 219, 130, 121, 251, 905, 563, 1468),
    ("", "40702", "П"): (500, 0, 570, 0, 0, 1, 0, 0, 8, 500, 0, 507),
    ("", "47422", "A"): (5, 0, 5, N, 0, N, N, 0, N, N, 0, N),
}


def frames(spark):
    """The example as DataFrames: postings, balances, accounts, rates and an empty ledger directory."""
    return (spark.createDataFrame(POSTINGS, FT_POSTING_F), spark.createDataFrame(BALANCES, FT_BALANCE_F),
            spark.createDataFrame(ACCOUNTS, MD_ACCOUNT_D), spark.createDataFrame(RATES, MD_EXCHANGE_RATE_D),
            spark.createDataFrame([], MD_LEDGER_ACCOUNT_S))
