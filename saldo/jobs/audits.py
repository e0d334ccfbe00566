"""Jobs that follow money and figures to where they came from.

Exchange gains, payments in a circle or entered twice, the postings behind a
report line, and balances as they were known on an earlier day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.jobs.defaults import OPENING, QUARTER_REPORT_DATES, RANGE_HI, RANGE_LO
from saldo.jobs.marts import RATES_EXACT_CTE
from saldo.operators import balances as B
from saldo.operators import known, lots, rings
from saldo.operators.near_equal import near_equal_pairs
from saldo.operators.report import line_postings
from saldo.operators.turnover import legacy_turnover
from saldo.session import stored
from saldo.sources.tables import Ledger, read_table

# ------------------------------------------------- the same results as SQL
NEAR_EQUAL_POSTINGS_SQL = """
WITH p AS (SELECT *, row_number() OVER (ORDER BY oper_date, credit_amount) AS n FROM ft_posting_f WHERE credit_amount > 0)
SELECT a.debet_account_rk, a.credit_account_rk, a.currency_rk, a.oper_date, b.oper_date, a.credit_amount, b.credit_amount
FROM p a JOIN p b ON a.debet_account_rk = b.debet_account_rk AND a.credit_account_rk = b.credit_account_rk
  AND a.currency_rk IS NOT DISTINCT FROM b.currency_rk AND a.n < b.n AND b.oper_date - a.oper_date <= 3
  AND 100 * abs(a.credit_amount - b.credit_amount) <= greatest(a.credit_amount, b.credit_amount)
"""

FORM101_LINE_POSTINGS_SQL = f"""
WITH {RATES_EXACT_CTE}, legs AS (
  SELECT oper_date, currency_rk, credit_account_rk AS account_rk, 'credit' AS leg, credit_amount AS amount FROM ft_posting_f
  UNION ALL
  SELECT oper_date, currency_rk, debet_account_rk, 'debet', debet_amount FROM ft_posting_f),
months AS (SELECT m, CAST(m + INTERVAL 1 MONTH AS DATE) - 1 AS last_day FROM (VALUES (DATE '2025-01-01'), (DATE '2025-02-01'), (DATE '2025-03-01')) v(m)),
counted AS (
  SELECT m, account_rk, substring(account_number, 1, 5) AS ledger_account, char_type
  FROM md_account_d JOIN months ON data_actual_date <= last_day AND (data_actual_end_date IS NULL OR data_actual_end_date >= m)
  QUALIFY row_number() OVER (PARTITION BY m, account_rk ORDER BY data_actual_date DESC) = 1),
chapters AS (SELECT DISTINCT trim(CAST(ledger_account AS VARCHAR)) AS ledger_key, trim(chapter) AS chapter FROM md_ledger_account_s)
SELECT months.m, CASE WHEN c.m IS NOT NULL THEN COALESCE(h.chapter, '') END, c.ledger_account, c.char_type, l.oper_date, l.account_rk, l.leg,
       l.amount * COALESCE(rx.reduced_cource, 1), c.m IS NOT NULL
FROM legs l JOIN months ON l.oper_date BETWEEN months.m AND months.last_day
LEFT JOIN rx ON rx.data_actual_date = l.oper_date AND rx.currency_rk = l.currency_rk
LEFT JOIN counted c ON c.m = months.m AND c.account_rk = l.account_rk
LEFT JOIN chapters h ON h.ledger_key = c.ledger_account
"""


# ------------------------------------------------------------------------- jobs
def fx_lots_fifo(spark: SparkSession, folder: str) -> DataFrame:
    """Exchange gain of every outflow from a foreign-currency account in the quarter, first in, first out."""
    lg = Ledger.from_folder(spark, folder)
    flows = lots.daily_flows(lg.postings, lg.balances, lg.accounts, lg.rates, OPENING, RANGE_HI)
    return lots.fifo_gains(flows, lg.rates, OPENING, RANGE_HI)


def payment_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts among which money went round in a circle within a day."""
    lg = Ledger.from_folder(spark, folder)
    return rings.payment_rings(lg.postings, lg.rates)


def near_equal_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of postings between the same accounts with nearly the same amount and date."""
    return near_equal_pairs(read_table(spark, folder, "ft_posting_f"))


def form101_line_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The postings behind every turnover figure of the quarter's Form 101, and those that reach no line."""
    lg = Ledger.from_folder(spark, folder)
    return line_postings(lg.postings, lg.rates, lg.accounts, lg.ledger, QUARTER_REPORT_DATES)


def balance_as_known_on(spark: SparkSession, folder: str) -> DataFrame:
    """Every daily balance of the quarter as it was known on each later day."""
    lg = Ledger.from_folder(spark, folder)
    turnover = legacy_turnover(lg.postings, lg.rates, RANGE_LO, RANGE_HI)
    seed = B.opening_seed(lg.balances, lg.rates, OPENING)
    today = B.roll_forward(lg.accounts, seed, turnover, RANGE_LO, RANGE_HI, with_version=True)
    today = today.select("on_date", "account_rk", "char_type", *known.AMOUNTS)
    late = known.late_turnover(lg.postings, lg.rates, RANGE_LO, RANGE_HI)
    return known.balances_as_known(stored(today, "balances-today"), stored(late, "late-turnover"))
