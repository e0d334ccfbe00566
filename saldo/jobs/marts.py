"""Jobs over postings, rates and accounts: conversion, turnover and balance marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.functions import dates as D
from saldo.functions.money import money, signed_movement
from saldo.jobs.defaults import OPENING, RANGE_HI, RANGE_LO
from saldo.operators import accounts as A
from saldo.operators import balances as B
from saldo.operators import fx
from saldo.operators import turnover as TO
from saldo.sources.tables import Ledger, read_table

TURNOVER_OUT = ["on_date", "account_rk", "credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"]

# ------------------------------------------------- the same results as SQL
# Common table expressions shared by the SQL statements below.
RATES_EXACT_CTE = """
rx AS (SELECT DISTINCT currency_rk, data_actual_date, reduced_cource FROM md_exchange_rate_d)
"""

LEGACY_TURNOVER_CTE = """
legacy_turnover AS (
  SELECT p.oper_date AS on_date, p.credit_account_rk AS account_rk, p.currency_rk,
         SUM(p.credit_amount) AS credit_amount,
         SUM(p.credit_amount * COALESCE(rx.reduced_cource, 1)) AS credit_amount_rub,
         SUM(p.debet_amount) AS debet_amount,
         SUM(p.debet_amount * COALESCE(rx.reduced_cource, 1)) AS debet_amount_rub
  FROM ft_posting_f p
  LEFT JOIN rx ON rx.data_actual_date = p.oper_date AND rx.currency_rk = p.currency_rk
  WHERE p.oper_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  GROUP BY p.oper_date, p.credit_account_rk, p.currency_rk)
"""

TWO_SIDED_TURNOVER_CTE = """
legs AS (
  SELECT oper_date, credit_account_rk AS account_rk, currency_rk, credit_amount AS cr, CAST(NULL AS DECIMAL(18,2)) AS db
  FROM ft_posting_f WHERE oper_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  UNION ALL
  SELECT oper_date, debet_account_rk, currency_rk, CAST(NULL AS DECIMAL(18,2)), debet_amount
  FROM ft_posting_f WHERE oper_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'),
two_sided_turnover AS (
  SELECT l.oper_date AS on_date, l.account_rk, l.currency_rk,
         SUM(l.cr) AS credit_amount, SUM(l.cr * COALESCE(rx.reduced_cource, 1)) AS credit_amount_rub,
         SUM(l.db) AS debet_amount, SUM(l.db * COALESCE(rx.reduced_cource, 1)) AS debet_amount_rub
  FROM legs l LEFT JOIN rx ON rx.data_actual_date = l.oper_date AND rx.currency_rk = l.currency_rk
  GROUP BY l.oper_date, l.account_rk, l.currency_rk)
"""

SEED_CTE = """
seed AS (
  SELECT b.on_date, b.account_rk, b.balance_out,
         b.balance_out * COALESCE(rx.reduced_cource, 1) AS balance_out_rub
  FROM (SELECT DISTINCT on_date, account_rk, currency_rk, balance_out FROM ft_balance_f
        WHERE on_date = DATE '2024-12-31') b
  LEFT JOIN rx ON rx.data_actual_date = b.on_date AND rx.currency_rk = b.currency_rk)
"""


def balance_cte(turnover: str, name: str) -> str:
    """Day-by-day recursive balance CTE over a named turnover CTE.

    Each step joins the calendar rows of day d to the rows of day d - 1; a
    placeholder account -1 keeps the recursion going on days with no rows.
    """
    return f"""
{name}_net AS (
  SELECT on_date, account_rk,
         COALESCE(SUM(debet_amount), 0) - COALESCE(SUM(credit_amount), 0) AS net,
         COALESCE(SUM(debet_amount_rub), 0) - COALESCE(SUM(credit_amount_rub), 0) AS net_rub
  FROM {turnover} GROUP BY on_date, account_rk),
{name}_cal AS (
  SELECT CAST(g.d AS DATE) AS d, a.account_rk, a.char_type
  FROM range(DATE '2025-01-01', DATE '2025-04-01', INTERVAL 1 DAY) g(d)
  JOIN (SELECT DISTINCT * FROM md_account_d) a
    ON a.data_actual_date <= CAST(g.d AS DATE)
   AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= CAST(g.d AS DATE))
  UNION ALL
  SELECT CAST(g.d AS DATE), -1, NULL FROM range(DATE '2025-01-01', DATE '2025-04-01', INTERVAL 1 DAY) g(d)),
{name} AS (
  WITH RECURSIVE bal(on_date, account_rk, balance_out, balance_out_rub) AS (
    SELECT on_date, account_rk, CAST(balance_out AS DECIMAL(38,6)), CAST(balance_out_rub AS DECIMAL(38,6)) FROM seed
    UNION ALL
    SELECT DATE '2024-12-31', -1, NULL, NULL
    UNION ALL
    SELECT c.d, c.account_rk,
           CAST(CASE WHEN c.char_type = 'А' THEN COALESCE(MAX(w.balance_out) FILTER (WHERE w.account_rk = c.account_rk), 0) + COALESCE(n.net, 0)
                WHEN c.char_type = 'П' THEN COALESCE(MAX(w.balance_out) FILTER (WHERE w.account_rk = c.account_rk), 0) - COALESCE(n.net, 0)
           END AS DECIMAL(38,6)),
           CAST(CASE WHEN c.char_type = 'А' THEN COALESCE(MAX(w.balance_out_rub) FILTER (WHERE w.account_rk = c.account_rk), 0) + COALESCE(n.net_rub, 0)
                WHEN c.char_type = 'П' THEN COALESCE(MAX(w.balance_out_rub) FILTER (WHERE w.account_rk = c.account_rk), 0) - COALESCE(n.net_rub, 0)
           END AS DECIMAL(38,6))
    FROM bal w
    JOIN {name}_cal c ON c.d = w.on_date + 1 AND (w.account_rk = c.account_rk OR w.account_rk = -1)
    LEFT JOIN {name}_net n ON n.on_date = c.d AND n.account_rk = c.account_rk
    WHERE w.on_date < DATE '2025-03-31'
    GROUP BY c.d, c.account_rk, c.char_type, n.net, n.net_rub)
  SELECT * FROM bal WHERE account_rk <> -1)
"""


# Both marts of the quarter, with the legacy rules and with two-sided turnover.
LEGACY_MARTS_CTE = (
    f"{RATES_EXACT_CTE}, {SEED_CTE}, {LEGACY_TURNOVER_CTE}, {balance_cte('legacy_turnover', 'legacy_balance')}"
)
REPAIRED_MARTS_CTE = (
    f"{RATES_EXACT_CTE}, {SEED_CTE}, {TWO_SIDED_TURNOVER_CTE}, {balance_cte('two_sided_turnover', 'repaired_balance')}"
)


ACCOUNT_TURNOVER_DAILY_SQL = f"""
WITH {RATES_EXACT_CTE}, {LEGACY_TURNOVER_CTE}
SELECT on_date, account_rk, credit_amount, credit_amount_rub, debet_amount, debet_amount_rub
FROM legacy_turnover
"""

ACCOUNT_TURNOVER_TWO_SIDED_SQL = f"""
WITH {RATES_EXACT_CTE}, {TWO_SIDED_TURNOVER_CTE}
SELECT * FROM two_sided_turnover
"""

TURNOVER_VALIDITY_RATES_SQL = """
WITH rv AS (SELECT DISTINCT currency_rk, data_actual_date, data_actual_end_date, reduced_cource FROM md_exchange_rate_d),
legs AS (
  SELECT oper_date, credit_account_rk AS account_rk, currency_rk, credit_amount AS cr, CAST(NULL AS DECIMAL(18,2)) AS db
  FROM ft_posting_f WHERE oper_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  UNION ALL
  SELECT oper_date, debet_account_rk, currency_rk, CAST(NULL AS DECIMAL(18,2)), debet_amount
  FROM ft_posting_f WHERE oper_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31')
SELECT l.oper_date AS on_date, l.account_rk, l.currency_rk,
       SUM(l.cr) AS credit_amount, SUM(l.cr * COALESCE(rv.reduced_cource, 1)) AS credit_amount_rub,
       SUM(l.db) AS debet_amount, SUM(l.db * COALESCE(rv.reduced_cource, 1)) AS debet_amount_rub
FROM legs l LEFT JOIN rv ON rv.currency_rk = l.currency_rk AND rv.data_actual_date <= l.oper_date
 AND (rv.data_actual_end_date IS NULL OR rv.data_actual_end_date >= l.oper_date)
GROUP BY l.oper_date, l.account_rk, l.currency_rk
"""

POSTING_RUB_CONVERT_SQL = f"""
WITH {RATES_EXACT_CTE}
SELECT p.oper_date, p.credit_account_rk, p.debet_account_rk, p.currency_rk, p.credit_amount, p.debet_amount,
       COALESCE(rx.reduced_cource, 1) AS rate,
       p.credit_amount * COALESCE(rx.reduced_cource, 1) AS credit_amount_rub,
       p.debet_amount * COALESCE(rx.reduced_cource, 1) AS debet_amount_rub
FROM ft_posting_f p LEFT JOIN rx ON rx.data_actual_date = p.oper_date AND rx.currency_rk = p.currency_rk
"""

POSTING_RUB_CONVERT_VALIDITY_SQL = """
WITH rv AS (SELECT DISTINCT currency_rk, data_actual_date, data_actual_end_date, reduced_cource FROM md_exchange_rate_d)
SELECT p.oper_date, p.credit_account_rk, p.debet_account_rk, p.currency_rk, p.credit_amount, p.debet_amount,
       COALESCE(rv.reduced_cource, 1) AS rate,
       p.credit_amount * COALESCE(rv.reduced_cource, 1) AS credit_amount_rub,
       p.debet_amount * COALESCE(rv.reduced_cource, 1) AS debet_amount_rub
FROM ft_posting_f p LEFT JOIN rv ON rv.currency_rk = p.currency_rk AND rv.data_actual_date <= p.oper_date
 AND (rv.data_actual_end_date IS NULL OR rv.data_actual_end_date >= p.oper_date)
"""

POSTING_CURRENCY_FROM_ACCOUNT_SQL = """
WITH a AS (SELECT DISTINCT * FROM md_account_d)
SELECT p.oper_date, p.credit_account_rk, p.debet_account_rk, p.credit_amount, p.debet_amount,
       c.currency_rk AS credit_currency_rk, d.currency_rk AS debet_currency_rk
FROM ft_posting_f p
LEFT JOIN a c ON c.account_rk = p.credit_account_rk AND c.data_actual_date <= p.oper_date
 AND (c.data_actual_end_date IS NULL OR c.data_actual_end_date >= p.oper_date)
LEFT JOIN a d ON d.account_rk = p.debet_account_rk AND d.data_actual_date <= p.oper_date
 AND (d.data_actual_end_date IS NULL OR d.data_actual_end_date >= p.oper_date)
"""

OPENING_BALANCE_SEED_SQL = f"""
WITH {RATES_EXACT_CTE}, {SEED_CTE}
SELECT * FROM seed
"""

ACCOUNT_CALENDAR_DAYS_SQL = """
SELECT CAST(g.d AS DATE) AS on_date, a.account_rk, a.char_type, a.currency_rk, a.currency_code
FROM range(DATE '2025-01-01', DATE '2025-04-01', INTERVAL 1 DAY) g(d)
JOIN (SELECT DISTINCT * FROM md_account_d) a
  ON a.data_actual_date <= CAST(g.d AS DATE)
 AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= CAST(g.d AS DATE))
"""

ACCOUNT_BALANCE_DAILY_SQL = f"""
WITH {RATES_EXACT_CTE}, {SEED_CTE}, {LEGACY_TURNOVER_CTE}, {balance_cte('legacy_turnover', 'legacy_balance')}
SELECT on_date, account_rk, balance_out, balance_out_rub FROM legacy_balance
WHERE on_date >= DATE '2025-01-01'
"""

PRIOR_DAY_BALANCE_LOOKUP_SQL = f"""
WITH {RATES_EXACT_CTE}, {SEED_CTE}, {LEGACY_TURNOVER_CTE}, {balance_cte('legacy_turnover', 'legacy_balance')}
SELECT DATE '2025-03-03' AS on_date, a.account_rk,
       COALESCE(b.balance_out, 0) AS prev_balance_out, COALESCE(b.balance_out_rub, 0) AS prev_balance_out_rub
FROM (SELECT DISTINCT account_rk FROM md_account_d WHERE data_actual_date <= DATE '2025-03-03'
      AND (data_actual_end_date IS NULL OR data_actual_end_date >= DATE '2025-03-03')) a
LEFT JOIN legacy_balance b ON b.account_rk = a.account_rk AND b.on_date = DATE '2025-03-02'
"""

SIGNED_DAILY_MOVEMENT_SQL = f"""
WITH {RATES_EXACT_CTE}, {LEGACY_TURNOVER_CTE},
t AS (SELECT on_date, account_rk, COALESCE(SUM(debet_amount), 0) AS db, COALESCE(SUM(credit_amount), 0) AS cr,
             COALESCE(SUM(debet_amount_rub), 0) AS db_rub, COALESCE(SUM(credit_amount_rub), 0) AS cr_rub
      FROM legacy_turnover GROUP BY on_date, account_rk)
SELECT t.on_date, t.account_rk, a.char_type,
       CASE WHEN a.char_type = 'А' THEN t.db - t.cr WHEN a.char_type = 'П' THEN t.cr - t.db END AS movement,
       CASE WHEN a.char_type = 'А' THEN t.db_rub - t.cr_rub WHEN a.char_type = 'П' THEN t.cr_rub - t.db_rub END AS movement_rub
FROM t JOIN (SELECT DISTINCT * FROM md_account_d) a ON a.account_rk = t.account_rk
 AND a.data_actual_date <= t.on_date AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= t.on_date)
"""

ACCOUNTS_VALID_ON_SQL = """
SELECT DISTINCT * FROM md_account_d
WHERE data_actual_date <= DATE '2025-02-15' AND (data_actual_end_date IS NULL OR data_actual_end_date >= DATE '2025-02-15')
"""

ACCOUNTS_VALID_DURING_SQL = """
SELECT DISTINCT * FROM md_account_d
WHERE data_actual_date <= DATE '2025-02-28' AND (data_actual_end_date IS NULL OR data_actual_end_date >= DATE '2025-02-01')
"""

ACCOUNT_CURRENCY_CLASS_SQL = """
SELECT DISTINCT account_rk, data_actual_date, currency_code,
       CASE WHEN currency_code IN ('810', '643') THEN 'rub' WHEN currency_code IS NOT NULL THEN 'val' END AS currency_class
FROM md_account_d
"""

ACCOUNT_LEDGER_MATCH_SQL = """
WITH l AS (SELECT DISTINCT trim(ledger_account) AS k, trim(chapter) AS ch FROM md_ledger_account_s
           WHERE ledger_account IS NOT NULL),
v AS (SELECT DISTINCT account_rk, data_actual_date, trim(substring(account_number, 1, 5)) AS ledger_account FROM md_account_d)
SELECT v.account_rk, v.data_actual_date, v.ledger_account, l.ch AS chapter, l.k IS NOT NULL AS matched
FROM v LEFT JOIN l ON l.k = v.ledger_account
"""

REPORT_PERIOD_DATES_SQL = """
SELECT DISTINCT oper_date AS report_date,
       CAST(date_trunc('month', oper_date) - INTERVAL 1 MONTH AS DATE) AS from_date,
       CAST(date_trunc('month', oper_date) - INTERVAL 1 DAY AS DATE) AS to_date,
       CAST(date_trunc('month', oper_date) - INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS prev_date
FROM ft_posting_f
"""


# ------------------------------------------------------------------------ jobs
def legacy_turnover_mart(lg: Ledger, lo=RANGE_LO, hi=RANGE_HI) -> DataFrame:
    return TO.legacy_turnover(lg.postings, lg.rates, lo, hi)


def legacy_balance_mart(lg: Ledger, opening=OPENING, hi=RANGE_HI, turnover: DataFrame | None = None) -> DataFrame:
    """Balance rows for opening+1 .. hi under the legacy turnover rules."""
    lo = D.to_py_date(opening) + (RANGE_LO - OPENING)
    t = turnover if turnover is not None else TO.legacy_turnover(lg.postings, lg.rates, lo, hi)
    seed = B.opening_seed(lg.balances, lg.rates, opening)
    return B.roll_forward(lg.accounts, seed, t, lo, hi)


def account_turnover_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy turnover mart: both legs of a posting booked to its credit account."""
    return legacy_turnover_mart(Ledger.from_folder(spark, folder)).select(*TURNOVER_OUT)


def account_turnover_two_sided(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired turnover mart: each leg booked to its own account."""
    lg = Ledger.from_folder(spark, folder)
    return TO.two_sided_turnover(lg.postings, lg.rates, RANGE_LO, RANGE_HI)


def turnover_validity_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Two-sided turnover converted at the rate whose validity interval covers each day.

    Unlike the exact-date rule, a weekend or holiday takes the rate still in
    force instead of falling back to 1.
    """
    lg = Ledger.from_folder(spark, folder)
    return TO.account_turnover(lg.postings, lg.rates, RANGE_LO, RANGE_HI, debit_to="debit_account",
                               rate_match="validity")


def posting_rub_convert(spark: SparkSession, folder: str) -> DataFrame:
    """Every posting in roubles at the rate starting exactly on its date (else 1)."""
    lg = Ledger.from_folder(spark, folder)
    return fx.convert_postings(lg.postings, lg.rates, "exact")


def posting_rub_convert_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Every posting in roubles at the rate whose validity interval covers its date."""
    lg = Ledger.from_folder(spark, folder)
    return fx.convert_postings(lg.postings, lg.rates, "validity")


def posting_currency_from_account(spark: SparkSession, folder: str) -> DataFrame:
    """Each posting leg with the currency of the account version valid on the posting date."""
    lg = Ledger.from_folder(spark, folder)
    lo, hi = fx.date_bounds(lg.postings, "oper_date")
    p = lg.postings.select("oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount")
    if lo is None:
        return p.withColumn("credit_currency_rk", F.lit(None).cast("bigint")).withColumn(
            "debet_currency_rk", F.lit(None).cast("bigint"))
    p = A.version_on_day(p, lg.accounts, "credit_account_rk", "oper_date", lo, hi, ["currency_rk"])
    p = p.withColumnRenamed("_v_currency_rk", "credit_currency_rk")
    p = A.version_on_day(p, lg.accounts, "debet_account_rk", "oper_date", lo, hi, ["currency_rk"])
    return p.withColumnRenamed("_v_currency_rk", "debet_currency_rk")


def opening_balance_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Opening balances of 2024-12-31 with their rouble value."""
    lg = Ledger.from_folder(spark, folder)
    return B.opening_seed(lg.balances, lg.rates, OPENING)


def account_calendar_days(spark: SparkSession, folder: str) -> DataFrame:
    """Every account for each day of the quarter on which a version is valid."""
    return A.account_days(read_table(spark, folder, "md_account_d"), RANGE_LO, RANGE_HI)


def account_balance_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy balance mart for the quarter in one plan."""
    return legacy_balance_mart(Ledger.from_folder(spark, folder))


def prior_day_balance_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Balances of 2025-03-02 for accounts valid on 2025-03-03, 0 when absent."""
    lg = Ledger.from_folder(spark, folder)
    d = D.to_py_date("2025-03-03")
    bal = legacy_balance_mart(lg, hi=d)
    seed = B.opening_seed(lg.balances, lg.rates, OPENING)
    return B.prior_day_balances(lg.accounts, bal.unionByName(seed), d)


def signed_daily_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Daily net movement per account signed by the side of the version valid that day."""
    lg = Ledger.from_folder(spark, folder)
    t = legacy_turnover_mart(lg)
    z = F.lit(0)
    day = t.groupBy("on_date", "account_rk").agg(
        F.coalesce(F.sum("debet_amount"), z).alias("db"), F.coalesce(F.sum("credit_amount"), z).alias("cr"),
        F.coalesce(F.sum("debet_amount_rub"), z).alias("db_rub"), F.coalesce(F.sum("credit_amount_rub"), z).alias("cr_rub"),
    )
    # Merged, not broadcast: there are as many versions as accounts.
    j = A.version_on_day(day.hint("merge"), lg.accounts, "account_rk", "on_date", RANGE_LO, RANGE_HI, [A.START, "char_type"])
    j = j.where(F.col(f"_v_{A.START}").isNotNull()).withColumnRenamed("_v_char_type", "char_type")
    side = F.col("char_type")
    return j.select(
        "on_date", "account_rk", "char_type",
        money(signed_movement(side, F.col("db"), F.col("cr"))).alias("movement"),
        money(signed_movement(side, F.col("db_rub"), F.col("cr_rub"))).alias("movement_rub"),
    )


def accounts_valid_on(spark: SparkSession, folder: str) -> DataFrame:
    """Account versions valid on 2025-02-15."""
    acc = read_table(spark, folder, "md_account_d").select(*A.VERSION_COLS)
    return A.valid_on(acc, "2025-02-15").dropDuplicates()


def accounts_valid_during(spark: SparkSession, folder: str) -> DataFrame:
    """Account versions overlapping February 2025."""
    acc = read_table(spark, folder, "md_account_d").select(*A.VERSION_COLS)
    return A.valid_during(acc, "2025-02-01", "2025-02-28").dropDuplicates()


def account_currency_class(spark: SparkSession, folder: str) -> DataFrame:
    """Each account version classed as rouble, foreign or unknown currency."""
    return A.currency_classes(read_table(spark, folder, "md_account_d"))


def account_ledger_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each account version with the ledger directory's chapter for its ledger account."""
    return A.ledger_match(read_table(spark, folder, "md_account_d"), read_table(spark, folder, "md_ledger_account_s"))


def report_period_dates(spark: SparkSession, folder: str) -> DataFrame:
    """For each posting date as report date: the reporting month before it and the day before that."""
    r = read_table(spark, folder, "ft_posting_f").select(F.col("oper_date").alias("report_date")).distinct()
    c = F.col("report_date")
    return r.select("report_date", D.period_from(c).alias("from_date"), D.period_to(c).alias("to_date"),
                    D.period_prev(c).alias("prev_date"))
