"""Analyses and data-quality checks over the ledger tables and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.jobs import marts as M
from saldo.jobs.defaults import MONTHS, OPENING, RANGE_HI, RANGE_LO
from saldo.jobs.marts import LEGACY_MARTS_CTE, REPAIRED_MARTS_CTE
from saldo.jobs.report import legacy_marts, repaired_marts
from saldo.functions.money import money
from saldo.operators import analytics as AN
from saldo.operators import balances as B
from saldo.operators import checks as CK
from saldo.operators import fx
from saldo.operators import turnover as TO
from saldo.operators.accounts import version_overlaps
from saldo.plans.storage import Warehouse
from saldo.session import fresh_folder
from saldo.sources.tables import Ledger, read_table

# ------------------------------------------------- the same results as SQL
_MONTHS_CTE = """
months AS (SELECT * FROM (VALUES (DATE '2025-01-01', DATE '2024-12-31', DATE '2025-01-31'),
                                 (DATE '2025-02-01', DATE '2025-01-31', DATE '2025-02-28'),
                                 (DATE '2025-03-01', DATE '2025-02-28', DATE '2025-03-31')) m(month_start, before_day, last_day))
"""
_VERSIONED_LEGACY_CTE = """
vb AS (SELECT b.on_date, b.account_rk, b.balance_out, b.balance_out_rub, a.account_number, a.char_type, a.currency_rk, a.currency_code
       FROM legacy_balance b JOIN (SELECT DISTINCT * FROM md_account_d) a ON a.account_rk = b.account_rk
        AND a.data_actual_date <= b.on_date AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= b.on_date)
       WHERE b.on_date >= DATE '2025-01-01')
"""

ACCOUNT_STATEMENT_MONTHLY_SQL = f"""
WITH {REPAIRED_MARTS_CTE}, {_MONTHS_CTE},
acc AS (SELECT DISTINCT m.month_start, a.account_rk FROM months m JOIN md_account_d a
        ON a.data_actual_date <= m.last_day AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= m.month_start)
        AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= a.data_actual_date)),
t AS (SELECT date_trunc('month', on_date) AS month_start, account_rk, SUM(debet_amount) db, SUM(credit_amount) cr,
             SUM(debet_amount_rub) db_rub, SUM(credit_amount_rub) cr_rub FROM two_sided_turnover GROUP BY 1, 2)
SELECT acc.month_start, acc.account_rk, bo.balance_out AS opening, COALESCE(t.db, 0) AS debit_turnover,
       COALESCE(t.cr, 0) AS credit_turnover, bc.balance_out AS closing, bo.balance_out_rub AS opening_rub,
       COALESCE(t.db_rub, 0) AS debit_turnover_rub, COALESCE(t.cr_rub, 0) AS credit_turnover_rub, bc.balance_out_rub AS closing_rub
FROM acc JOIN months m ON m.month_start = acc.month_start
LEFT JOIN repaired_balance bo ON bo.account_rk = acc.account_rk AND bo.on_date = m.before_day
LEFT JOIN t ON t.account_rk = acc.account_rk AND t.month_start = acc.month_start
LEFT JOIN repaired_balance bc ON bc.account_rk = acc.account_rk AND bc.on_date = m.last_day
"""

TRIAL_BALANCE_DAILY_SQL = f"""
WITH {LEGACY_MARTS_CTE}, {_VERSIONED_LEGACY_CTE}
SELECT on_date, substring(account_number, 1, 5) AS ledger_account, char_type AS characteristic,
       COUNT(*) AS n_accounts, COUNT(*) FILTER (WHERE balance_out_rub IS NULL) AS n_null, SUM(balance_out_rub) AS balance_rub
FROM vb GROUP BY 1, 2, 3
"""

BALANCE_TURNOVER_RECONCILIATION_SQL = f"""
WITH {LEGACY_MARTS_CTE}, {_MONTHS_CTE},
v AS (SELECT DISTINCT m.month_start, a.account_rk, a.char_type FROM months m JOIN md_account_d a
      ON a.data_actual_date <= m.last_day AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= m.last_day)
      WHERE a.char_type IN ('А', 'П')),
t AS (SELECT date_trunc('month', on_date) AS month_start, account_rk,
             COALESCE(SUM(debet_amount), 0) - COALESCE(SUM(credit_amount), 0) AS net FROM legacy_turnover GROUP BY 1, 2),
x AS (SELECT v.month_start, v.account_rk,
             CASE WHEN v.char_type = 'А' THEN COALESCE(bo.balance_out, 0) + COALESCE(t.net, 0)
                  ELSE COALESCE(bo.balance_out, 0) - COALESCE(t.net, 0) END AS expected,
             COALESCE(bc.balance_out, 0) AS closing
      FROM v JOIN months m ON m.month_start = v.month_start
      LEFT JOIN legacy_balance bo ON bo.account_rk = v.account_rk AND bo.on_date = m.before_day
      LEFT JOIN t ON t.account_rk = v.account_rk AND t.month_start = v.month_start
      LEFT JOIN legacy_balance bc ON bc.account_rk = v.account_rk AND bc.on_date = m.last_day)
SELECT month_start, account_rk, expected, closing, closing - expected AS difference FROM x WHERE expected <> closing
"""

CURRENCY_POSITION_DAILY_SQL = f"""
WITH {LEGACY_MARTS_CTE}, {_VERSIONED_LEGACY_CTE}
SELECT on_date, currency_rk,
       COALESCE(SUM(balance_out) FILTER (WHERE char_type = 'А'), 0) AS assets,
       COALESCE(SUM(balance_out) FILTER (WHERE char_type = 'П'), 0) AS liabilities,
       COALESCE(SUM(balance_out) FILTER (WHERE char_type = 'А'), 0) - COALESCE(SUM(balance_out) FILTER (WHERE char_type = 'П'), 0) AS position,
       COALESCE(SUM(balance_out_rub) FILTER (WHERE char_type = 'А'), 0) - COALESCE(SUM(balance_out_rub) FILTER (WHERE char_type = 'П'), 0) AS position_rub
FROM vb WHERE char_type IN ('А', 'П') GROUP BY 1, 2
"""

BALANCE_REVALUATION_DAILY_SQL = f"""
WITH {LEGACY_MARTS_CTE}, {_VERSIONED_LEGACY_CTE},
rv AS (SELECT DISTINCT currency_rk, data_actual_date, data_actual_end_date, reduced_cource FROM md_exchange_rate_d)
SELECT vb.on_date, vb.account_rk, COALESCE(rv.reduced_cource, 1) AS rate,
       vb.balance_out * COALESCE(rv.reduced_cource, 1) AS revalued_rub,
       vb.balance_out * COALESCE(rv.reduced_cource, 1) - vb.balance_out_rub AS delta
FROM vb LEFT JOIN rv ON rv.currency_rk = vb.currency_rk AND rv.data_actual_date <= vb.on_date
 AND (rv.data_actual_end_date IS NULL OR rv.data_actual_end_date >= vb.on_date)
WHERE vb.currency_code IS NOT NULL AND vb.currency_code NOT IN ('810', '643')
"""

DORMANT_ACCOUNTS_SQL = f"""
WITH {LEGACY_MARTS_CTE},
days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2025-01-01', DATE '2025-04-01', INTERVAL 1 DAY) g(d)),
cov AS (SELECT a.account_rk FROM (SELECT DISTINCT * FROM md_account_d) a JOIN days
        ON a.data_actual_date <= days.d AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= days.d)
        GROUP BY a.account_rk HAVING COUNT(DISTINCT days.d) = 90),
touched AS (SELECT credit_account_rk AS account_rk FROM ft_posting_f WHERE oper_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
            UNION SELECT debet_account_rk FROM ft_posting_f WHERE oper_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31')
SELECT c.account_rk,
       (SELECT MAX(account_number) FROM md_account_d a WHERE a.account_rk = c.account_rk AND a.data_actual_date <= DATE '2025-03-31'
         AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= DATE '2025-03-31')) AS account_number,
       b.balance_out AS closing_balance
FROM cov c LEFT JOIN legacy_balance b ON b.account_rk = c.account_rk AND b.on_date = DATE '2025-03-31'
WHERE c.account_rk NOT IN (SELECT account_rk FROM touched)
"""

TOP_ACCOUNTS_BY_TURNOVER_SQL = f"""
WITH {M.RATES_EXACT_CTE}, {M.TWO_SIDED_TURNOVER_CTE},
per AS (SELECT date_trunc('month', on_date) AS month_start, account_rk,
               COALESCE(SUM(credit_amount_rub), 0) + COALESCE(SUM(debet_amount_rub), 0) AS turnover_rub
        FROM two_sided_turnover GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY turnover_rub DESC, account_rk) AS rank_no FROM per)
SELECT CAST(month_start AS DATE), CAST(rank_no AS INTEGER), account_rk, turnover_rub FROM ranked WHERE rank_no <= 10
"""

BALANCE_SIGN_EXCEPTIONS_SQL = f"""
WITH {LEGACY_MARTS_CTE}
SELECT account_rk, MIN(on_date) AS first_date, COUNT(*) AS days_negative, MIN(balance_out) AS min_balance
FROM legacy_balance WHERE on_date >= DATE '2025-01-01' AND balance_out < 0 GROUP BY account_rk
"""

LATE_POSTING_PROFILE_SQL = """
SELECT oper_date, COUNT(*) AS n_postings,
       COUNT(*) FILTER (WHERE CAST(loaded_at AS DATE) - oper_date > 1) AS n_late,
       CAST(MAX(CAST(loaded_at AS DATE) - oper_date) AS INTEGER) AS max_delay_days,
       MAX(loaded_at) AS last_loaded_at
FROM ft_posting_f GROUP BY oper_date
"""

ACCOUNT_VERSION_OVERLAP_CHECK_SQL = """
WITH v AS (SELECT DISTINCT * FROM md_account_d WHERE data_actual_end_date IS NULL OR data_actual_end_date >= data_actual_date),
n AS (SELECT *, row_number() OVER (PARTITION BY account_rk ORDER BY data_actual_date, COALESCE(data_actual_end_date, DATE '9999-12-31'),
                                   account_number, char_type, currency_rk, currency_code) AS rn FROM v)
SELECT x.account_rk, x.data_actual_date AS first_start, y.data_actual_date AS second_start,
       CASE WHEN x.data_actual_end_date IS NULL AND y.data_actual_end_date IS NULL THEN NULL
            ELSE least(COALESCE(x.data_actual_end_date, DATE '9999-12-31'), COALESCE(y.data_actual_end_date, DATE '9999-12-31'))
                 - y.data_actual_date + 1 END AS overlap_days
FROM n x JOIN n y ON x.account_rk = y.account_rk AND x.rn < y.rn
 AND y.data_actual_date <= COALESCE(x.data_actual_end_date, DATE '9999-12-31')
"""

EXCHANGE_RATE_DUPLICATE_CHECK_SQL = """
SELECT currency_rk, data_actual_date, COUNT(*) AS n_rows,
       COUNT(DISTINCT (data_actual_end_date, reduced_cource, code_iso_num)) AS n_distinct,
       COUNT(DISTINCT (data_actual_end_date, reduced_cource, code_iso_num)) > 1 AS conflict
FROM md_exchange_rate_d GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

EXCHANGE_RATE_COVERAGE_GAPS_SQL = """
WITH cur AS (SELECT DISTINCT currency_rk FROM md_exchange_rate_d),
grid AS (SELECT cur.currency_rk, CAST(g.d AS DATE) AS on_date FROM cur, range(DATE '2025-01-01', DATE '2025-04-01', INTERVAL 1 DAY) g(d))
SELECT g.currency_rk, g.on_date,
       EXISTS (SELECT 1 FROM md_exchange_rate_d r WHERE r.currency_rk = g.currency_rk AND r.reduced_cource IS NOT NULL
               AND r.data_actual_date <= g.on_date AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= g.on_date)) AS covered
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM md_exchange_rate_d r WHERE r.currency_rk = g.currency_rk AND r.reduced_cource IS NOT NULL
                  AND r.data_actual_date = g.on_date)
"""

LEDGER_KEY_CONFLICT_CHECK_SQL = """
SELECT trim(ledger_account) AS ledger_account, COUNT(*) AS n_rows,
       COUNT(DISTINCT COALESCE(trim(chapter), chr(0))) AS n_chapters, COUNT(DISTINCT COALESCE(trim(chapter), chr(0))) > 1 AS conflict
FROM md_ledger_account_s WHERE trim(ledger_account) IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
"""

OPENING_BALANCE_DUPLICATE_CHECK_SQL = """
SELECT on_date, account_rk, COUNT(*) AS n_rows, COUNT(DISTINCT (currency_rk, balance_out)) AS n_distinct,
       COUNT(DISTINCT (currency_rk, balance_out)) > 1 AS conflict
FROM ft_balance_f GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

ORPHAN_POSTING_QUARANTINE_SQL = """
WITH legs AS (SELECT p.*, 'credit' AS leg, credit_account_rk AS account_rk FROM ft_posting_f p
              UNION ALL SELECT p.*, 'debit', debet_account_rk FROM ft_posting_f p)
SELECT l.*, CASE WHEN NOT EXISTS (SELECT 1 FROM md_account_d a WHERE a.account_rk = l.account_rk) THEN 'unknown_account'
                 ELSE 'not_valid' END AS reason
FROM legs l
WHERE NOT EXISTS (SELECT 1 FROM md_account_d a WHERE a.account_rk = l.account_rk AND a.data_actual_date <= l.oper_date
                  AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= l.oper_date))
"""

POSTING_DUPLICATE_PROFILE_SQL = """
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, currency_rk, loaded_at, COUNT(*) AS copies
FROM ft_posting_f GROUP BY ALL HAVING COUNT(*) >= 2
"""

DAILY_POSTING_CONTROL_TOTALS_SQL = f"""
WITH {M.RATES_EXACT_CTE}
SELECT p.oper_date, COUNT(*) AS n_postings, COUNT(*) FILTER (WHERE credit_amount IS NULL) AS n_null_credit,
       COUNT(*) FILTER (WHERE debet_amount IS NULL) AS n_null_debit,
       SUM(credit_amount) AS credit_total, SUM(debet_amount) AS debet_total,
       SUM(credit_amount * COALESCE(rx.reduced_cource, 1)) AS credit_total_rub,
       SUM(debet_amount * COALESCE(rx.reduced_cource, 1)) AS debet_total_rub
FROM ft_posting_f p LEFT JOIN rx ON rx.data_actual_date = p.oper_date AND rx.currency_rk = p.currency_rk
GROUP BY p.oper_date
"""

POSTING_LEG_MISMATCH_DAILY_SQL = """
SELECT oper_date, COUNT(*) AS n_mismatched,
       COUNT(*) FILTER (WHERE (credit_amount IS NULL) <> (debet_amount IS NULL)) AS n_one_sided,
       COALESCE(SUM(debet_amount - credit_amount), 0) AS difference
FROM ft_posting_f
WHERE credit_amount IS DISTINCT FROM debet_amount
GROUP BY oper_date
"""


# ------------------------------------------------------------------------- jobs
def _legacy_versioned_balances(lg: Ledger) -> DataFrame:
    t = TO.legacy_turnover(lg.postings, lg.rates, RANGE_LO, RANGE_HI)
    seed = B.opening_seed(lg.balances, lg.rates, OPENING)
    return B.roll_forward(lg.accounts, seed, t, RANGE_LO, RANGE_HI, with_version=True)


def account_statement_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly opening, turnover and closing per account from two-sided turnover."""
    lg = Ledger.from_folder(spark, folder)
    t, bal = repaired_marts(lg)
    return AN.monthly_statement(lg.accounts, bal, t, MONTHS)


def trial_balance_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rouble balances per ledger account and side."""
    return AN.trial_balance(_legacy_versioned_balances(Ledger.from_folder(spark, folder)))


def balance_turnover_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Account-months whose legacy balances do not reconcile with their turnover."""
    lg = Ledger.from_folder(spark, folder)
    t, bal = legacy_marts(lg)
    return AN.reconciliation_breaks(lg.accounts, bal, t, MONTHS)


def currency_position_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily open position per account currency."""
    return AN.currency_position(_legacy_versioned_balances(Ledger.from_folder(spark, folder)))


def balance_revaluation_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign-currency balances revalued at the rate in force each day."""
    lg = Ledger.from_folder(spark, folder)
    day_rates = fx.validity_rate_lookup(lg.rates, RANGE_LO, RANGE_HI)
    return AN.revaluation(_legacy_versioned_balances(lg), day_rates)


def dormant_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts valid all quarter with no posting on either side."""
    lg = Ledger.from_folder(spark, folder)
    _, bal = legacy_marts(lg)
    return AN.dormant(lg.accounts, lg.postings, bal, RANGE_LO, RANGE_HI)


def top_accounts_by_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the ten accounts with the largest two-sided rouble turnover."""
    lg = Ledger.from_folder(spark, folder)
    return AN.top_by_turnover(TO.two_sided_turnover(lg.postings, lg.rates, RANGE_LO, RANGE_HI), MONTHS)


def balance_sign_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose legacy daily balance goes negative."""
    return AN.negative_balances(M.account_balance_daily(spark, folder))


def late_posting_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per business day: postings, late arrivals (more than a day after) and the longest delay."""
    p = read_table(spark, folder, "ft_posting_f")
    delay = F.datediff(F.to_date("loaded_at"), F.col("oper_date"))
    return p.groupBy("oper_date").agg(
        F.count(F.lit(1)).alias("n_postings"), F.count(F.when(delay > 1, 1)).alias("n_late"),
        F.max(delay).alias("max_delay_days"), F.max("loaded_at").alias("last_loaded_at"))


def account_version_overlap_check(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of different account versions that are valid on a common day."""
    return version_overlaps(read_table(spark, folder, "md_account_d"))


def exchange_rate_duplicate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Currency-days with more than one rate row and whether they conflict."""
    return CK.duplicate_groups(read_table(spark, folder, "md_exchange_rate_d"), ["currency_rk", "data_actual_date"])


def exchange_rate_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Currency-days with no rate starting, and whether a validity interval covers them."""
    return CK.rate_coverage_gaps(read_table(spark, folder, "md_exchange_rate_d"), RANGE_LO, RANGE_HI)


def ledger_key_conflict_check(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger accounts listed more than once, and those with several chapters."""
    return CK.ledger_key_conflicts(read_table(spark, folder, "md_ledger_account_s"))


def opening_balance_duplicate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with more than one snapshot row on one date."""
    return CK.duplicate_groups(read_table(spark, folder, "ft_balance_f"), ["on_date", "account_rk"])


def orphan_posting_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside posting legs whose account is unknown or not valid on the posting date.

    The legs are written to the quarantine table of a fresh warehouse and
    read back; the postings table is only read.
    """
    lg = Ledger.from_folder(spark, folder)
    wh = Warehouse(spark, fresh_folder(spark, "orphans"))
    wh.append("posting_quarantine", CK.orphan_legs(lg.postings, lg.accounts), "orphans")
    return wh.read("posting_quarantine")


def posting_duplicate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical repeated postings and their number of copies."""
    return CK.duplicate_postings(read_table(spark, folder, "ft_posting_f"))


def daily_posting_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts, NULL counts and sums of all postings, in currency and roubles."""
    lg = Ledger.from_folder(spark, folder)
    p = lg.postings
    per_cur = p.groupBy("oper_date", "currency_rk").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("credit_amount").isNull(), 1)).alias("nc"),
        F.count(F.when(F.col("debet_amount").isNull(), 1)).alias("nd"),
        F.sum("credit_amount").alias("cr"), F.sum("debet_amount").alias("db"))
    rated = fx.with_rate(per_cur, fx.exact_rate_lookup(lg.rates), "oper_date", "currency_rk")
    return rated.groupBy("oper_date").agg(
        F.sum("n").alias("n_postings"), F.sum("nc").alias("n_null_credit"), F.sum("nd").alias("n_null_debit"),
        money(F.sum("cr")).alias("credit_total"), money(F.sum("db")).alias("debet_total"),
        money(F.sum(F.col("cr") * F.col("rate"))).alias("credit_total_rub"),
        money(F.sum(F.col("db") * F.col("rate"))).alias("debet_total_rub"))


def posting_leg_mismatch_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, postings whose debit and credit amounts differ or are one-sided."""
    p = read_table(spark, folder, "ft_posting_f")
    mism = p.where(~F.col("credit_amount").eqNullSafe(F.col("debet_amount")))
    one_sided = F.col("credit_amount").isNull() != F.col("debet_amount").isNull()
    return mism.groupBy("oper_date").agg(
        F.count(F.lit(1)).alias("n_mismatched"), F.count(F.when(one_sided, 1)).alias("n_one_sided"),
        F.coalesce(F.sum(F.col("debet_amount") - F.col("credit_amount")), F.lit(0)).cast("decimal(38,2)").alias("difference"))
