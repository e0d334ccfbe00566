"""Jobs that store marts and reports and return what the store holds afterwards.

Each run works in a fresh folder under the session's storage root
(``spark.checkpoint.dir``), so runs never see each other's tables.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.jobs.defaults import OPENING, QUARTER_REPORT_DATES, RANGE_HI, RANGE_LO, REPORT_DATE
from saldo.operators import turnover as TO
from saldo.plans import backfill as BF
from saldo.plans import reporting as RP
from saldo.plans.by_account import AccountMarts
from saldo.plans.storage import Warehouse
from saldo.schemas import TABLES
from saldo.session import fresh_folder
from saldo.sources.tables import Ledger

from saldo.jobs import marts as M
from saldo.jobs.marts import LEGACY_MARTS_CTE

# ------------------------------------------------- the same results as SQL
DAILY_MART_BACKFILL_SQL = f"""
WITH {LEGACY_MARTS_CTE}
SELECT on_date, account_rk, balance_out, balance_out_rub FROM legacy_balance
"""

BALANCE_ONE_DAY_STEP_SQL = f"""
WITH {LEGACY_MARTS_CTE}
SELECT on_date, account_rk, balance_out, balance_out_rub FROM legacy_balance WHERE on_date = DATE '2025-02-15'
"""

MART_DATE_REPLACE_SQL = f"""
WITH {M.RATES_EXACT_CTE}, {M.LEGACY_TURNOVER_CTE}
SELECT on_date, account_rk, credit_amount, credit_amount_rub, debet_amount, debet_amount_rub
FROM legacy_turnover WHERE on_date <> DATE '2025-02-14'
"""

LATE_POSTING_RESTATEMENT_SQL = DAILY_MART_BACKFILL_SQL

BALANCE_RESTATEMENT_BY_ACCOUNT_SQL = f"""
WITH {LEGACY_MARTS_CTE}, touched AS (
  SELECT credit_account_rk AS account_rk, MIN(oper_date) AS first_day FROM ft_posting_f
  WHERE loaded_at >= TIMESTAMP '2025-04-01' AND oper_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' GROUP BY 1)
SELECT on_date, account_rk, balance_out, balance_out_rub, COALESCE(on_date >= first_day, false)
FROM legacy_balance LEFT JOIN touched USING (account_rk)
"""

# The day removed and recomputed by the date-replacement job, and the day
# advanced by the one-day step.
REPLACED_DAY = dt.date(2025, 2, 14)
STEP_DAY = dt.date(2025, 2, 15)
# Postings loaded from this moment on count as late arrivals.
LATE_CUTOFF = dt.datetime(2025, 4, 1, 0, 0)


def new_store(spark: SparkSession, name: str) -> BF.MartStore:
    return BF.MartStore(spark, fresh_folder(spark, name))


def daily_mart_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Store opening, turnover and balance marts for the quarter; return the stored balances."""
    lg = Ledger.from_folder(spark, folder)
    store = new_store(spark, "backfill")
    BF.backfill(store, lg, OPENING, RANGE_HI)
    return store.balances()


def balance_one_day_step(spark: SparkSession, folder: str) -> DataFrame:
    """Store marts up to 2025-02-14, then advance the balance mart by 2025-02-15 twice."""
    lg = Ledger.from_folder(spark, folder)
    store = new_store(spark, "step")
    BF.backfill(store, lg, OPENING, STEP_DAY - dt.timedelta(days=1))
    t = TO.legacy_turnover(lg.postings, lg.rates, STEP_DAY, STEP_DAY)
    store.write_turnover(t, STEP_DAY, STEP_DAY)
    BF.balance_step_stored(store, lg, STEP_DAY)
    return BF.balance_step_stored(store, lg, STEP_DAY)


def mart_date_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Store the turnover mart, drop one day's postings, then replace that day and the next twice."""
    lg = Ledger.from_folder(spark, folder)
    store = new_store(spark, "replace")
    store.write_turnover(TO.legacy_turnover(lg.postings, lg.rates, RANGE_LO, RANGE_HI), RANGE_LO, RANGE_HI)
    d, d1 = REPLACED_DAY, REPLACED_DAY + dt.timedelta(days=1)
    kept = lg.postings.where(F.col("oper_date") != F.lit(d))
    for _ in range(2):
        store.write_turnover(TO.legacy_turnover(kept, lg.rates, d, d1), d, d1)
    return store.turnover()


def form101_report(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the marts, store Form 101 for 2025-04-01 twice and return that period's rows."""
    lg = Ledger.from_folder(spark, folder)
    store = new_store(spark, "form101")
    BF.backfill(store, lg, OPENING, RANGE_HI)
    RP.store_report(store, lg, [REPORT_DATE])
    periods = RP.store_report(store, lg, [REPORT_DATE])
    return RP.read_report(store, periods)


def report_period_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Store three report periods, then store February's twice more; return the whole table."""
    lg = Ledger.from_folder(spark, folder)
    store = new_store(spark, "periods")
    BF.backfill(store, lg, OPENING, RANGE_HI)
    RP.store_report(store, lg, QUARTER_REPORT_DATES)
    for _ in range(2):
        RP.store_report(store, lg, [dt.date(2025, 3, 1)])
    return RP.read_report(store)


def late_posting_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill from postings loaded before the cutoff, then fold in the late ones."""
    lg = Ledger.from_folder(spark, folder)
    early = Ledger(lg.postings.where(F.col("loaded_at") < F.lit(LATE_CUTOFF)), lg.balances, lg.accounts,
                   lg.rates, lg.ledger)
    store = new_store(spark, "restate")
    BF.backfill(store, early, OPENING, RANGE_HI)
    BF.restate_late(store, lg, LATE_CUTOFF, OPENING, RANGE_HI)
    return store.balances()


def balance_restatement_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Store marts by account from postings loaded before the cutoff, then restate only the accounts that late ones touch."""
    lg = Ledger.from_folder(spark, folder)
    late = F.col("loaded_at") >= F.lit(LATE_CUTOFF)
    marts = AccountMarts(spark, fresh_folder(spark, "by-account"), OPENING, RANGE_HI)
    marts.backfill(dataclasses.replace(lg, postings=lg.postings.where(~late)))
    marts.fold_in(lg.postings.where(late), lg.accounts, lg.rates, "late")
    return marts.balances()


def table_declare(spark: SparkSession, folder: str) -> DataFrame:
    """Declare every table twice (idempotent) and list the declared columns from the catalog."""
    wh = Warehouse(spark, fresh_folder(spark, "declare"))
    wh.declare()
    names = wh.declare()
    rows = []
    for table, name in zip(TABLES, names):
        spec = TABLES[table]
        marked = set(wh.not_null_columns(table))
        for col in spark.catalog.listColumns(name):
            rows.append((spec.database, spec.name, col.name, col.dataType, col.name in marked, col.isPartition))
    return spark.createDataFrame(
        rows, "database string, table_name string, column_name string, data_type string, not_null boolean, "
              "partition_column boolean")
