"""Report exchange jobs and the month-end close."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from saldo.jobs.defaults import OPENING, QUARTER_REPORT_DATES, RANGE_HI, REPORT_DATE
from saldo.plans import backfill as BF
from saldo.plans import reporting as RP
from saldo.plans.storage import Warehouse
from saldo.session import fresh_folder
from saldo.sources import extracts as E
from saldo.sources import loader as L
from saldo.sources import report_io as IO
from saldo.sources.tables import Ledger, read_table, register_views

ACCOUNTS_IN_CURRENCY_QUERY = """
SELECT account_rk, data_actual_date, account_number, currency_code FROM md_account_d
WHERE currency_code = :code AND data_actual_date <= :on_date
"""

# What the job returns with its default values.
SQL_QUERY_EXPORT_SQL = """
SELECT account_rk, data_actual_date, NULLIF(account_number, ''), currency_code FROM md_account_d
WHERE currency_code = '036' AND data_actual_date <= DATE '2025-03-31'
"""


# ------------------------------------------------------------------------- jobs
def _stored_quarter_report(spark: SparkSession, folder: str, name: str) -> tuple[BF.MartStore, Ledger]:
    lg = Ledger.from_folder(spark, folder)
    store = BF.MartStore(spark, fresh_folder(spark, name))
    BF.backfill(store, lg, OPENING, max(QUARTER_REPORT_DATES) - dt.timedelta(days=1))
    RP.store_report(store, lg, QUARTER_REPORT_DATES)
    return store, lg


def report_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored quarter's Form 101 table to one CSV file; return its records as parsed back."""
    store, _ = _stored_quarter_report(spark, folder, "export")
    out = f"{store.wh.root}/export/dm_f101_round_f"
    IO.export_csv(RP.read_report(store), out)
    written = IO.export_csv(RP.read_report(store), out)
    return IO.parsed_records(IO.csv_file_as_delivery(spark, written)).select("fields")


def report_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored report to CSV and import that file into the empty copy table."""
    store, _ = _stored_quarter_report(spark, folder, "roundtrip")
    written = IO.export_csv(RP.read_report(store), f"{store.wh.root}/export/dm_f101_round_f")
    IO.import_reports(IO.csv_file_as_delivery(spark, written), store.wh)
    return store.wh.read("dm_f101_round_f_v2")


def report_csv_import(spark: SparkSession, folder: str) -> DataFrame:
    """Append every delivered Form 101 file to an empty copy table; return the table."""
    wh = Warehouse(spark, fresh_folder(spark, "import"))
    IO.import_reports(read_table(spark, folder, "extract_files"), wh)
    return wh.read("dm_f101_round_f_v2")


def sql_query_export(spark: SparkSession, folder: str, code: str = "036", on_date: dt.date = RANGE_HI) -> DataFrame:
    """Export the accounts in one currency to a CSV file; return the file's records."""
    register_views(spark, folder)
    values = {"code": code, "on_date": on_date}
    return IO.export_query(spark, ACCOUNTS_IN_CURRENCY_QUERY, values, f"{fresh_folder(spark, 'query-export')}/accounts")


def staged_ledger(spark: SparkSession, folder: str, wh: Warehouse) -> Ledger:
    """The given tables plus every accepted delivery for the close, appended by the staging and rate loads."""
    wh.declare()
    L.load(read_table(spark, folder, "close_files"), wh, E.LOAD_RULES)
    given = Ledger.from_folder(spark, folder)

    def plus(df: DataFrame, table: str) -> DataFrame:
        return df.unionByName(wh.read(table).select(*df.columns))

    return Ledger(
        postings=plus(given.postings, "ft_posting_f"),
        balances=plus(given.balances, "ft_balance_f"),
        accounts=plus(given.accounts, "md_account_d"),
        rates=plus(given.rates, "md_exchange_rate_d"),
        ledger=plus(given.ledger, "md_ledger_account_s"),
    )


def month_end_close(spark: SparkSession, folder: str) -> DataFrame:
    """Load the deliveries for the close, rebuild the marts, store and export Form 101 for the closed month."""
    report_date = REPORT_DATE
    root = fresh_folder(spark, "close")
    wh = Warehouse(spark, root)
    lg = staged_ledger(spark, folder, wh)
    store = BF.MartStore(spark, root)
    BF.backfill(store, lg, OPENING, report_date - dt.timedelta(days=1))
    periods = RP.store_report(store, lg, [report_date])
    report = RP.read_report(store, periods)
    IO.export_csv(report, f"{root}/export/dm_f101_round_f")
    return report
