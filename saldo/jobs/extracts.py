"""Jobs over delivered extract files: encodings, validation, staging loads and audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.plans.dimension import update_dimension
from saldo.plans.storage import Warehouse
from saldo.session import fresh_folder
from saldo.sources import extracts as E
from saldo.sources import inference as INF
from saldo.sources import loader as L
from saldo.sources.tables import read_table


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "extract_files")


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    wh = Warehouse(spark, fresh_folder(spark, name))
    wh.declare()
    return wh


def extract_encoding_detect(spark: SparkSession, folder: str) -> DataFrame:
    """The character encoding of every delivery and whether it starts with a byte-order mark."""
    return E.with_encoding(_files(spark, folder)).select(*E.KEY, "encoding", "has_bom")


def extract_schema_infer(spark: SparkSession, folder: str) -> DataFrame:
    """An inferred type for every header column of every delivery."""
    return INF.infer_schema(_files(spark, folder))


def extract_charset_guess(spark: SparkSession, folder: str) -> DataFrame:
    """A statistical encoding guess per delivery over Unicode forms and Cyrillic code pages."""
    return INF.guess_charset(_files(spark, folder))


def extract_conform_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Per staging or rate delivery: header faults and records failing each check; accepted when none."""
    files = _files(spark, folder)
    recs = E.records(files.where(F.lower("target_table").isin(*E.RULES)))
    out = None
    for rule in E.RULES.values():
        v = E.file_checks(files, E.checked_records(recs, rule), rule).select(
            *E.KEY, "header_faults", "field_count", "parse", "nulls", "too_long", "accepted")
        out = v if out is None else out.unionByName(v)
    return out


def staging_extract_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load posting, balance, account and ledger deliveries into staging; one status row per delivery."""
    return L.load(_files(spark, folder), _warehouse(spark, "staging"), E.STAGING_RULES)


def exchange_rate_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load rate deliveries, rejecting files that lack a required column."""
    return L.load(_files(spark, folder), _warehouse(spark, "rates"), E.RATE_RULES)


def load_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """The audit rows one staging load writes into an empty audit table."""
    wh = _warehouse(spark, "audit")
    L.load(_files(spark, folder), wh, E.STAGING_RULES)
    return wh.read("load_logs").select("table_name", "row_count", "start_time", "end_time")


def extract_bad_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load good records and set bad records (or whole files with a bad header) aside with a reason."""
    wh = _warehouse(spark, "quarantine")
    L.load(_files(spark, folder), wh, E.RULES, quarantine=True)
    return wh.read("extract_quarantine")


def extract_redelivery_skip(spark: SparkSession, folder: str) -> DataFrame:
    """Load each delivery once: identical redeliveries and already handled files are skipped."""
    wh = _warehouse(spark, "redelivery")
    first = L.load(_files(spark, folder), wh, E.LOAD_RULES, skip_redelivered=True)
    first = first.checkpoint()
    L.load(_files(spark, folder), wh, E.LOAD_RULES, skip_redelivered=True)
    return first.select(*E.KEY, "status", "row_count")


def extract_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Record count, amount totals and date span of every accepted posting delivery."""
    files = _files(spark, folder)
    rule = E.STAGING_RULES["ft_posting_f"]
    checked = E.checked_records(E.records(files.where(F.lower("target_table") == "ft_posting_f")), rule)
    ok = E.file_checks(files, checked, rule).where("loadable").select(*E.KEY)
    good = checked.join(ok, E.KEY, "left_semi")
    return good.groupBy(*E.KEY).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("credit_amount").cast("decimal(38,2)").alias("credit_total"),
        F.sum("debet_amount").cast("decimal(38,2)").alias("debet_total"),
        F.min("oper_date").alias("first_date"), F.max("oper_date").alias("last_date"),
    )


def account_dimension_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The account dimension after every delivered account extract, those of the month's close included."""
    files = _files(spark, folder).unionByName(read_table(spark, folder, "close_files"))
    return update_dimension(_warehouse(spark, "dimension"), read_table(spark, folder, "md_account_d"), files)
