"""Table schemas of the staging (ds), mart (dm) and audit (logs) layers.

Amounts are DECIMAL(18,2), rates DECIMAL(14,4) and mart measures
DECIMAL(38,6), so sums do not depend on shuffle order.  ``NOT NULL`` marks
are kept in the schemas; Parquet tables do not enforce them, so loaders
check them before writing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

AMOUNT = T.DecimalType(18, 2)
RATE = T.DecimalType(14, 4)
MONEY = T.DecimalType(38, 6)


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


FT_POSTING_F = T.StructType([
    _f("oper_date", T.DateType(), False),
    _f("credit_account_rk", T.LongType(), False),
    _f("debet_account_rk", T.LongType(), False),
    _f("credit_amount", AMOUNT),
    _f("debet_amount", AMOUNT),
    _f("currency_rk", T.LongType()),
    _f("loaded_at", T.TimestampType()),
])

FT_BALANCE_F = T.StructType([
    _f("on_date", T.DateType(), False),
    _f("account_rk", T.LongType(), False),
    _f("currency_rk", T.LongType()),
    _f("balance_out", AMOUNT),
])

MD_ACCOUNT_D = T.StructType([
    _f("data_actual_date", T.DateType(), False),
    _f("data_actual_end_date", T.DateType()),
    _f("account_rk", T.LongType(), False),
    _f("account_number", T.StringType()),
    _f("char_type", T.StringType()),
    _f("currency_rk", T.LongType()),
    _f("currency_code", T.StringType()),
])

# The account dimension kept current from deliveries.  Versions without an end are stored apart, as most reads want only those.
ACCOUNT_DIMENSION = T.StructType([
    _f("account_rk", T.LongType(), False),
    _f("data_actual_date", T.DateType(), False),
    _f("data_actual_end_date", T.DateType()),
    _f("account_number", T.StringType()),
    _f("char_type", T.StringType()),
    _f("currency_rk", T.LongType()),
    _f("currency_code", T.StringType()),
    _f("file_name", T.StringType()),
    _f("is_open", T.BooleanType(), False),
])

MD_EXCHANGE_RATE_D = T.StructType([
    _f("data_actual_date", T.DateType(), False),
    _f("data_actual_end_date", T.DateType()),
    _f("currency_rk", T.LongType(), False),
    _f("reduced_cource", RATE),
    _f("code_iso_num", T.StringType()),
])

MD_LEDGER_ACCOUNT_S = T.StructType([
    _f("chapter", T.StringType()),
    _f("chapter_name", T.StringType()),
    _f("section_number", T.IntegerType()),
    _f("section_name", T.StringType()),
    _f("subsection_name", T.StringType()),
    _f("ledger1_account", T.StringType()),
    _f("ledger1_account_name", T.StringType()),
    _f("ledger_account", T.StringType()),
    _f("ledger_account_name", T.StringType()),
    _f("characteristic", T.StringType()),
    _f("start_date", T.DateType()),
    _f("end_date", T.DateType()),
])

DM_ACCOUNT_TURNOVER_F = T.StructType([
    _f("on_date", T.DateType(), False),
    _f("account_rk", T.LongType(), False),
    _f("credit_amount", MONEY),
    _f("credit_amount_rub", MONEY),
    _f("debet_amount", MONEY),
    _f("debet_amount_rub", MONEY),
])

TURNOVER_DELTA = T.StructType([
    _f("on_date", T.DateType(), False),
    _f("account_rk", T.LongType(), False),
    _f("currency_rk", T.LongType()),
    _f("credit_amount", MONEY),
    _f("credit_amount_rub", MONEY),
    _f("debet_amount", MONEY),
    _f("debet_amount_rub", MONEY),
    _f("change_id", T.StringType(), False),
])

# Debits by the moment they arrived, and the accounts that exceeded a limit.
DEBIT_ARRIVALS = T.StructType([
    _f("on_date", T.DateType(), False),
    _f("account_rk", T.LongType(), False),
    _f("loaded_at", T.TimestampType(), False),
    _f("debet_amount_rub", MONEY),
    _f("n_postings", T.LongType()),
    _f("change_id", T.StringType(), False),
])

LIMIT_ALERTS = T.StructType([
    _f("on_date", T.DateType(), False),
    _f("account_rk", T.LongType(), False),
    _f("alerted_at", T.TimestampType(), False),
    _f("total_rub", MONEY),
    _f("n_postings", T.LongType()),
])

DM_ACCOUNT_BALANCE_F = T.StructType([
    _f("on_date", T.DateType(), False),
    _f("account_rk", T.LongType(), False),
    _f("balance_out", MONEY),
    _f("balance_out_rub", MONEY),
])

# The same marts kept by account: each row says which load wrote it.
TURNOVER_BY_ACCOUNT = T.StructType([*TURNOVER_DELTA.fields, _f("account_part", T.IntegerType(), False)])
# A balance is stored once for all the days on which it holds, on_date to last_date.
BALANCE_BY_ACCOUNT = T.StructType([
    *DM_ACCOUNT_BALANCE_F.fields,
    _f("last_date", T.DateType(), False),
    _f("change_id", T.StringType(), False),
    _f("account_part", T.IntegerType(), False),
])

F101_MEASURES = [
    f"{family}_{bucket}"
    for family in ("balance_in", "turn_deb", "turn_cre", "balance_out")
    for bucket in ("rub", "val", "total")
]

DM_F101_ROUND_F = T.StructType(
    [
        _f("from_date", T.DateType()),
        _f("to_date", T.DateType()),
        _f("chapter", T.StringType()),
        _f("ledger_account", T.StringType()),
        _f("characteristic", T.StringType()),
    ]
    + [_f(m, MONEY) for m in F101_MEASURES]
)

LOAD_LOGS = T.StructType([
    _f("log_id", T.StringType(), False),
    _f("table_name", T.StringType()),
    _f("start_time", T.TimestampType()),
    _f("end_time", T.TimestampType()),
    _f("row_count", T.LongType()),
])

# Maximum text lengths declared for staging columns (VARCHAR(n)).
TEXT_LIMITS = {
    "account_number": 20,
    "char_type": 1,
    "currency_code": 3,
    "code_iso_num": 3,
}


@dataclass(frozen=True)
class TableSpec:
    """A declared table: database, name, schema and partition columns."""

    database: str
    name: str
    schema: T.StructType
    partition_by: tuple[str, ...] = ()

    @property
    def qualified(self) -> str:
        return f"{self.database}.{self.name}"

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.schema.fields if not f.nullable]

    @property
    def data_fields(self) -> list[T.StructField]:
        """Columns users see: all but the load partition."""
        return [f for f in self.schema.fields if f.name != LOAD_ID]


DELIVERIES = T.StructType([
    _f("run_id", T.StringType(), False),
    _f("file_name", T.StringType(), False),
    _f("received_at", T.TimestampType(), False),
    _f("target_table", T.StringType()),
    _f("content_hash", T.StringType()),
    _f("status", T.StringType()),
    _f("row_count", T.LongType()),
])

QUARANTINE = T.StructType([
    _f("file_name", T.StringType(), False),
    _f("received_at", T.TimestampType(), False),
    _f("record_no", T.LongType()),
    _f("reason", T.StringType()),
    _f("raw", T.StringType()),
])

POSTING_QUARANTINE = T.StructType(
    list(FT_POSTING_F.fields) + [_f("leg", T.StringType()), _f("account_rk", T.LongType()), _f("reason", T.StringType())]
)

# Append-only tables are partitioned by the load that wrote the rows, so a
# load (or a replayed streaming micro-batch) replaces its own rows instead of
# adding them twice.
LOAD_ID = "load_id"


def _by_load(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [_f(LOAD_ID, T.StringType(), False)])


TABLES = {
    "ft_posting_f": TableSpec("ds", "ft_posting_f", _by_load(FT_POSTING_F), (LOAD_ID,)),
    "ft_balance_f": TableSpec("ds", "ft_balance_f", _by_load(FT_BALANCE_F), (LOAD_ID,)),
    "md_account_d": TableSpec("ds", "md_account_d", _by_load(MD_ACCOUNT_D), (LOAD_ID,)),
    "account_dimension": TableSpec("ds", "account_dimension", ACCOUNT_DIMENSION, ("is_open",)),
    "md_exchange_rate_d": TableSpec("ds", "md_exchange_rate_d", _by_load(MD_EXCHANGE_RATE_D), (LOAD_ID,)),
    "md_ledger_account_s": TableSpec("ds", "md_ledger_account_s", _by_load(MD_LEDGER_ACCOUNT_S), (LOAD_ID,)),
    "dm_account_turnover_f": TableSpec("dm", "dm_account_turnover_f", DM_ACCOUNT_TURNOVER_F, ("on_date",)),
    "dm_account_balance_f": TableSpec("dm", "dm_account_balance_f", DM_ACCOUNT_BALANCE_F, ("on_date",)),
    "dm_turnover_delta": TableSpec("dm", "dm_turnover_delta", TURNOVER_DELTA, ("on_date", "change_id")),
    "dm_turnover_by_account": TableSpec("dm", "dm_turnover_by_account", TURNOVER_BY_ACCOUNT, ("account_part", "change_id")),
    "dm_balance_by_account": TableSpec("dm", "dm_balance_by_account", BALANCE_BY_ACCOUNT, ("account_part",)),
    "dm_debit_arrivals": TableSpec("dm", "dm_debit_arrivals", DEBIT_ARRIVALS, ("on_date", "change_id")),
    "dm_limit_alerts": TableSpec("dm", "dm_limit_alerts", LIMIT_ALERTS, ("on_date",)),
    "dm_f101_round_f": TableSpec("dm", "dm_f101_round_f", DM_F101_ROUND_F, ("from_date", "to_date")),
    "dm_f101_round_f_v2": TableSpec("dm", "dm_f101_round_f_v2", _by_load(DM_F101_ROUND_F), (LOAD_ID,)),
    "load_logs": TableSpec("logs", "load_logs", _by_load(LOAD_LOGS), (LOAD_ID,)),
    "deliveries": TableSpec("logs", "deliveries", _by_load(DELIVERIES), (LOAD_ID,)),
    "extract_quarantine": TableSpec("logs", "extract_quarantine", _by_load(QUARANTINE), (LOAD_ID,)),
    "posting_quarantine": TableSpec("logs", "posting_quarantine", _by_load(POSTING_QUARANTINE), (LOAD_ID,)),
}

# Staging tables loaded from ';' extracts, and the rate table loaded from ',' files.
STAGING_TABLES = ("ft_posting_f", "ft_balance_f", "md_account_d", "md_ledger_account_s")
RATE_TABLE = "md_exchange_rate_d"
REPORT_COPY_TABLE = "dm.dm_f101_round_f_v2"
