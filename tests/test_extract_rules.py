"""Rules of the extract loads, one hand-made file each."""

import datetime as dt

import pytest

from saldo.plans.storage import Warehouse
from saldo.schemas import DM_F101_ROUND_F
from saldo.session import fresh_folder
from saldo.sources import extracts as E
from saldo.sources import report_io as IO

ACCOUNT = "data_actual_date;account_rk;account_number;char_type\n2025-01-01;1;{};{}\n"
RATE = "data_actual_date,data_actual_end_date,currency_rk,reduced_cource,code_iso_num{}\n2025-01-01,,3,50.5,{}\n"


def _delivery(spark, target, text):
    return spark.createDataFrame([("f.csv", target, dt.datetime(2025, 1, 1), text.encode())],
                                 "file_name string, target_table string, received_at timestamp, content binary")


def _warehouse(spark):
    return Warehouse(spark, fresh_folder(spark, "test-rules"))


def test_quote_inside_a_field_is_text(spark):
    text = 'data_actual_date;account_rk;account_number;char_type\n2025-01-01;1;30"1;А\n2025-01-01;x"y;2;А\n2025-01-01;3;"a;""b""";А\n'
    got = [(r["record_no"], r["raw"], r["values"][2]) for r in E.records(_delivery(spark, "md_account_d", text)).collect()]
    assert got == [(1, '2025-01-01;1;30"1;А', '30"1'), (2, '2025-01-01;x"y;2;А', "2"), (3, '2025-01-01;3;"a;""b""";А', 'a;"b"')]


def test_report_dates_must_be_iso(spark):
    for day, status in (("2025-02-01", "loaded"), ("01.02.2025", "rejected")):
        files = _delivery(spark, "dm.dm_f101_round_f_v2", f"from_date,to_date,chapter\n{day},2025-02-28,А\n")
        assert [r["status"] for r in IO.import_reports(files, _warehouse(spark)).collect()] == [status]


def test_exported_text_quotes_edge_spaces(spark):
    row = (dt.date(2025, 2, 1), dt.date(2025, 2, 28), " А", 'a"b', "x,y", *([None] * 12))
    written = IO.export_csv(spark.createDataFrame([row], DM_F101_ROUND_F), fresh_folder(spark, "test-export"))
    lines = spark.read.text(written).collect()
    assert lines[0][0] == ",".join(DM_F101_ROUND_F.fieldNames())
    assert lines[1][0] == '2025-02-01,2025-02-28," А","a""b","x,y"' + "," * 12
