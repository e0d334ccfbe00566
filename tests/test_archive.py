"""Delimited files: large ones are read in parts, any table can be the target, and a bad file is rejected whole."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saldo.plans.storage import Warehouse
from saldo.sources.archive import POSTING_ARCHIVE_RULE, file_records, load_archive, load_files, loaded_records, table_rule

HEADER = "CREDIT_ACCOUNT_RK;oper_date;debet_account_rk;credit_amount;loaded_at"


def test_one_bad_record_rejects_its_file_only(spark, tmp_path):
    # Made-up postings; the last record of the second file has a day that does not exist.
    lines = [f"{n};2025-01-15;7;{n}.50;2025-01-16 01:02:03.000004" for n in range(3000)]
    files = tmp_path / "files"
    files.mkdir()
    (files / "good.csv").write_text("\n".join([HEADER, *lines, lines[0], ""]))
    (files / "bad.csv").write_text("\n".join([HEADER, *lines, "1;2025-02-30;7;1.00;"]))
    (files / "short.csv").write_text("\n".join([HEADER, "1;2025-01-15"]))
    (files / "empty.csv").write_text(HEADER)
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        records, _ = file_records(spark, str(files), POSTING_ARCHIVE_RULE, ";", line_breaks=False)
        # Two files of 140 kB each, far more parts than files.
        assert records.select(F.spark_partition_id()).distinct().count() > 8
        status = {r["file_name"].rsplit("/", 1)[1]: (r["loaded"], r["row_count"]) for r in load_archive(wh, str(files)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert status == {"good.csv": (True, 3001), "bad.csv": (False, 0), "short.csv": (False, 0), "empty.csv": (True, 0)}
    rows = wh.read("ft_posting_f").collect()
    assert sorted(r["credit_account_rk"] for r in rows) == [0, *range(3000)]
    row = next(r for r in rows if r["credit_account_rk"] == 5)
    assert tuple(row) == (dt.date(2025, 1, 15), 5, 7, Decimal("5.50"), None, None, dt.datetime(2025, 1, 16, 1, 2, 3, 4))
    assert sorted(r["row_count"] for r in wh.read("load_logs").collect()) == [0, 3001]


def test_no_task_gathers_a_whole_file(spark):
    checked = spark.range(10).selectExpr("'made-up.csv' AS file_name", "TIMESTAMP '2025-01-01' AS received_at", "id")
    files = checked.limit(1).select("file_name", "received_at", F.lit(True).alias("loaded"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        loaded = loaded_records(checked, files)
        assert "SortMergeJoin" not in loaded._jdf.queryExecution().executedPlan().toString()
        assert loaded.count() == 10
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


ACCOUNTS = "Account_RK,data_actual_date,CHAR_TYPE,account_number,currency_code"


def _import(wh, folder, table, text):
    folder.mkdir()
    (folder / "made-up.csv").write_bytes(text.encode())
    (status,) = load_files(wh, str(folder), table_rule(table)).collect()
    return status["loaded"], status["row_count"]


def test_any_declared_table_takes_a_file(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    ledger = 'LEDGER_ACCOUNT,chapter_name,ledger_account_name,section_number\r\n" 30102 ","Раздел ""А"", часть","line one\nline two\r\nline three",7\r\n,"",x y ,\r\n'
    assert _import(wh, tmp_path / "ledger", "md_ledger_account_s", ledger) == (True, 2)
    rows = wh.read("md_ledger_account_s").select("ledger_account", "chapter_name", "ledger_account_name", "section_number", "chapter").collect()
    assert set(map(tuple, rows)) == {(" 30102 ", 'Раздел "А", часть', "line one\nline two\r\nline three", 7, None), (None, None, "x y ", None, None)}
    accounts = f"{ACCOUNTS}\n7,2025-01-01,А,00000810000000000007,036\n7,2025-01-01,А,00000810000000000007,036\n"
    assert _import(wh, tmp_path / "accounts", "md_account_d", accounts) == (True, 2)
    assert {tuple(r) for r in wh.read("md_account_d").collect()} == {(dt.date(2025, 1, 1), None, 7, "00000810000000000007", "А", None, "036")}
    assert _import(wh, tmp_path / "balances", "dm_account_balance_f", "on_date,balance_out,account_rk\n2025-01-01,-1.250000,5\n") == (True, 1)
    assert [tuple(r) for r in wh.read("dm_account_balance_f").collect()] == [(dt.date(2025, 1, 1), 5, Decimal("-1.25"), None)]


@pytest.mark.parametrize("text", [
    f"{ACCOUNTS},colour\n7,2025-01-01,А,1,036,red\n",  # a column that the table lacks
    f"{ACCOUNTS},char_type\n7,2025-01-01,А,1,036,А\n",  # a column twice
    f"{ACCOUNTS}\n7,2025-01-01,А,1\n",  # a field too few
    f"{ACCOUNTS}\n7,2025-01-01,А,1,036,\n",  # a field too many
    f"{ACCOUNTS}\n7,2025-02-30,А,1,036\n",
    f"{ACCOUNTS}\n7x,2025-01-01,А,1,036\n",
    f"{ACCOUNTS}\n7,2025-01-01,АА,1,036\n",  # longer than declared
    f"{ACCOUNTS}\n,2025-01-01,А,1,036\n",  # no account
    "char_type\nА\n",  # columns that must not be NULL are missing
])
def test_a_bad_file_leaves_the_table_as_it_was(spark, tmp_path, text):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    good = f"{ACCOUNTS}\n7,2025-01-01,А,1,036\n"
    assert _import(wh, tmp_path / "good", "md_account_d", good) == (True, 1)
    assert _import(wh, tmp_path / "bad", "md_account_d", text) == (False, 0)
    assert [r["account_rk"] for r in wh.read("md_account_d").collect()] == [7]
