"""Slice replacement, reruns and the CSV dialect of the report exchange."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from saldo.plans.storage import Warehouse
from saldo.schemas import DM_ACCOUNT_TURNOVER_F, DM_F101_ROUND_F
from saldo.sources import report_io as IO
from tests.oracle import rows_of_spark

D1, D2, D3 = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)


def _turnover(spark, rows):
    return spark.createDataFrame(
        [(d, a, Decimal(x), Decimal(x), Decimal(x), Decimal(x)) for d, a, x in rows], DM_ACCOUNT_TURNOVER_F)


def _warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="saldo-test-"))


def test_replace_only_requested_and_empty_slices(spark):
    wh = _warehouse(spark)
    wh.replace_slices("dm_account_turnover_f", _turnover(spark, [(D1, 1, "1"), (D2, 2, "2"), (D3, 3, "3")]),
                      [(D1,), (D2,), (D3,)])
    wh.replace_slices("dm_account_turnover_f", _turnover(spark, [(D2, 9, "9")]), [(D1,), (D2,)])
    got = sorted((r.on_date, r.account_rk) for r in wh.read("dm_account_turnover_f").collect())
    assert got == [(D2, 9), (D3, 3)]


def test_rerun_changes_nothing(spark):
    wh = _warehouse(spark)
    df = _turnover(spark, [(D1, 1, "1"), (D1, 1, "1"), (D2, 2, "2")])
    wh.replace_slices("dm_account_turnover_f", df, [(D1,), (D2,)])
    first = rows_of_spark(wh.read("dm_account_turnover_f"))
    wh.replace_slices("dm_account_turnover_f", df, [(D1,), (D2,)])
    assert rows_of_spark(wh.read("dm_account_turnover_f")) == first
    assert sum(first.values()) == 3


def test_rows_outside_slices_are_refused(spark):
    wh = _warehouse(spark)
    try:
        wh.replace_slices("dm_account_turnover_f", _turnover(spark, [(D3, 1, "1")]), [(D1,)])
    except Exception as e:
        assert "outside the requested slices" in str(e)
    else:
        raise AssertionError("a row outside the requested slices was written")


def test_load_partition_append_is_idempotent(spark):
    wh = _warehouse(spark)
    df = _turnover(spark, [(D1, 1, "1")]).select(
        F.lit(D1).alias("from_date"), F.lit(D1).alias("to_date"), F.lit("x").alias("chapter"),
        F.lit("30102").alias("ledger_account"), F.lit("А").alias("characteristic"),
        *[F.lit(Decimal(1)).cast("decimal(38,6)").alias(f.name) for f in DM_F101_ROUND_F.fields[5:]])
    wh.append("dm_f101_round_f_v2", df, "load-1")
    wh.append("dm_f101_round_f_v2", df, "load-1")
    wh.append("dm_f101_round_f_v2", df, "load-2")
    assert wh.read("dm_f101_round_f_v2").count() == 2


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up report rows whose text needs quoting.
    texts = ['a,b', 'say "hi"', "two\nlines", "  edge  ", "", None]
    rows = [(D1, D1, t, "30102", "А", *([Decimal("1.5")] * 12)) for t in texts]
    df = spark.createDataFrame(rows, DM_F101_ROUND_F)
    folder = tempfile.mkdtemp(prefix="saldo-csv-")
    written = IO.export_csv(df, folder + "/out")
    with open(written.replace("file:", ""), encoding="utf-8") as fh:
        head = fh.readline().rstrip("\n")
    assert head.split(",")[:3] == ["from_date", "to_date", "chapter"]
    wh = Warehouse(spark, folder + "/wh")
    status = IO.import_reports(IO.csv_file_as_delivery(spark, written), wh).collect()
    assert [s.status for s in status] == ["loaded"]
    back = sorted((r.chapter is None, r.chapter or "") for r in wh.read("dm_f101_round_f_v2").collect())
    want = sorted((t in ("", None), t or "") for t in texts)
    assert back == want
    assert all(r.balance_in_rub == Decimal("1.5") for r in wh.read("dm_f101_round_f_v2").collect())


def test_declare_is_idempotent_and_keeps_marks(spark):
    wh = _warehouse(spark)
    first = wh.declare()
    second = wh.declare()
    assert first == second and len(first) >= 10
    name = wh.catalog_name("dm_account_balance_f")
    cols = {c.name: c for c in spark.catalog.listColumns(name)}
    assert cols["on_date"].isPartition and cols["balance_out"].dataType == "decimal(38,6)"
    assert set(wh.not_null_columns("dm_account_balance_f")) == {"on_date", "account_rk"}
    posting = {c.name: c for c in spark.catalog.listColumns(wh.catalog_name("ft_posting_f"))}
    assert posting["load_id"].isPartition
    assert set(wh.not_null_columns("ft_posting_f")) == {"oper_date", "credit_account_rk", "debet_account_rk", "load_id"}
