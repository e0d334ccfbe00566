"""The merged account dimension against a model that applies one record after another."""

import collections
import datetime as dt

import pytest

from saldo.jobs.extracts import account_dimension_merge
from saldo.plans.dimension import delivered_versions, merge_versions, update_dimension
from saldo.plans.storage import Warehouse
from saldo.schemas import MD_ACCOUNT_D
from saldo.sources.tables import read_table
from tests import extract_bruteforce as model

COLUMNS = model.STAGING["md_account_d"][0]
HEADER = "account_rk;data_actual_date;data_actual_end_date;account_number"


def _merged(accounts, files):
    versions = {}
    for r in {tuple(a[c] for c in COLUMNS) for a in accounts}:
        assert (r[2], r[0]) not in versions
        versions[r[2], r[0]] = [*r, None]
    for f in sorted(files, key=lambda f: (f["received_at"], f["file_name"])):
        if f["target_table"].lower() != "md_account_d":
            continue
        header_faults, _, _, records = model.check_file(bytes(f["content"]), "md_account_d")
        # Loads check the length of account numbers only.
        if header_faults or any(reason and not (reason == "too_long" and len(v["account_number"] or "") <= 20) for _, reason, v in records):
            continue
        for _, _, v in records:
            versions[v["account_rk"], v["data_actual_date"]] = [*[v[c] for c in COLUMNS], f["file_name"]]
    later = {}
    for account, start in sorted(versions, reverse=True):
        v, following = versions[account, start], later.get(account)
        if following and (v[1] is None or v[1] >= following):
            v[1] = following - dt.timedelta(days=1)
        later[account] = start
    return collections.Counter((v[2], v[0], v[1], *v[3:]) for v in versions.values())


def test_given_deliveries(spark, small):
    files = [f for t in ("extract_files", "close_files") for f in read_table(spark, small, t).collect()]
    want = _merged(read_table(spark, small, "md_account_d").collect(), files)
    found = account_dimension_merge(spark, small)
    assert found.columns == ["account_rk", "data_actual_date", "data_actual_end_date", *COLUMNS[3:], "file_name"]
    assert collections.Counter(map(tuple, found.collect())) == want
    assert any(v[-1] for v in want)


def _files(spark, *texts):
    rows = [(f"{i}.csv", dt.datetime(2025, 4, 1, i), "MD_ACCOUNT_D", bytearray(t.encode())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, received_at timestamp, target_table string, content binary")


def test_replace_add_close_and_merge_again(spark, tmp_path):
    day = dt.date.fromisoformat
    accounts = spark.createDataFrame([(day("2025-01-01"), None, 1, "0042", "А", 5, "810")] * 2, MD_ACCOUNT_D)
    files = _files(spark, f"{HEADER}\n1;2025-02-01;;007\n1;2025-02-01;2025-12-31;008\n", f"{HEADER}\n1;2025-03-01;;9\n1;x;;\n", f"{HEADER}\n1;01.03.2025;;\n2;2025-01-01;;1\n")
    wh = Warehouse(spark, str(tmp_path))
    want = {
        (1, day("2025-01-01"), day("2025-01-31"), "0042", "А", 5, "810", None),
        (1, day("2025-02-01"), day("2025-02-28"), "008", None, None, None, "0.csv"),
        (1, day("2025-03-01"), None, None, None, None, None, "2.csv"),
        (2, day("2025-01-01"), None, "1", None, None, None, "2.csv"),
    }
    for _ in range(2):
        rows = update_dimension(wh, accounts, files).collect()
        assert set(map(tuple, rows)) == want and len(rows) == len(want)
    # A job that fails leaves the stored dimension as it was.
    with pytest.raises(Exception, match="binary"):
        update_dimension(wh, accounts, files.withColumn("content", files.file_name.cast("int"))).collect()
    assert set(map(tuple, wh.read("account_dimension").drop("is_open").collect())) == want


def test_two_versions_from_one_day_fail(spark):
    rows = [(dt.date(2025, 1, 1), None, 1, number, "А", 5, "810") for number in "ab"]
    with pytest.raises(Exception, match="conflicting account versions"):
        merge_versions(spark.createDataFrame(rows, MD_ACCOUNT_D), delivered_versions(_files(spark, HEADER))).collect()
