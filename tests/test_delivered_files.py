"""Loading delivered files from a folder: encodings, header binding, dates and rejections.

All file contents here are made up for the test.
"""

import datetime as dt
import os
import tempfile
import time
from saldo.sources import extracts as E
from saldo.sources.tables import query, register_views

HEADER = "data_actual_date;data_actual_end_date;account_rk;account_number;char_type;currency_rk;currency_code"
ROWS = ["2024-01-01;;7;30102810000000000007;А;1;810", "31.12.2023;2050-12-31;8;40702036000000000008;П;5;036"]


def _write(folder, name, text, encoding):
    data = text.encode(encoding)
    if encoding == "utf-8-sig":
        data = text.encode("utf-8-sig")
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(data)
    time.sleep(0.01)


def test_views_and_parameterised_sql(spark, small):
    register_views(spark, small)
    n = query(spark, "SELECT COUNT(*) AS n FROM md_account_d WHERE account_rk > :k", {"k": 0}).first().n
    assert n == spark.read.parquet(os.path.join(small, "md_account_d.parquet")).where("account_rk > 0").count()


def test_charset_guess_over_cyrillic_code_pages(spark):
    from saldo.sources.inference import guess_charset

    folder = tempfile.mkdtemp(prefix="saldo-guess-")
    # Made-up ledger directory lines in Russian.
    text = "\n".join(["глава;наименование;раздел", "А;Денежные средства и расчеты на счетах в банках;1",
                      "А;Кредиты и прочие размещенные средства клиентам;2",
                      "В;Внебалансовые счета и обязательства по гарантиям;9"] * 5)
    encodings = {"koi8-r": "koi8-r", "cp866": "cp866", "iso8859-5": "iso8859-5", "cp1251": "windows-1251"}
    for enc in encodings:
        _write(folder, f"ledger_{enc}.csv", text, enc)
    files = E.deliveries_from_files(spark, folder, "MD_LEDGER_ACCOUNT_S")
    got = {os.path.basename(r.file_name): r.encoding for r in guess_charset(files).collect()}
    assert got == {f"ledger_{enc}.csv": name for enc, name in encodings.items()}
