"""Extract jobs against a brute-force Python reading of the same files."""

import collections
import os

import duckdb
import pytest

from saldo.jobs import extracts as J
from tests.extract_bruteforce import check_file, encoding_of

FOLDERS = ["sf0.001", "odd", "sf0.1"]


def _files(data_root, name):
    path = os.path.join(data_root, name, "extract_files.parquet")
    return [(f, t, r, bytes(c)) for f, t, r, c in duckdb.sql(
        f"SELECT file_name, target_table, received_at, content FROM read_parquet('{path}')").fetchall()]


@pytest.mark.parametrize("name", FOLDERS)
def test_encoding(spark, data_root, name):
    got = {(r.file_name, r.received_at): r.encoding for r in J.extract_encoding_detect(spark, os.path.join(data_root, name)).collect()}
    want = {(f, r): encoding_of(c) for f, t, r, c in _files(data_root, name)}
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_conform_validate(spark, data_root, name):
    got = {(r.file_name, r.received_at): (r.header_faults, r.field_count, r.parse, r.nulls, r.too_long, r.accepted)
           for r in J.extract_conform_validate(spark, os.path.join(data_root, name)).collect()}
    want = {}
    for f, t, r, c in _files(data_root, name):
        if t.lower().startswith("dm."):
            continue
        hf, _, k, _ = check_file(c, t.lower())
        counts = (k["field_count"], k["parse"], k["null"], k["too_long"])
        want[(f, r)] = (hf, *counts, hf + sum(counts) == 0)
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_staging_load_status(spark, data_root, name):
    got = {(r.file_name, r.received_at): (r.target_table, r.status, r.row_count)
           for r in J.staging_extract_load(spark, os.path.join(data_root, name)).collect()}
    want = {}
    for f, t, r, c in _files(data_root, name):
        t = t.lower()
        if t not in ("ft_posting_f", "ft_balance_f", "md_account_d", "md_ledger_account_s"):
            continue
        hf, _, k, recs = check_file(c, t)
        ok = hf == 0 and sum(k.values()) == 0
        want[(f, r)] = (t, "loaded" if ok else "rejected", len(recs) if ok else 0)
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_rate_load_status(spark, data_root, name):
    got = {(r.file_name, r.received_at): (r.status, r.row_count)
           for r in J.exchange_rate_load(spark, os.path.join(data_root, name)).collect()}
    want = {}
    for f, t, r, c in _files(data_root, name):
        if t.lower() != "md_exchange_rate_d":
            continue
        _, missing, k, recs = check_file(c, "md_exchange_rate_d")
        ok = missing == 0 and sum(k.values()) == 0
        want[(f, r)] = ("loaded" if ok else "rejected", len(recs) if ok else 0)
    assert got == want


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_quarantine(spark, data_root, name):
    got = collections.Counter((r.file_name, r.received_at, r.record_no, r.reason)
                              for r in J.extract_bad_row_quarantine(spark, os.path.join(data_root, name)).collect())
    want = collections.Counter()
    for f, t, r, c in _files(data_root, name):
        t = t.lower()
        if t.startswith("dm."):
            continue
        hf, missing, _, recs = check_file(c, t)
        blocking = missing if t == "md_exchange_rate_d" else hf
        if blocking:
            want[(f, r, 0, "header")] += 1
            continue
        for no, reason, _ in recs:
            if reason:
                want[(f, r, no, reason)] += 1
    assert got == want


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_redelivery(spark, data_root, name):
    got = {(r.file_name, r.received_at): r.status for r in J.extract_redelivery_skip(spark, os.path.join(data_root, name)).collect()}
    seen = set()
    want = {}
    for f, t, r, c in sorted(_files(data_root, name), key=lambda x: x[2]):
        t = t.lower()
        if t.startswith("dm."):
            continue
        if (f, c) in seen:
            want[(f, r)] = "skipped"
            continue
        seen.add((f, c))
        hf, missing, k, _ = check_file(c, t)
        blocking = missing if t == "md_exchange_rate_d" else hf
        want[(f, r)] = "loaded" if blocking == 0 and sum(k.values()) == 0 else "rejected"
    assert got == want


def test_audit_rows(spark, small):
    status = J.staging_extract_load(spark, small).where("status = 'loaded'").collect()
    audit = J.load_audit_log(spark, small).collect()
    assert sorted((r.target_table, r.row_count) for r in status) == sorted((r.table_name, r.row_count) for r in audit)
    assert all(r.start_time <= r.end_time for r in audit)


REPORT_DATES = {"from_date", "to_date"}


def _report_rows(c: bytes):
    """Rows of one report file as the copy table should hold them, or None when the file must be rejected."""
    import csv as _csv
    import decimal as _dec
    import io as _io
    import re as _re

    from tests.extract_bruteforce import parse_date

    rows = [r for r in _csv.reader(_io.StringIO(c.decode("utf-8"), newline="")) if r]
    header = [h.strip().lower() for h in rows[0]]
    cols = ["from_date", "to_date", "chapter", "ledger_account", "characteristic"] + [
        f"{a}_{b}" for a in ("balance_in", "turn_deb", "turn_cre", "balance_out") for b in ("rub", "val", "total")]
    out = []
    for r in rows[1:]:
        if len(r) != len(header):
            return None
        raw = dict(zip(header, r))
        row = []
        for col in cols:
            v = raw.get(col, "")
            if v == "":
                row.append(None)
            elif col in REPORT_DATES:
                d = parse_date(v)
                if d is None or not _re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
                    return None
                row.append(d)
            elif col in ("chapter", "ledger_account", "characteristic"):
                row.append(v)
            else:
                if not _re.fullmatch(r"-?\d+(\.\d{1,6})?", v):
                    return None
                row.append(_dec.Decimal(v))
        out.append(tuple(row))
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_report_import(spark, data_root, name):
    from saldo.jobs import exchange

    got = collections.Counter(tuple(r) for r in exchange.report_csv_import(spark, os.path.join(data_root, name)).collect())
    want = collections.Counter()
    for f, t, r, c in _files(data_root, name):
        if t.lower() != "dm.dm_f101_round_f_v2":
            continue
        rows = _report_rows(c)
        for row in rows or []:
            want[row] += 1
    assert got == want


def _infer(values):
    import datetime as _dt
    import re as _re

    vals = [v for v in values if v != ""]
    if not vals:
        return "string"
    if all(_re.fullmatch(r"-?\d+", v) and -2**63 <= int(v) < 2**63 for v in vals):
        return "bigint"
    if all(_re.fullmatch(r"-?\d+(\.\d+)?", v) for v in vals):
        return "double"

    def is_date(v):
        if not _re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
            return False
        try:
            _dt.date.fromisoformat(v)
            return True
        except ValueError:
            return False

    if all(is_date(v) for v in vals):
        return "date"
    return "string"


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_schema_infer(spark, data_root, name):
    from tests.extract_bruteforce import rows_of

    got = {(r.file_name, r.received_at, r.column_name): r.column_type
           for r in J.extract_schema_infer(spark, os.path.join(data_root, name)).collect()}
    want = {}
    for f, t, r, c in _files(data_root, name):
        rows = rows_of(c, t.lower())
        header = rows[0]
        good = [x for x in rows[1:] if len(x) == len(header)]
        for i, h in enumerate(header):
            want[(f, r, h)] = _infer([x[i] for x in good])
    assert got == want


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_charset_guess_agrees_with_the_bytes(spark, data_root, name):
    got = {(r.file_name, r.received_at): r.encoding for r in J.extract_charset_guess(spark, os.path.join(data_root, name)).collect()}
    compatible = {"UTF-16": {"UTF-16LE", "UTF-16BE"}, "UTF-8": {"UTF-8", "UTF-8-SIG", "ascii"},
                  "windows-1251": {"windows-1251"}}
    for f, t, r, c in _files(data_root, name):
        assert got[(f, r)] in compatible[encoding_of(c)], f
