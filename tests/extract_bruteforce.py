"""Brute-force reading of delivered extracts with Python's codecs and csv module.

Used only by the tests, to check the Spark jobs file by file.
"""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import io
import re

STAGING = {
    "ft_posting_f": (["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount",
                      "currency_rk"], ["oper_date", "credit_account_rk", "debet_account_rk"]),
    "ft_balance_f": (["on_date", "account_rk", "currency_rk", "balance_out"], ["on_date", "account_rk"]),
    "md_account_d": (["data_actual_date", "data_actual_end_date", "account_rk", "account_number", "char_type",
                      "currency_rk", "currency_code"], ["data_actual_date", "account_rk"]),
    "md_ledger_account_s": (["chapter", "chapter_name", "section_number", "section_name", "subsection_name",
                             "ledger1_account", "ledger1_account_name", "ledger_account", "ledger_account_name",
                             "characteristic", "start_date", "end_date"], []),
    "md_exchange_rate_d": (["data_actual_date", "data_actual_end_date", "currency_rk", "reduced_cource",
                            "code_iso_num"], ["data_actual_date", "currency_rk"]),
}
RATE_REQUIRED = ["data_actual_date", "data_actual_end_date", "currency_rk", "reduced_cource", "code_iso_num"]
LIMITS = {"account_number": 20, "char_type": 1, "currency_code": 3, "code_iso_num": 3}
DATE_COLS = {"oper_date", "on_date", "data_actual_date", "data_actual_end_date", "start_date", "end_date"}
INT_COLS = {"credit_account_rk", "debet_account_rk", "currency_rk", "account_rk", "section_number"}
DEC_SCALE = {"credit_amount": 2, "debet_amount": 2, "balance_out": 2, "reduced_cource": 4}


def encoding_of(b: bytes) -> str:
    if b[:2] in (b"\xff\xfe", b"\xfe\xff"):
        return "UTF-16"
    try:
        b.decode("utf-8")
        return "UTF-8"
    except UnicodeDecodeError:
        return "windows-1251"


def decode(b: bytes) -> str:
    enc = encoding_of(b)
    if enc == "UTF-16":
        return b.decode("utf-16")
    if enc == "UTF-8":
        t = b.decode("utf-8")
        return t[1:] if t.startswith("﻿") else t
    return b.decode("cp1251", errors="replace")


def rows_of(b: bytes, target: str) -> list[list[str]]:
    sep = "," if target in ("md_exchange_rate_d", "dm.dm_f101_round_f_v2") else ";"
    rows = list(csv.reader(io.StringIO(decode(b), newline=""), delimiter=sep))
    return [r for r in rows if r]


def parse_date(v: str):
    for fmt, pat in (("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}"), ("%d.%m.%Y", r"\d{2}\.\d{2}\.\d{4}")):
        if re.fullmatch(pat, v):
            try:
                return dt.datetime.strptime(v, fmt).date()
            except ValueError:
                return None
    return None


def parse(col: str, v: str):
    """(ok, value) for a non-empty text."""
    if col in DATE_COLS:
        d = parse_date(v)
        return d is not None, d
    if col in INT_COLS:
        ok = re.fullmatch(r"-?\d+", v) is not None and -2**63 <= int(v) < 2**63
        if col == "section_number":
            ok = ok and -2**31 <= int(v) < 2**31
        return ok, int(v) if ok else None
    if col in DEC_SCALE:
        s = DEC_SCALE[col]
        ok = re.fullmatch(r"-?\d+(\.\d{1,%d})?" % s, v) is not None and len(v.lstrip("-").split(".")[0]) <= (18 if s == 2 else 10)
        return ok, decimal.Decimal(v) if ok else None
    return True, v


def check_file(b: bytes, target: str):
    """(header_faults, missing, counts by class, per-record [(record_no, reason, raw, values)])."""
    cols, not_null = STAGING[target]
    rows = rows_of(b, target)
    header = [h.strip().lower() for h in rows[0]]
    required = RATE_REQUIRED if target == "md_exchange_rate_d" else not_null
    missing = len(set(required) - set(header))
    unknown = len(set(header) - set(cols))
    out = []
    counts = {"field_count": 0, "parse": 0, "null": 0, "too_long": 0}
    for i, r in enumerate(rows[1:], start=1):
        reason = None
        vals = {}
        if len(r) != len(header):
            reason = "field_count"
        else:
            raw = dict(zip(header, r))
            bad_parse = False
            for c in cols:
                v = raw.get(c, "")
                if v == "":
                    vals[c] = None
                    continue
                ok, val = parse(c, v)
                vals[c] = val
                bad_parse |= not ok
            if bad_parse:
                reason = "parse"
            elif any(raw.get(c, "") == "" for c in not_null):
                reason = "null"
            elif any(len(raw.get(c, "")) > n for c, n in LIMITS.items()):
                reason = "too_long"
        if reason:
            counts[reason] += 1
        out.append((i, reason, vals))
    return missing + unknown, missing, counts, out
