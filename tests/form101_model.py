"""Form 101 worked out row by row in Python, from mart rows and the account and ledger tables."""

from __future__ import annotations

import collections
import datetime as dt

LOCAL_CODES = ("810", "643")


def period(report_date: dt.date) -> tuple[dt.date, dt.date, dt.date]:
    """First and last day of the month before the report date's month, and the day before it."""
    last = report_date.replace(day=1) - dt.timedelta(days=1)
    first = last.replace(day=1)
    return first, last, first - dt.timedelta(days=1)


def _trim(text):
    return None if text is None else text.strip(" ")


def _total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def _report(lines, first, last):
    """Group ``(key, code, (opening, debit, credit, closing))`` lines and add up the three buckets of each measure."""
    groups = collections.defaultdict(list)
    for key, code, measures in lines:
        groups[key].append((code, measures))
    out = collections.Counter()
    for (chapter, prefix, side), members in groups.items():
        row = [first, last, chapter or "", prefix, side]
        for i in range(4):
            row.append(_total(m[i] if code in LOCAL_CODES else 0 for code, m in members))
            row.append(_total(m[i] if code is not None and code not in LOCAL_CODES else 0 for code, m in members))
            row.append(_total(m[i] for _, m in members))
        out[tuple(row)] += 1
    return out


def _overlapping(accounts, first, last):
    return [a for a in accounts if a["data_actual_date"] <= last and (a["data_actual_end_date"] or last) >= first]


def _balance_on(balances, day):
    return {b["account_rk"]: b["balance_out_rub"] for b in balances if b["on_date"] == day}


def joined_rows(accounts, ledger, balances, turnover, report_date):
    """The legacy grain: one line per account row, ledger match and turnover row."""
    first, last, before = period(report_date)
    opening, closing = _balance_on(balances, before), _balance_on(balances, last)
    moves = collections.defaultdict(list)
    for t in turnover:
        if first <= t["on_date"] <= last:
            moves[t["account_rk"]].append((t["debet_amount_rub"], t["credit_amount_rub"]))
    lines = []
    for a in _overlapping(accounts, first, last):
        prefix = None if a["account_number"] is None else a["account_number"][:5]
        chapters = [x["chapter"] for x in ledger if x["chapter"] is not None and _trim(x["chapter"]) == _trim(prefix)]
        for chapter in chapters or [None]:
            for debit, credit in moves[a["account_rk"]] or [(None, None)]:
                lines.append(((_trim(chapter), prefix, a["char_type"]), a["currency_code"],
                              (opening.get(a["account_rk"]), debit, credit, closing.get(a["account_rk"]))))
    return _report(lines, first, last)


def by_account(accounts, ledger, balances, turnover, report_date):
    """The repaired grain: one line per account, from its latest overlapping version."""
    first, last, before = period(report_date)
    opening, closing = _balance_on(balances, before), _balance_on(balances, last)
    chapters = {_trim(x["ledger_account"]): _trim(x["chapter"]) for x in ledger if x["ledger_account"] is not None}
    latest = {}
    for a in sorted(_overlapping(accounts, first, last), key=lambda a: a["data_actual_date"]):
        latest[a["account_rk"]] = a
    lines = []
    for rk, a in latest.items():
        own = [t for t in turnover if t["account_rk"] == rk and first <= t["on_date"] <= last]
        prefix = None if a["account_number"] is None else a["account_number"][:5]
        lines.append(((chapters.get(prefix), prefix, a["char_type"]), a["currency_code"],
                      (opening.get(rk), _total(t["debet_amount_rub"] for t in own), _total(t["credit_amount_rub"] for t in own),
                       closing.get(rk))))
    return _report(lines, first, last)
