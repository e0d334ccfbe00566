"""Approximate profiles against exact answers computed by DuckDB."""

import math

import pytest

from saldo.jobs import profiles as P
from tests.oracle import duckdb_over


@pytest.mark.parametrize("which", ["small", "odd"])
def test_daily_active_accounts(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = dict((d, (n, a)) for d, n, a in duckdb_over(folder).execute("""
        SELECT oper_date, COUNT(*) / 2, COUNT(DISTINCT acc) FROM
          (SELECT oper_date, credit_account_rk AS acc FROM ft_posting_f
           UNION ALL SELECT oper_date, debet_account_rk FROM ft_posting_f) GROUP BY 1""").fetchall())
    got = {r.oper_date: (r.n_postings, r.approx_accounts) for r in P.daily_active_accounts_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, (n, a) in exact.items():
        assert got[d][0] == n
        assert abs(got[d][1] - a) <= 0.05 * a


@pytest.mark.parametrize("which", ["small", "odd"])
def test_amount_quantiles(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duckdb_over(folder)
    values = {}
    for cur, v in con.execute("SELECT currency_rk, CAST(credit_amount AS DOUBLE) FROM ft_posting_f "
                              "WHERE credit_amount IS NOT NULL").fetchall():
        values.setdefault(cur, []).append(v)
    got = {r.currency_rk: r for r in P.posting_amount_quantiles_approx(spark, folder).collect()}
    assert set(got) == set(values)
    for cur, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[cur].n == n
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vs[lo - 1] <= getattr(got[cur], field) <= vs[hi - 1]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_hot_accounts(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = dict(duckdb_over(folder).execute("""
        SELECT acc, COUNT(*) / (2.0 * (SELECT COUNT(*) FROM ft_posting_f)) FROM
          (SELECT credit_account_rk AS acc FROM ft_posting_f UNION ALL SELECT debet_account_rk FROM ft_posting_f)
        GROUP BY 1""").fetchall())
    got = {r.account_rk: r.share for r in P.hot_account_detect_approx(spark, folder).collect()}
    assert {a for a, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[a] >= 0.009 and abs(s - exact[a]) <= 0.001 for a, s in got.items())


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_counterparties_of_the_last_days(spark, tables, request):
    folder = request.getfixturevalue(tables)
    exact = duckdb_over(folder).execute("""
        WITH p AS (SELECT oper_date, debet_account_rk AS a, credit_account_rk AS b FROM ft_posting_f WHERE debet_account_rk <> credit_account_rk),
        sides AS (SELECT oper_date, a, b FROM p UNION ALL SELECT oper_date, b, a FROM p)
        SELECT CAST(d AS DATE), a, COUNT(*), COUNT(DISTINCT b)
        FROM range(DATE '2025-01-01', DATE '2025-04-01', INTERVAL 1 DAY) g(d) JOIN sides ON oper_date BETWEEN CAST(d AS DATE) - 29 AND CAST(d AS DATE)
        GROUP BY 1, 2""").fetchall()
    rows = P.counterparties_rolling(spark, folder).collect()
    found = {(r["on_date"], r["account_rk"]): (r["n_postings"], r["approx_counterparties"]) for r in rows}
    assert len(rows) == len(found) == len(exact) > 0
    for day, account, n, others in exact:
        assert found[day, account][0] == n and abs(found[day, account][1] - others) <= 0.05 * others
