"""Physical plans: no cartesian products, nested-loop joins, Python UDFs or single-partition exchanges."""

import datetime as dt
import re
import importlib
import inspect

import pytest

from saldo.jobs import marts
from saldo.operators import balances as B
from saldo.operators import turnover as TO
from saldo.plans.backfill import MartStore
from saldo.plans.storage import Warehouse
from saldo.schemas import DEBIT_ARRIVALS
from saldo.sources.tables import Ledger
from saldo.streaming.limits import debit_arrivals, limit_alerts
from saldo.streaming.postings import apply_postings

# Jobs whose result is computed by one lazy plan (storing jobs and loaders run
# several writes, and their stages are covered by the operators they call).
MODULES = ["saldo.jobs.marts", "saldo.jobs.report", "saldo.jobs.analytics", "saldo.jobs.profiles"]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "SinglePartition"]


def _jobs():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod_name and params == ["spark", "folder"] and name != "orphan_posting_quarantine":
                out.append(pytest.param(fn, id=name))
    return out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", _jobs())
def test_no_forbidden_operators(spark, small, job):
    plan = _plan(job(spark, small))
    for op in FORBIDDEN:
        assert op not in plan, f"{op} in plan of {job.__name__}"


def test_roll_forward_shuffles_once_by_account(spark, small):
    lg = Ledger.from_folder(spark, small)
    t = TO.legacy_turnover(lg.postings, lg.rates, "2025-01-01", "2025-03-31")
    seed = B.opening_seed(lg.balances, lg.rates, "2024-12-31")
    plan = _plan(B.roll_forward(lg.accounts, seed, t, "2025-01-01", "2025-03-31"))
    top = plan.split("Union")[0]
    # Above the union of versions, seed and turnover: one exchange (by account) and one sort.
    assert top.count("Exchange") == 1 and "hashpartitioning(account_rk" in top
    assert top.count("Sort [") == 1


def test_turnover_aggregates_before_the_shuffle(spark, small):
    lg = Ledger.from_folder(spark, small)
    plan = _plan(TO.legacy_turnover(lg.postings, lg.rates, "2025-01-01", "2025-03-31"))
    assert "partial_sum" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_days_are_filled_in_after_the_running_sums(spark, small):
    lg = Ledger.from_folder(spark, small)
    t = TO.legacy_turnover(lg.postings, lg.rates, "2025-01-01", "2025-03-31")
    seed = B.opening_seed(lg.balances, lg.rates, "2024-12-31")
    plan = _plan(B.roll_forward(lg.accounts, seed, t, "2025-01-01", "2025-03-31"))
    # The topmost of the two comes last.
    assert 0 <= plan.find("Generate explode") < plan.find("Window [")


def test_signed_movement_looks_versions_up_without_listing_their_days(spark, small):
    plan = _plan(marts.signed_daily_movement(spark, small))
    assert "explode(sequence" not in plan
    assert "SortMergeJoin [account_rk" in plan


def test_arrivals_and_alerts_take_one_shuffle_each(spark, small):
    lg = Ledger.from_folder(spark, small)
    arrivals = debit_arrivals(lg.postings, lg.rates)
    assert len(re.findall(r"hashpartitioning\([^)]*loaded_at", _plan(arrivals))) == 1
    made_up = spark.createDataFrame([], DEBIT_ARRIVALS)
    assert _plan(limit_alerts(made_up.union(spark.range(9).selectExpr(
        "DATE '2025-01-01'", "id", "TIMESTAMP '2025-01-02'", "CAST(1 AS DECIMAL(38,6))", "id", "'x'")))).count("hashpartitioning(") == 1


def test_stored_turnover_is_written_without_another_shuffle(spark, small, tmp_path, monkeypatch):
    lg, store, day, writes = Ledger.from_folder(spark, small), MartStore(spark, str(tmp_path)), dt.date(2025, 1, 15), []
    write = Warehouse.replace_slices

    def noted(wh, table, rows, slices, gathered=False):
        writes.append((table, gathered))
        write(wh, table, rows, slices, gathered)

    monkeypatch.setattr(Warehouse, "replace_slices", noted)
    expected = TO.legacy_turnover(lg.postings, lg.rates, day, day)
    store.write_turnover(expected, day, day)
    apply_postings(store, lg.postings, lg.rates, "again", day, day)
    assert writes == [("dm_turnover_delta", False), ("dm_account_turnover_f", True)] * 2
    # The same postings came once with the base and once as a batch.
    twice = expected.selectExpr("sum(credit_amount) * 2", "count(*)").first()
    assert tuple(store.turnover().selectExpr("sum(credit_amount)", "count(*)").first()) == tuple(twice)
