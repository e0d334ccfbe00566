"""Exchange gains against a queue that holds every unit of money, on made-up flows."""

import collections
import datetime as dt
import random
from decimal import Decimal

from saldo.operators import lots
from saldo.schemas import FT_BALANCE_F, FT_POSTING_F, MD_ACCOUNT_D, MD_EXCHANGE_RATE_D

OPENING, LAST = dt.date(2024, 12, 31), dt.date(2025, 1, 20)
DAYS = [OPENING + dt.timedelta(days=n) for n in range(21)]


def _queue(flows, rate_on):
    """Gains by a queue of (rate, amount); money owed by an uncovered outflow is taken from later inflows without cost."""
    rows, queue, owed = [], collections.deque(), Decimal(0)
    for day in sorted(flows):
        came, left = flows[day]
        rate = rate_on(day)
        late = min(owed, came)
        owed -= late
        queue.append([rate, came - late])
        need, cost = left, Decimal(0)
        while need and queue:
            used = min(need, queue[0][1])
            cost += used * queue[0][0]
            need -= used
            queue[0][1] -= used
            if not queue[0][1]:
                queue.popleft()
        owed += need
        if left and day > OPENING:
            rows.append((day, left, left - need, cost, (left - need) * rate - cost))
    return rows


def test_gains_equal_a_queue(spark):
    rng = random.Random(11)
    rates = {n: Decimal(50 + n * n % 17) for n in range(0, 21, 3)}
    rate_rows = [(DAYS[n], DAYS[min(n + 2, 20)], 3, rate, "840") for n, rate in rates.items()]
    flows, rows = {}, []
    for account in range(12):
        own = flows[account] = {d: (Decimal(rng.choice([0, 0, 1, 5, 40])), Decimal(rng.choice([0, 0, 1, 7, 30]))) for d in rng.sample(DAYS, 14)}
        rows += [(d, account, 3, came, left) for d, (came, left) in own.items()]
    frame = spark.createDataFrame(rows, "on_date date, account_rk long, currency_rk long, inflow decimal(38,6), outflow decimal(38,6)")
    got = lots.fifo_gains(frame, spark.createDataFrame(rate_rows, MD_EXCHANGE_RATE_D), OPENING, LAST).collect()
    want = [(day, account, 3, *values) for account, own in flows.items() for day, *values in _queue(own, lambda d: rates[(d - OPENING).days // 3 * 3])]
    assert sorted(map(tuple, got)) == sorted(want)


def test_which_movements_count(spark):
    new_year = dt.date(2025, 1, 1)
    accounts = [(dt.date(2024, 1, 1), None, rk, None, side, currency, None) for rk, side, currency in
                ((1, "А", 3), (2, "П", 3), (3, None, 3), (4, "П", 9), (5, "П", 3))]
    postings = [(new_year, credit, debit, Decimal(10), Decimal(12), currency, None) for credit, debit, currency in
                ((1, 2, 3), (2, 1, 3), (3, 4, 3), (1, 2, 1), (2, 1, None))]
    postings.append((new_year, 2, 5, Decimal(-4), None, 3, None))
    balances = [(OPENING, 1, 3, Decimal(-5)), (OPENING, 2, 3, Decimal(8)), (OPENING, 2, 3, Decimal(8)), (OPENING, 4, 9, Decimal(8)), (OPENING, 3, 3, None)]
    found = lots.daily_flows(*[spark.createDataFrame(rows, schema) for rows, schema in (
        (postings, FT_POSTING_F), (balances, FT_BALANCE_F), (accounts, MD_ACCOUNT_D), ([(OPENING, None, 3, Decimal(50), "840")], MD_EXCHANGE_RATE_D))], OPENING, LAST)
    assert sorted((r["account_rk"], r["on_date"], int(r["inflow"]), int(r["outflow"])) for r in found.collect()) == [
        (1, OPENING, 0, 5), (1, new_year, 12, 10), (2, OPENING, 8, 0), (2, new_year, 10, 16), (5, new_year, 0, 0)]
