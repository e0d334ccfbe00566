"""Rings against a search from every account, on made-up payments."""

import collections
import datetime as dt
import random
from decimal import Decimal

from saldo.operators.rings import _trimmed, payment_rings, ring_members
from saldo.schemas import FT_POSTING_F, MD_EXCHANGE_RATE_D

DAY = dt.date(2025, 1, 9)


def _rings(edges):
    """Members with their ring by a depth-first search from each account."""
    after = collections.defaultdict(set)
    for day, payer, payee in edges:
        after[day, payer].add(payee)

    def reached(day, account):
        seen, todo = set(), [account]
        while todo:
            for other in after[day, todo.pop()] - seen:
                seen.add(other)
                todo.append(other)
        return seen

    ways = {(day, account): reached(day, account) for day, *pair in edges for account in pair}
    return {(day, account, min(o for o in seen if account in ways[day, o])) for (day, account), seen in ways.items() if account in seen}


def test_members_equal_a_search(spark):
    rng = random.Random(4)
    edges = set()
    for n in range(12):
        day = DAY + dt.timedelta(days=n)
        accounts = range(25)
        edges |= {(day, *rng.sample(accounts, 2)) for _ in range(10 + 4 * n)}
    # One long ring, and a long way that leads nowhere.
    edges |= {(DAY, 100 + n, 100 + (n + 1) % 9) for n in range(9)} | {(DAY, 200 + n, 201 + n) for n in range(9)}
    found = ring_members(spark.createDataFrame(sorted(edges), "on_date date, payer long, payee long"))
    assert {tuple(r) for r in found.collect()} == _rings(edges) and found.count() == len(_rings(edges))


def test_amounts(spark):
    rows = [(1, 2, 5), (1, 2, 5), (2, 3, 7), (3, 1, 1), (3, 3, 9), (4, 1, 9), (1, 5, 9), (5, 1, -9), (5, 1, None)]
    postings = [(DAY, credit, debit, None if amount is None else Decimal(amount), None, None, None) for debit, credit, amount in rows]
    found = payment_rings(spark.createDataFrame(postings, FT_POSTING_F), spark.createDataFrame([], MD_EXCHANGE_RATE_D))
    assert {tuple(r) for r in found.collect()} == {(DAY, 1, 1, 3, 1, 10), (DAY, 2, 1, 3, 10, 7), (DAY, 3, 1, 3, 7, 1)}


def test_payments_that_lead_nowhere_are_dropped_first(spark):
    ring = [(DAY, n, (n + 1) % 3) for n in range(3)]
    fan = [(DAY, 10, 100 + n) for n in range(20)] + [(DAY, 200 + n, 11) for n in range(20)]
    edges = spark.createDataFrame(ring + fan, "on_date date, payer long, payee long")
    assert sorted(map(tuple, _trimmed(edges).collect())) == sorted(ring)
