"""Reversals against a stack per group, on made-up items with many equal times."""

import collections
import datetime as dt
import random

import pytest

from saldo.operators.reversals import match_reversals

START = dt.datetime(2025, 1, 1)


def _stack(items):
    rows, open_entries = [], collections.defaultdict(list)
    for account, currency, at, reversal in sorted(items, key=lambda i: (i[2], i[3])):
        stack = open_entries[account, currency]
        if reversal:
            rows.append((account, currency, at, stack.pop() if stack else None))
        else:
            stack.append(at)
    return collections.Counter(rows)


@pytest.mark.parametrize("share", [0.3, 0.5, 0.7])
def test_matches_equal_a_stack(spark, share):
    rng = random.Random(share)
    items = [(rng.choice([1, 1, 1, 2, 3]), rng.choice([None, 5]), START + dt.timedelta(seconds=rng.choice([1, 20, 300]) * rng.randint(0, 40)), rng.random() < share)
             for _ in range(1500)]
    frame = spark.createDataFrame(items, "account long, currency long, at timestamp, reversal boolean")
    got = match_reversals(frame, ["account", "currency"])
    assert collections.Counter(map(tuple, got.collect())) == _stack(items)
    # Some groups, or all, are too busy for one task.
    for busy in (250, 0):
        got = match_reversals(frame, ["account", "currency"], busy_items=busy)
        assert collections.Counter(map(tuple, got.collect())) == _stack(items)
    assert match_reversals(frame.limit(0), ["account"]).count() == 0


def test_ordinary_groups_are_shuffled_once(spark):
    items = spark.range(200).selectExpr("id % 7 AS account", "timestamp_seconds(id) AS at", "id % 3 = 0 AS reversal")
    plan = match_reversals(items, ["account"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
