"""Pairs of nearly equal made-up postings against a look at every pair."""

import collections
import datetime as dt
import itertools
import random
from decimal import Decimal

from saldo.operators.near_equal import _banded, near_equal_pairs
from saldo.schemas import FT_POSTING_F


def test_pairs_equal_a_look_at_all(spark):
    rng = random.Random(2)
    amounts = ["0.01", "0.02", "99.00", "100.00", "99.99", "101.01", "101.02", "-100.00", "0.00", "9999999999999999.99", "9900000000000000.00"]
    rows = [(dt.date(2025, 1, rng.randint(1, 12)), rng.choice([1, 2]), 3, rng.choice([None, *map(Decimal, amounts)]), None, rng.choice([None, 5]), None) for _ in range(400)]
    want = collections.Counter()
    for a, b in itertools.combinations(sorted((r for r in rows if r[3] and r[3] > 0), key=lambda r: (r[0], r[3])), 2):
        if a[1] == b[1] and a[5] == b[5] and (b[0] - a[0]).days <= 3 and 100 * abs(a[3] - b[3]) <= max(a[3], b[3]):
            want[(3, a[1], a[5], a[0], b[0], a[3], b[3])] += 1
    assert collections.Counter(map(tuple, near_equal_pairs(spark.createDataFrame(rows, FT_POSTING_F)).collect())) == want


def test_a_posting_looks_only_in_bands_within_reach(spark):
    # Made-up postings spread evenly over days and amounts: few lie near the border of a band.
    rows = [(dt.date(2025, 1, 1 + n % 28), 2, 3, Decimal(100 + n), None, 5, None) for n in range(1000)]
    assert 1000 <= _banded(spark.createDataFrame(rows, FT_POSTING_F), 3, 1)[0].count() < 2000
