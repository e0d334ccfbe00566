"""Form 101 in all its forms against a row-by-row model over the same marts."""

import collections
import datetime as dt

import pytest

from saldo.jobs import exchange
from tests import form101_model as model
from tests.oracle import _norm

MARCH = dt.date(2025, 4, 1)
QUARTER = [dt.date(2025, 2, 1), dt.date(2025, 3, 1), MARCH]


def _normal(rows):
    return collections.Counter({tuple(_norm(v) for v in r): n for r, n in rows.items()})


def test_month_end_close(spark, small):
    rows = exchange.month_end_close(spark, small).collect()
    assert rows and {(r["from_date"], r["to_date"]) for r in rows} == {(dt.date(2025, 3, 1), dt.date(2025, 3, 31))}
