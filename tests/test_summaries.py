"""Balance sheet, resubmission lines and compact histories against row-by-row models."""

import collections
import datetime as dt

import pytest
from saldo.operators import accounts as A
from saldo.schemas import MD_ACCOUNT_D
from saldo.sources.tables import Ledger
from tests.oracle import rows_of_spark

REPORT_DATES = [dt.date(2025, 2, 1), dt.date(2025, 3, 1), dt.date(2025, 4, 1)]


@pytest.fixture(scope="module")
def ledger(spark, small):
    return Ledger.from_folder(spark, small)


def test_compact_history(spark):
    def version(first, last, side="А"):
        return (dt.date.fromisoformat(first), last and dt.date.fromisoformat(last), 1, "40702", side, None, "810")

    rows = [
        version("2025-01-01", "2025-01-10"), version("2025-01-01", "2025-01-10"), version("2025-01-03", "2025-01-05"),
        version("2025-01-11", "2025-01-20"),  # follows at once
        version("2025-01-22", None), version("2025-02-01", "2025-02-03"),  # after a gap of a day, then open
        version("2025-01-05", "2025-01-06", "П"),  # other attributes
        version("2025-03-05", "2025-03-01", None),  # empty
        version("2025-03-05", "2999-12-31", None),
    ]
    found = A.compact_versions(spark.createDataFrame(rows, MD_ACCOUNT_D))
    assert rows_of_spark(found) == collections.Counter([
        version("2025-01-01", "2025-01-20"), version("2025-01-22", None), version("2025-01-05", "2025-01-06", "П"),
        version("2025-03-05", "2999-12-31", None),
    ])
