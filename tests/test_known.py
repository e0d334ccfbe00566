"""Balances as known on earlier days against marts built from what had arrived by then."""

import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from saldo.jobs import audits
from saldo.jobs.marts import legacy_balance_mart
from saldo.sources.tables import Ledger
from tests.oracle import rows_of_spark


def test_known_balances_equal_marts_of_what_had_arrived(spark, small):
    ledger = Ledger.from_folder(spark, small)
    runs = audits.balance_as_known_on(spark, small).cache()
    amounts = ["on_date", "account_rk", "balance_out", "balance_out_rub"]
    assert rows_of_spark(runs.where("known_to IS NULL").select(amounts)) == rows_of_spark(legacy_balance_mart(ledger))
    assert runs.where("known_to IS NOT NULL").count() > 0
    for day in (dt.date(2025, 1, 9), dt.date(2025, 2, 20), dt.date(2025, 4, 2)):
        arrived = ledger.postings.where(F.col("loaded_at") < F.lit(day + dt.timedelta(days=1)).cast("timestamp"))
        then = legacy_balance_mart(dataclasses.replace(ledger, postings=arrived)).where(F.col("on_date") < F.lit(day))
        known = runs.where(F.lit(day).between(F.col("known_from"), F.coalesce("known_to", F.lit(day))))
        assert rows_of_spark(known.select(amounts)) == rows_of_spark(then)


def test_runs_follow_each_other(spark, small):
    runs = {}
    for r in audits.balance_as_known_on(spark, small).orderBy("account_rk", "on_date", "known_from").collect():
        runs.setdefault((r["account_rk"], r["on_date"]), []).append(r)
    for (_, day), found in runs.items():
        assert found[0]["known_from"] == day + dt.timedelta(days=1) and found[-1]["known_to"] is None
        for a, b in zip(found, found[1:]):
            assert a["known_to"] + dt.timedelta(days=1) == b["known_from"]
            assert (a["balance_out"], a["balance_out_rub"]) != (b["balance_out"], b["balance_out_rub"])
