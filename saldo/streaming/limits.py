"""Alerts for accounts whose debits of a business day exceed a limit, raised as postings arrive.

Each micro-batch is summed by business day, account and time of arrival and
stored under the batch's name, so a replayed batch replaces its own sums.  The
alerts of the days that it touched are then drawn anew from all sums of those
days, in order of arrival.  The result therefore depends only on what arrived
when, not on how a stream was cut into batches.  A day closes some days after it
ended and takes no more postings, so only the last few days are ever read again.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldo.functions.money import money
from saldo.operators.fx import date_bounds, validity_rate_lookup, with_rate
from saldo.plans.storage import Warehouse
from saldo.session import stored
from saldo.streaming.postings import run_in_batches

ARRIVALS, ALERTS = "dm_debit_arrivals", "dm_limit_alerts"
# A business day closes at the start of the day that follows it by this many days.
CLOSES_AFTER = 8
LIMIT = Decimal(1_000_000)

# The alerts of a whole table of postings as SQL, for the default limit.
LIMIT_ALERTS_SQL = f"""
WITH rates AS (SELECT DISTINCT * FROM md_exchange_rate_d),
arrivals AS (
  SELECT p.oper_date, p.debet_account_rk AS account_rk, p.loaded_at, COUNT(*) AS n,
         COALESCE(SUM(p.debet_amount * COALESCE(r.reduced_cource, 1)), 0) AS rub
  FROM ft_posting_f p LEFT JOIN rates r ON r.currency_rk = p.currency_rk AND r.data_actual_date <= p.oper_date
    AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= p.oper_date)
  WHERE p.loaded_at < CAST(p.oper_date + {CLOSES_AFTER} AS TIMESTAMP) GROUP BY 1, 2, 3),
running AS (SELECT *, SUM(rub) OVER (PARTITION BY oper_date, account_rk ORDER BY loaded_at) AS total FROM arrivals)
SELECT oper_date, account_rk, MIN(loaded_at) FILTER (WHERE total > {LIMIT}) AS alerted_at, SUM(rub), CAST(SUM(n) AS BIGINT)
FROM running GROUP BY 1, 2 HAVING alerted_at IS NOT NULL
"""


def debit_arrivals(postings: DataFrame, rates: DataFrame) -> DataFrame:
    """Rouble debits and number of postings per business day, account and time of arrival, at the rate in force that day."""
    lo, hi = date_bounds(postings, "oper_date")
    # Few postings arrive at one moment, so summing them before they are converted would only add a shuffle.
    rated = with_rate(postings, validity_rate_lookup(rates, lo or "1970-01-01", hi or "1970-01-01"), "oper_date", "currency_rk")
    return rated.groupBy(F.col("oper_date").alias("on_date"), F.col("debet_account_rk").alias("account_rk"), "loaded_at").agg(
        money(F.coalesce(F.sum(F.col("debet_amount") * F.col("rate")), F.lit(0))).alias("debet_amount_rub"), F.count(F.lit(1)).alias("n_postings")
    )


def limit_alerts(arrivals: DataFrame, limit: Decimal = LIMIT) -> DataFrame:
    """One row per business day and account whose running total ever exceeded ``limit``, and when it first did.

    Debits that arrive at one moment are added together before comparing.
    """
    # Dealt by account and day at once, as the running totals need it, the rows are shuffled only once.
    moments = arrivals.repartition("on_date", "account_rk").groupBy("on_date", "account_rk", "loaded_at").agg(F.sum("debet_amount_rub").alias("rub"), F.sum("n_postings").alias("n"))
    running = F.sum("rub").over(Window.partitionBy("on_date", "account_rk").orderBy("loaded_at"))
    return moments.withColumn("above", running > F.lit(limit)).groupBy("on_date", "account_rk").agg(
        F.min(F.when(F.col("above"), F.col("loaded_at"))).alias("alerted_at"), money(F.sum("rub")).alias("total_rub"), F.sum("n").alias("n_postings")
    ).where(F.col("alerted_at").isNotNull())


def watch(postings: DataFrame, wh: Warehouse, rates: DataFrame, name: str, limit: Decimal = LIMIT) -> None:
    """Count a batch of postings and renew the alerts of its days.

    Postings that arrived after their day had closed, or whose arrival is
    unknown, go to the posting quarantine and do not count.
    """
    in_time = F.coalesce(F.col("loaded_at") < F.date_add("oper_date", CLOSES_AFTER).cast("timestamp"), F.lit(False))
    aside = postings.where(~in_time).withColumns(
        {"leg": F.lit("debet"), "account_rk": F.col("debet_account_rk"), "reason": F.lit("day closed")})
    wh.append("posting_quarantine", aside, name)
    arrived = stored(debit_arrivals(postings.where(in_time), rates), "debit-arrivals")
    days = sorted(r[0] for r in arrived.select("on_date").distinct().collect())
    if not days:
        return
    wh.replace_slices(ARRIVALS, arrived.withColumn("change_id", F.lit(name)), [(d, name) for d in days])
    alerts = stored(limit_alerts(wh.read(ARRIVALS).where(F.col("on_date").isin(days)), limit), "limit-alerts")
    # Days that have no alerts and had none need no writing.
    before = wh.read(ALERTS).where(F.col("on_date").isin(days))
    changed = sorted(r[0] for r in alerts.select("on_date").union(before.select("on_date")).distinct().collect())
    if changed:
        wh.replace_slices(ALERTS, alerts, [(d,) for d in changed])


def run_limit_stream(postings: DataFrame, wh: Warehouse, rates: DataFrame, checkpoint: str, limit: Decimal = LIMIT) -> StreamingQuery:
    """Keep the alerts current from a streaming DataFrame of postings; the checkpoint keeps the progress over restarts."""
    return run_in_batches(postings, checkpoint, lambda batch, name: watch(batch, wh, rates, name, limit))
