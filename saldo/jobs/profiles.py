"""Approximate profiles of the postings for capacity, limits and skew review.

All use aggregates that merge map-side (HyperLogLog++ sketches,
quantile summaries, partial counts), so a hot account or currency never
gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.jobs.defaults import RANGE_HI, RANGE_LO
from saldo.operators.counterparties import daily_counterparties, rolling_counterparties
from saldo.session import stored
from saldo.sources.tables import read_table

# Relative standard deviation of the distinct-count sketch; 1% keeps the
# estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1 / 10000 of the values.
QUANTILE_ACCURACY = 10_000
# Accounts reported as hot carry at least this share of posting legs.
HOT_SHARE = 0.01


def daily_active_accounts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per posting day: exact posting count and approximate distinct accounts on either side."""
    p = read_table(spark, folder, "ft_posting_f")
    legs = p.select("oper_date", F.posexplode(F.array("credit_account_rk", "debet_account_rk")).alias("leg", "acc"))
    return legs.groupBy("oper_date").agg(
        F.count(F.when(F.col("leg") == 0, 1)).alias("n_postings"),
        F.approx_count_distinct("acc", DISTINCT_RSD).cast("double").alias("approx_accounts"),
    )


def posting_amount_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per posting currency: number of credit amounts and their approximate 50/90/99th percentiles."""
    p = read_table(spark, folder, "ft_posting_f").where(F.col("credit_amount").isNotNull())
    q = F.percentile_approx(F.col("credit_amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = p.groupBy("currency_rk").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("currency_rk", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def hot_account_detect_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts carrying at least 1% of all posting legs, with their share.

    Leg counts per account are exact (partial counts merge map-side); the
    total is one scalar aggregate, so the share needs no join.
    """
    p = read_table(spark, folder, "ft_posting_f")
    total_legs = 2 * p.count()
    if total_legs == 0:
        return spark.createDataFrame([], "account_rk bigint, share double")
    legs = p.select(F.explode(F.array("credit_account_rk", "debet_account_rk")).alias("account_rk"))
    counts = legs.groupBy("account_rk").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("account_rk", (F.col("n") / F.lit(total_legs)).alias("share")).where(
        F.col("share") >= HOT_SHARE)


def counterparties_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct counterparties of every account over the last 30 days, for each day of the quarter.

    Windows are answered from stored daily summaries, so a new day costs only its own postings.
    """
    summaries = stored(daily_counterparties(read_table(spark, folder, "ft_posting_f")), "counterparties")
    return rolling_counterparties(summaries, RANGE_LO, RANGE_HI)
