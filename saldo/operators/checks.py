"""Data-quality checks run before marts rely on uniqueness or validity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.dates import as_date
from saldo.operators.accounts import END, START


def duplicate_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key groups holding two or more rows, with n_rows, n_distinct and conflict.

    Rows are first counted per distinct whole row (NULLs compare equal), then
    per key; both steps aggregate map-side, so a hot key costs no skew.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(*keys).agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return per_key.where(F.col("n_rows") >= 2).select(
        *keys, "n_rows", "n_distinct", (F.col("n_distinct") > 1).alias("conflict")
    )


def ledger_key_conflicts(ledger: DataFrame) -> DataFrame:
    """Ledger accounts listed more than once (by trimmed key) and their chapter count."""
    rows = ledger.select(F.trim("ledger_account").alias("ledger_account"), F.trim("chapter").alias("chapter")) \
        .where(F.col("ledger_account").isNotNull())
    per_chapter = rows.groupBy("ledger_account", "chapter").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_chapter.groupBy("ledger_account").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_chapters")
    )
    return per_key.where(F.col("n_rows") >= 2).select(
        "ledger_account", "n_rows", "n_chapters", (F.col("n_chapters") > 1).alias("conflict")
    )


def rate_coverage_gaps(rates: DataFrame, lo: str | dt.date, hi: str | dt.date) -> DataFrame:
    """Currency-days of lo..hi on which no non-NULL rate starts, and whether one covers them.

    Currencies are those of the rate table; the grid of currencies and days
    is generated per currency, so its size is bounded by the range.
    """
    lo_c, hi_c = as_date(lo), as_date(hi)
    currencies = rates.select("currency_rk").distinct()
    grid = currencies.select("currency_rk", F.explode(F.sequence(lo_c, hi_c)).alias("on_date"))
    priced = rates.where(F.col("reduced_cource").isNotNull())
    starts = priced.select("currency_rk", F.col("data_actual_date").alias("on_date")).distinct()
    start_c = F.greatest(F.col("data_actual_date"), lo_c)
    end_c = F.least(F.coalesce(F.col("data_actual_end_date"), hi_c), hi_c)
    covered = priced.where(start_c <= end_c).select(
        "currency_rk", F.explode(F.sequence(start_c, end_c)).alias("on_date")
    ).distinct().withColumn("covered", F.lit(True))
    gaps = grid.join(starts, ["currency_rk", "on_date"], "left_anti")
    return gaps.join(covered, ["currency_rk", "on_date"], "left").select(
        "currency_rk", "on_date", F.coalesce(F.col("covered"), F.lit(False)).alias("covered")
    )


def orphan_legs(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Posting legs whose account is unknown ('unknown_account') or not valid that day ('not_valid').

    Each leg meets the periods of its account once.  A leg takes along only the
    other leg's account, as its own is the key that it is joined by.
    """
    legs = postings.select(
        *[c for c in postings.columns if c not in ("credit_account_rk", "debet_account_rk")],
        F.inline(F.array(
            F.struct(F.lit(True).alias("_credit"), F.col("credit_account_rk").alias("account_rk"), F.col("debet_account_rk").alias("_other")),
            F.struct(F.lit(False).alias("_credit"), F.col("debet_account_rk").alias("account_rk"), F.col("credit_account_rk").alias("_other")))))
    periods = accounts.groupBy("account_rk").agg(F.collect_set(F.struct(START, END)).alias("_periods"))
    valid = F.exists("_periods", lambda p: (p[START] <= F.col("oper_date")) & (p[END].isNull() | (p[END] >= F.col("oper_date"))))
    own, other = F.col("account_rk"), F.col("_other")
    return legs.join(periods, "account_rk", "left").where(~F.coalesce(valid, F.lit(False))).withColumns({
        "credit_account_rk": F.when(F.col("_credit"), own).otherwise(other), "debet_account_rk": F.when(F.col("_credit"), other).otherwise(own),
        "leg": F.when(F.col("_credit"), F.lit("credit")).otherwise(F.lit("debit")),
        "reason": F.when(F.col("_periods").isNull(), F.lit("unknown_account")).otherwise(F.lit("not_valid")),
    }).select(*postings.columns, "leg", "account_rk", "reason")


def duplicate_postings(postings: DataFrame) -> DataFrame:
    """Groups of identical posting rows (NULLs equal) with two or more copies."""
    return postings.groupBy(*postings.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
