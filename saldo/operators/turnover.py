"""Daily turnover marts.

Both forms aggregate postings by (day, account, currency) first, with
map-side partial aggregation, and convert to roubles afterwards: the rate
depends only on (day, currency), which are grouping keys, so
``Σ(amount × rate) = rate × Σ amount`` exactly in decimal arithmetic.  The
rate join therefore touches aggregated rows only, and a hot account that
carries a large share of postings reaches the shuffle as one row per day and
currency from each map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.functions.dates import as_date
from saldo.functions.money import money
from saldo.operators.accounts import version_on_day
from saldo.operators.fx import exact_rate_lookup, validity_rate_lookup, with_rate

TURNOVER_COLS = ["on_date", "account_rk", "currency_rk", "credit_amount", "credit_amount_rub",
                 "debet_amount", "debet_amount_rub"]


def _rate_lookup(rates: DataFrame, rate_match: str, lo, hi) -> DataFrame:
    if rate_match == "exact":
        return exact_rate_lookup(rates)
    if rate_match == "validity":
        return validity_rate_lookup(rates, lo, hi)
    raise ValueError(f"rate_match must be 'exact' or 'validity', not {rate_match!r}")


def _posting_legs(postings: DataFrame, debit_to: str) -> DataFrame:
    """(on_date, account_rk, currency_rk, credit, debit) legs of each posting."""
    if debit_to == "credit_account":
        return postings.select(
            F.col("oper_date").alias("on_date"), F.col("credit_account_rk").alias("account_rk"),
            "currency_rk", F.col("credit_amount").alias("cr"), F.col("debet_amount").alias("db"),
        )
    if debit_to == "debit_account":
        leg = T.StructType([
            T.StructField("account_rk", T.LongType()),
            T.StructField("cr", postings.schema["credit_amount"].dataType),
            T.StructField("db", postings.schema["debet_amount"].dataType),
        ])
        null_amt = F.lit(None).cast(postings.schema["credit_amount"].dataType)
        legs = F.array(
            F.struct(F.col("credit_account_rk").alias("account_rk"), F.col("credit_amount").alias("cr"), null_amt.alias("db")),
            F.struct(F.col("debet_account_rk").alias("account_rk"), null_amt.alias("cr"), F.col("debet_amount").alias("db")),
        ).cast(T.ArrayType(leg))
        return postings.select(
            F.col("oper_date").alias("on_date"), "currency_rk", F.inline(legs)
        ).select("on_date", "account_rk", "currency_rk", "cr", "db")
    raise ValueError(f"debit_to must be 'credit_account' or 'debit_account', not {debit_to!r}")


def account_turnover(postings: DataFrame, rates: DataFrame, lo: str | dt.date, hi: str | dt.date,
                     debit_to: str = "debit_account", rate_match: str = "exact",
                     accounts: DataFrame | None = None) -> DataFrame:
    """Daily credit and debit sums per account and currency, in currency and roubles.

    ``debit_to='debit_account'`` (default) books each posting's debit leg to its
    debit account; ``'credit_account'`` books both legs to the credit account,
    as the legacy mart does.  Postings outside lo..hi are ignored; NULL
    amounts are skipped and an all-NULL side is NULL.  Columns: on_date,
    account_rk, currency_rk and the four DECIMAL(38,6) sums.

    Postings without a ``currency_rk`` column (extracts carry none) take
    each leg's currency from the version of the leg's account valid on the
    posting date; ``accounts`` must then be given.
    """
    lo_c, hi_c = as_date(lo), as_date(hi)
    in_range = postings.where(F.col("oper_date").between(lo_c, hi_c))
    if "currency_rk" not in in_range.columns:
        if accounts is None:
            raise ValueError("postings have no currency_rk; pass accounts to take it from the account versions")
        legs = _posting_legs(in_range.withColumn("currency_rk", F.lit(None).cast("bigint")), debit_to)
        legs = version_on_day(legs.drop("currency_rk"), accounts, "account_rk", "on_date", lo, hi, ["currency_rk"]) \
            .withColumnRenamed("_v_currency_rk", "currency_rk")
    else:
        legs = _posting_legs(in_range, debit_to)
    sums = legs.groupBy("on_date", "account_rk", "currency_rk").agg(
        F.sum("cr").alias("cr"), F.sum("db").alias("db")
    )
    rated = with_rate(sums, _rate_lookup(rates, rate_match, lo, hi), "on_date", "currency_rk")
    return rated.select(
        "on_date", "account_rk", "currency_rk",
        money(F.col("cr")).alias("credit_amount"),
        money(F.col("cr") * F.col("rate")).alias("credit_amount_rub"),
        money(F.col("db")).alias("debet_amount"),
        money(F.col("db") * F.col("rate")).alias("debet_amount_rub"),
    )


def legacy_turnover(postings: DataFrame, rates: DataFrame, lo, hi) -> DataFrame:
    """The legacy mart: both legs booked to the credit account, exact-date rates."""
    return account_turnover(postings, rates, lo, hi, debit_to="credit_account", rate_match="exact")


def two_sided_turnover(postings: DataFrame, rates: DataFrame, lo, hi) -> DataFrame:
    """The repaired mart: each leg booked to its own account, exact-date rates."""
    return account_turnover(postings, rates, lo, hi, debit_to="debit_account", rate_match="exact")
