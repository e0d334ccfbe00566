"""Currency conversion: exact start-date rates and validity-interval rates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.dates import as_date
from saldo.functions.money import money
from saldo.operators.common import fail_where, key_text
from saldo.schemas import RATE


def _one_rate_a_day(distinct: DataFrame, fault: str) -> DataFrame:
    """One row per currency_rk and rate_date; two different rates for one key fail the job.

    The keys come back as aggregates.  A condition that a later join puts on
    them then cannot move below the check, so every rate is checked, not only
    those of the days that the join uses.
    """
    keyed = distinct.groupBy(F.col("currency_rk").alias("_cur"), F.col("rate_date").alias("_day")).agg(
        F.max("currency_rk").alias("currency_rk"), F.max("rate_date").alias("rate_date"),
        F.count(F.lit(1)).alias("_n"), F.max("rate").alias("rate"),
    )
    keyed = fail_where(keyed, F.col("_n") > 1, F.concat(F.lit(f"{fault} exchange rates for "), key_text("currency_rk", "rate_date")))
    return keyed.select("currency_rk", "rate_date", "rate")


def exact_rate_lookup(rates: DataFrame) -> DataFrame:
    """One rate per (currency_rk, rate_date) from rows that start on that date.

    Identical repeated rows count once; two different rates for one currency
    and day fail the job.  Columns: currency_rk, rate_date, rate.
    """
    distinct = rates.select(
        "currency_rk", F.col("data_actual_date").alias("rate_date"), F.col("reduced_cource").alias("rate")
    ).dropDuplicates()
    return _one_rate_a_day(distinct, "conflicting")


def validity_rate_lookup(rates: DataFrame, lo: str | dt.date, hi: str | dt.date) -> DataFrame:
    """One rate per (currency_rk, rate_date) for each day of lo..hi that a rate covers.

    A rate covers the days from data_actual_date to data_actual_end_date
    inclusive, a NULL end being open.  The table has one row per currency and
    covered day of the range, so its size is bounded by the range, not by the
    data.  Two different rates covering one day fail the job.
    """
    lo_c, hi_c = as_date(lo), as_date(hi)
    start = F.greatest(F.col("data_actual_date"), lo_c)
    end = F.least(F.coalesce(F.col("data_actual_end_date"), hi_c), hi_c)
    days = (
        rates.select("currency_rk", "data_actual_date", "data_actual_end_date", "reduced_cource")
        .dropDuplicates()
        .where(start <= end)
        .select(
            "currency_rk",
            F.explode(F.sequence(start, end)).alias("rate_date"),
            F.col("reduced_cource").alias("rate"),
        )
        .dropDuplicates()
    )
    return _one_rate_a_day(days, "overlapping")


def with_rate(df: DataFrame, lookup: DataFrame, date_col: str, currency_col: str,
              out: str = "rate") -> DataFrame:
    """Attach ``rate(date, currency)`` from a lookup; 1 when absent, NULL or NULL currency.

    The lookup is keyed by currency and day.  Its conflict check covers every
    rate, not only the days that the join happens to use.
    """
    lk = lookup.select(
        F.col("currency_rk").alias("_fx_cur"), F.col("rate_date").alias("_fx_date"), F.col("rate").alias("_fx_rate")
    )
    joined = df.join(
        lk, (F.col(date_col) == F.col("_fx_date")) & (F.col(currency_col) == F.col("_fx_cur")), "left"
    )
    return joined.withColumn(out, F.coalesce(F.col("_fx_rate"), F.lit(1)).cast(RATE)).drop(
        "_fx_cur", "_fx_date", "_fx_rate"
    )


def date_bounds(df: DataFrame, date_col: str) -> tuple[dt.date | None, dt.date | None]:
    """Least and greatest value of a date column (one small aggregate)."""
    row = df.agg(F.min(date_col), F.max(date_col)).first()
    return row[0], row[1]


def convert_postings(postings: DataFrame, rates: DataFrame, rate_match: str = "exact") -> DataFrame:
    """Every posting row with its rate and rouble amounts.

    ``rate_match='exact'`` uses the rate starting exactly on the posting date
    (the end date is ignored); ``'validity'`` uses the rate whose validity
    interval covers it.  Either way a missing rate, NULL rate or NULL currency
    gives 1, and a NULL amount gives NULL.
    """
    if rate_match == "exact":
        lookup = exact_rate_lookup(rates)
    elif rate_match == "validity":
        lo, hi = date_bounds(postings, "oper_date")
        if lo is None:
            lookup = exact_rate_lookup(rates.limit(0))
        else:
            lookup = validity_rate_lookup(rates, lo, hi)
    else:
        raise ValueError(f"rate_match must be 'exact' or 'validity', not {rate_match!r}")
    out = with_rate(postings, lookup, "oper_date", "currency_rk")
    return out.select(
        "oper_date", "credit_account_rk", "debet_account_rk", "currency_rk",
        "credit_amount", "debet_amount", "rate",
        money(F.col("credit_amount") * F.col("rate")).alias("credit_amount_rub"),
        money(F.col("debet_amount") * F.col("rate")).alias("debet_amount_rub"),
    )
