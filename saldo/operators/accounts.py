"""The effective-dated account dimension: validity, calendars and overlap checks.

A version is valid from data_actual_date to data_actual_end_date inclusive;
a NULL end is open.  A version ending before it starts is empty.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.dates import as_date
from saldo.functions.money import currency_class
from saldo.functions.text import ledger_prefix, trimmed_prefix
from saldo.operators.common import fail_where, key_text

START, END = "data_actual_date", "data_actual_end_date"
# Stand-in for an open end when comparing validity intervals.
OPEN_END = dt.date(9999, 12, 31)
VERSION_COLS = [START, END, "account_rk", "account_number", "char_type", "currency_rk", "currency_code"]


def valid_on_expr(d: Column, start: str = START, end: str = END) -> Column:
    return (F.col(start) <= d) & (F.col(end).isNull() | (F.col(end) >= d))


def valid_on(dim: DataFrame, d: str | dt.date, start: str = START, end: str = END) -> DataFrame:
    """Versions valid on day ``d``; a NULL end counts as open."""
    return dim.where(valid_on_expr(as_date(d), start, end))


def valid_during(dim: DataFrame, lo: str | dt.date, hi: str | dt.date,
                 start: str = START, end: str = END) -> DataFrame:
    """Versions overlapping the period lo..hi."""
    return dim.where((F.col(start) <= as_date(hi)) & (F.col(end).isNull() | (F.col(end) >= as_date(lo))))


def distinct_versions(accounts: DataFrame) -> DataFrame:
    """Identical repeated version rows count once.

    Hash-partitioning by account first lets the de-duplication and any later
    per-account window share one shuffle.
    """
    return accounts.select(*VERSION_COLS).repartition("account_rk").dropDuplicates()


def checked_versions(accounts: DataFrame, lo: str | dt.date, hi: str | dt.date) -> DataFrame:
    """Distinct versions clipped to lo..hi, failing when two are valid on one day.

    Adds ``from_date``/``to_date``, the clipped bounds.  The check keeps a
    running maximum of earlier versions' ends per account, so it needs no pairs.
    """
    lo_c, hi_c = as_date(lo), as_date(hi)
    clipped = distinct_versions(accounts).select(
        *VERSION_COLS,
        F.greatest(F.col(START), lo_c).alias("from_date"),
        F.least(F.coalesce(F.col(END), hi_c), hi_c).alias("to_date"),
    ).where(F.col("from_date") <= F.col("to_date"))
    w = Window.partitionBy("account_rk").orderBy("from_date", "to_date").rowsBetween(Window.unboundedPreceding, -1)
    flagged = clipped.withColumn("_prev_end", F.max("to_date").over(w))
    flagged = fail_where(
        flagged, F.col("from_date") <= F.col("_prev_end"),
        F.concat(F.lit("overlapping account versions for "), key_text("account_rk", "from_date")),
    )
    return flagged.drop("_prev_end")


def account_days(accounts: DataFrame, lo: str | dt.date, hi: str | dt.date) -> DataFrame:
    """One row per account and day of lo..hi on which one of its versions is valid.

    The version's char_type, currency_rk and currency_code are carried
    unchanged.  Days in a gap between versions have no row.
    """
    versions = checked_versions(accounts, lo, hi)
    return versions.select(
        F.explode(F.sequence("from_date", "to_date")).alias("on_date"),
        "account_rk", "char_type", "currency_rk", "currency_code",
    )


def version_on_day(df: DataFrame, accounts: DataFrame, account_col: str, date_col: str,
                   lo: str | dt.date, hi: str | dt.date, attrs: list[str]) -> DataFrame:
    """Attach attributes of the account version valid on each row's day.

    Versions are joined by account and validity interval, and two versions
    valid on one day of lo..hi fail the job, so no row is repeated.  Rows
    with no valid version get NULLs.
    """
    versions = checked_versions(accounts, lo, hi).select(
        F.col("account_rk").alias("_v_acc"), F.col("from_date").alias("_v_from"), F.col("to_date").alias("_v_to"),
        *[F.col(a).alias(f"_v_{a}") for a in attrs],
    )
    valid = (F.col(account_col) == F.col("_v_acc")) & F.col(date_col).between(F.col("_v_from"), F.col("_v_to"))
    return df.join(versions, valid, "left").drop("_v_acc", "_v_from", "_v_to")


def currency_classes(accounts: DataFrame) -> DataFrame:
    """Each distinct version (account_rk, data_actual_date) with its currency class."""
    return (
        accounts.select("account_rk", START, "currency_code")
        .dropDuplicates()
        .withColumn("currency_class", currency_class(F.col("currency_code")))
    )


def ledger_pairs(ledger: DataFrame, key_col: str = "ledger_account", chapter_col: str = "chapter") -> DataFrame:
    """Distinct (trimmed key, trimmed chapter) pairs; a key with two chapters fails the job."""
    pairs = ledger.select(
        F.trim(F.col(key_col)).alias("ledger_key"), F.trim(F.col(chapter_col)).alias("ledger_chapter")
    ).where(F.col("ledger_key").isNotNull()).dropDuplicates()
    w = Window.partitionBy("ledger_key")
    pairs = pairs.withColumn("_n", F.count(F.lit(1)).over(w))
    pairs = fail_where(
        pairs, F.col("_n") > 1,
        F.concat(F.lit("ledger account with two chapters: "), key_text("ledger_key")),
    )
    return pairs.drop("_n")


def ledger_match(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each distinct version with the chapter of its trimmed five-character ledger account."""
    versions = accounts.select("account_rk", START, "account_number").dropDuplicates(["account_rk", START, "account_number"])
    pairs = ledger_pairs(ledger)
    out = versions.withColumn("ledger_account", trimmed_prefix(F.col("account_number"))).join(
        pairs, F.col("ledger_account") == F.col("ledger_key"), "left"
    )
    return out.select(
        "account_rk", START, "ledger_account",
        F.col("ledger_chapter").alias("chapter"),
        F.col("ledger_key").isNotNull().alias("matched"),
    )


def version_overlaps(accounts: DataFrame) -> DataFrame:
    """Pairs of distinct versions of one account that share a day.

    Versions are numbered per account by start; for each version the count of
    versions starting on or before its end tells which later versions overlap
    it.  Those partners are generated by number and fetched with an equi-join
    on (account, number), so no non-overlapping pair is ever formed, even for
    an account with very many versions.
    """
    far = F.lit(OPEN_END)
    v = (
        distinct_versions(accounts)
        .where(F.col(END).isNull() | (F.col(END) >= F.col(START)))
        .select("account_rk", F.col(START).alias("s"), F.col(END).alias("e"),
                F.coalesce(F.col(END), far).alias("e_eff"), *[c for c in VERSION_COLS if c not in (START, END, "account_rk")])
    )
    order = ["s", "e_eff", "account_number", "char_type", "currency_rk", "currency_code"]
    w = Window.partitionBy("account_rk").orderBy(*order)
    numbered = v.withColumn("rn", F.row_number().over(w))
    # Each version yields a start event and an end event (one generator, no
    # self-union).  Counting start events up to each end event gives the
    # number of the last version starting no later than that end.
    events = F.array(
        F.struct(F.col("s").alias("at"), F.lit(0).alias("kind")),
        F.struct(F.col("e_eff").alias("at"), F.lit(1).alias("kind")),
    )
    ev = numbered.select("account_rk", "rn", "s", "e", F.inline(events))
    wc = Window.partitionBy("account_rk").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    reach = ev.withColumn("n_started", F.sum(F.when(F.col("kind") == 0, 1).otherwise(0)).over(wc)) \
        .where((F.col("kind") == 1) & (F.col("n_started") > F.col("rn")))
    partners = reach.select(
        "account_rk", F.col("s").alias("s1"), F.col("e").alias("e1"),
        F.explode(F.sequence(F.col("rn") + 1, F.col("n_started").cast("int"))).alias("rn2"),
    )
    second = numbered.select("account_rk", F.col("rn").alias("rn2"), F.col("s").alias("s2"), F.col("e").alias("e2"))
    pairs = partners.join(second, ["account_rk", "rn2"])
    overlap = F.when(
        F.col("e1").isNull() & F.col("e2").isNull(), F.lit(None)
    ).otherwise(
        F.datediff(F.least(F.coalesce("e1", far), F.coalesce("e2", far)), F.col("s2")) + 1
    ).cast("bigint")
    return pairs.select(
        "account_rk", F.col("s1").alias("first_start"), F.col("s2").alias("second_start"),
        overlap.alias("overlap_days"),
    )


def compact_versions(accounts: DataFrame) -> DataFrame:
    """The same history in the fewest versions.

    Versions of one account with equal attributes become one where they share
    a day or follow each other without a gap.  Versions with other attributes
    stay as they are, even where they overlap.  Empty versions are dropped.
    """
    attributes = [c for c in VERSION_COLS if c not in (START, END)]
    versions = (
        accounts.select(*VERSION_COLS).dropDuplicates()
        .withColumn("_last", F.coalesce(F.col(END), F.lit(OPEN_END)))
        .where(F.col(START) <= F.col("_last"))
    )
    w = Window.partitionBy(*attributes).orderBy(START, "_last")
    reached = F.max("_last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    runs = versions.withColumn("_begins", F.when(F.datediff(START, reached) <= 1, 0).otherwise(1)).withColumn(
        "_run", F.sum("_begins").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    merged = runs.groupBy(*attributes, "_run").agg(
        F.min(START).alias(START), F.when(~F.bool_or(F.col(END).isNull()), F.max("_last")).alias(END)
    )
    return merged.select(*VERSION_COLS)


def ledger_on_day(keys: DataFrame, accounts: DataFrame) -> DataFrame:
    """The ledger account of each (account_rk, on_date) in ``keys`` that has a valid version.

    Only overlaps that ``keys`` meet fail the job: two different versions valid on one of its days.
    """
    versions = accounts.select(*VERSION_COLS).dropDuplicates()
    found = keys.select("account_rk", "on_date").distinct().join(versions, "account_rk").where(valid_on_expr(F.col("on_date")))
    single = found.groupBy("account_rk", "on_date").agg(
        F.count(F.lit(1)).alias("_n"), F.max(ledger_prefix(F.col("account_number"))).alias("ledger_account")
    )
    single = fail_where(
        single, F.col("_n") > 1, F.concat(F.lit("overlapping account versions for "), key_text("account_rk", "on_date"))
    )
    return single.drop("_n")
