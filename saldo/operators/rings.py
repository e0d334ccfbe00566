"""Groups of accounts among which money went round in a circle within one day.

Two accounts are in one ring if payments lead from each to the other.  Every
account learns the least account whose money reaches it and the least that its
own money reaches.  Where both are the same account, the two are in one ring.
Payments between accounts that learned different things cannot be part of a ring;
without them the rest starts again, until none are left.  All days go through the
same steps together, and no account's neighbours are ever gathered.

Most accounts of a day only pay or are only paid.  Their payments are dropped
first, again and again, so that the steps above go over the few that are left.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.money import money
from saldo.operators.fx import convert_postings
from saldo.session import stored


def payments(postings: DataFrame, rates: DataFrame) -> DataFrame:
    """Roubles paid from one account to another per day: on_date, payer, payee, rub."""
    paid = postings.where((F.col("credit_amount") > 0) & (F.col("debet_account_rk") != F.col("credit_account_rk")))
    return convert_postings(paid, rates, "validity").groupBy(
        F.col("oper_date").alias("on_date"), F.col("debet_account_rk").alias("payer"), F.col("credit_account_rk").alias("payee")
    ).agg(F.sum("credit_amount_rub").alias("rub"))


def _reached(edges: DataFrame) -> DataFrame:
    """For each account of a day the least account before it (``source``) and after it (``target``), by any number of payments.

    NULL where there is none.  Each step carries what is known one payment further, so there are as many steps
    as the longest way has payments.
    """
    no_account = F.lit(None).cast("long")
    known = stored(edges.select("on_date", F.explode(F.array("payer", "payee")).alias("account")).distinct().select(
        "*", no_account.alias("source"), no_account.alias("target"), F.lit(True).alias("news")), "ring-state")
    while not known.where("news").isEmpty():
        def told(giver: str, taker: str, what: str) -> DataFrame:
            """What the givers of news tell the accounts next to them."""
            news = known.where("news").select("on_date", F.col("account").alias(giver), F.least("account", what).alias("heard"))
            heard = edges.join(news, ["on_date", giver]).select("on_date", F.col(taker).alias("account"), "heard")
            return heard.select("on_date", "account", *[(F.col("heard") if c == what else no_account).alias(f"new_{c}") for c in ("source", "target")])

        heard = told("payer", "payee", "source").unionByName(told("payee", "payer", "target")).groupBy("on_date", "account").agg(
            F.min("new_source").alias("new_source"), F.min("new_target").alias("new_target"))
        both = known.join(heard, ["on_date", "account"], "left")
        source, target = F.least("source", "new_source"), F.least("target", "new_target")
        known = stored(both.select("on_date", "account", source.alias("source"), target.alias("target"),
                                   (~source.eqNullSafe(F.col("source")) | ~target.eqNullSafe(F.col("target"))).alias("news")), "ring-state")
    return known


def _trimmed(edges: DataFrame) -> DataFrame:
    """The payments without most of those whose payer was never paid or whose payee never paid that day.

    Each pass lays open others, and the passes end with one that drops less than a tenth.
    """
    before, left = None, edges.count()
    while before is None or left < 0.9 * before:
        paid, paying = edges.select("on_date", F.col("payee").alias("payer")), edges.select("on_date", F.col("payer").alias("payee"))
        edges = stored(edges.join(paid.distinct(), ["on_date", "payer"], "left_semi").join(
            paying.distinct(), ["on_date", "payee"], "left_semi").select("on_date", "payer", "payee"), "ring-edges")
        before, left = left, edges.count()
    return edges


def ring_members(edges: DataFrame) -> DataFrame:
    """The accounts of all rings: on_date, account and ``ring``, the least account of the ring.

    ``edges`` have the columns on_date, payer and payee, no pair twice a day.
    """
    edges = _trimmed(edges.select("on_date", "payer", "payee"))
    found = []
    while not edges.isEmpty():
        known = _reached(edges)
        found.append(known.where("source = target").select("on_date", "account", F.col("source").alias("ring")))
        # What is left can only be a ring among accounts that learned the same two accounts.
        rest = known.where("source <> target").select("on_date", "account", F.struct("source", "target").alias("same"))
        payer, payee = (rest.withColumnRenamed("account", side) for side in ("payer", "payee"))
        edges = _trimmed(stored(edges.join(payer, ["on_date", "payer"]).join(payee, ["on_date", "payee", "same"]).select("on_date", "payer", "payee"), "ring-edges"))
    none = edges.select("on_date", F.col("payer").alias("account"), F.col("payee").alias("ring"))
    return functools.reduce(DataFrame.unionByName, found, none)


def payment_rings(postings: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per day and account in a ring, with what it received from and sent to others of its ring, in roubles.

    Columns: oper_date, account_rk, ring_rk (the ring's least account),
    ring_accounts, received_rub, sent_rub.  Amounts of 0 or less and payments of an
    account to itself do not count.
    """
    paid = stored(payments(postings, rates), "payments")
    members = stored(ring_members(paid), "ring-members")
    sizes = members.groupBy("on_date", "ring").agg(F.count(F.lit(1)).alias("ring_accounts"))
    payer, payee = (members.withColumnRenamed("account", side) for side in ("payer", "payee"))
    inside = paid.join(payer, ["on_date", "payer"]).join(payee, ["on_date", "payee", "ring"])
    zero = F.lit(0)
    sides = F.array(F.struct(F.col("payee").alias("account"), F.col("rub").alias("received"), (zero * F.col("rub")).alias("sent")),
                    F.struct(F.col("payer").alias("account"), (zero * F.col("rub")).alias("received"), F.col("rub").alias("sent")))
    sums = inside.select("on_date", "ring", F.inline(sides)).groupBy("on_date", "ring", "account").agg(
        F.sum("received").alias("received"), F.sum("sent").alias("sent"))
    return sums.join(sizes, ["on_date", "ring"]).select(
        F.col("on_date").alias("oper_date"), F.col("account").alias("account_rk"), F.col("ring").alias("ring_rk"), "ring_accounts",
        money(F.col("received")).alias("received_rub"), money(F.col("sent")).alias("sent_rub"))
