"""The effective-dated account dimension, kept current from delivered extracts.

A delivered version takes the place of the one with its account and first day,
or is added.  Versions still open when their account's next one begins are then
closed the day before, so no two versions of an account share a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.operators.accounts import END, START
from saldo.operators.common import fail_where, key_text
from saldo.plans.storage import Warehouse
from saldo.session import stored
from saldo.sources import extracts as E

TABLE = "account_dimension"
ATTRIBUTES = [END, "account_number", "char_type", "currency_rk", "currency_code"]
# What orders deliveries, and the records within one.
ARRIVAL = ["received_at", "file_name", "record_no"]


def delivered_versions(files: DataFrame) -> DataFrame:
    """The account versions of every delivery that passes all checks, with their place in order of arrival."""
    rule = E.STAGING_RULES["md_account_d"]
    files = files.where(F.lower("target_table") == rule.target_name)
    checked = stored(E.checked_records(E.records(files), rule), "account-records")
    accepted = E.file_checks(files, checked, rule).where("loadable").select(*E.KEY)
    return checked.join(accepted, E.KEY, "left_semi").select("account_rk", START, *ATTRIBUTES, *ARRIVAL)


def merge_versions(dimension: DataFrame, delivered: DataFrame) -> DataFrame:
    """The dimension after all ``delivered`` versions, with ``file_name``: the delivery that last set a version.

    Identical repeated rows of the dimension count once; two different ones for
    an account and first day fail the job.  Of several delivered ones the last to
    arrive wins in full, NULLs included.  ``dimension`` may have a ``file_name`` of its own.
    Merging the same deliveries again changes nothing.
    """
    kept = dimension if "file_name" in dimension.columns else dimension.withColumn("file_name", F.lit(None).cast("string"))
    kept = kept.select("account_rk", START, *ATTRIBUTES, "file_name").distinct()
    rows = kept.withColumn("given", F.lit(1)).unionByName(delivered.withColumn("given", F.lit(0)), allowMissingColumns=True)
    # One shuffle by account serves the choice of a version and the search for the next one.
    merged = rows.repartition("account_rk").groupBy("account_rk", START).agg(
        F.sum("given").alias("given"),
        F.max_by(F.struct(*ATTRIBUTES, "file_name"), F.struct(F.col("given") == 0, *ARRIVAL)).alias("version"),
    )
    merged = fail_where(merged, F.col("given") > 1, F.concat(F.lit("conflicting account versions for "), key_text("account_rk", START)))
    following = F.lead(START).over(Window.partitionBy("account_rk").orderBy(START))
    closed = merged.select("account_rk", START, "version.*", following.alias("following"))
    open_at_next = F.col("following").isNotNull() & (F.col(END).isNull() | (F.col(END) >= F.col("following")))
    return closed.withColumn(END, F.when(open_at_next, F.date_sub("following", 1)).otherwise(F.col(END))).drop("following")


def update_dimension(wh: Warehouse, accounts: DataFrame, files: DataFrame) -> DataFrame:
    """Merge deliveries into the stored dimension, which starts as ``accounts``; returns what is stored afterwards.

    The merged rows are written aside before they take the place of the stored
    ones, so a job that fails leaves the dimension as it was.
    """
    current = wh.read(TABLE) if wh.exists(TABLE) else accounts
    merged = merge_versions(current, delivered_versions(files)).withColumn("is_open", F.col(END).isNull())
    wh.replace_slices(TABLE, stored(merged, "merged-accounts"), [(True,), (False,)])
    return wh.read(TABLE).drop("is_open")
