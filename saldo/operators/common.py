"""Helpers shared by the operators: in-plan checks, key texts and constant columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fail_where(df: DataFrame, condition: Column, message: Column | str) -> DataFrame:
    """Keep every row, but fail the job when any row meets ``condition``.

    The check is part of the plan, so it runs where the rows are and needs
    no separate pass or collect.
    """
    msg = F.lit(message) if isinstance(message, str) else message
    return df.where(F.when(condition, F.raise_error(msg)).otherwise(F.lit(True)))


def key_text(*cols: str) -> Column:
    """Readable text of key columns for error messages."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(", "))
        parts.append(F.lit(f"{c}="))
        parts.append(F.coalesce(F.col(c).cast("string"), F.lit("NULL")))
    return F.concat(*parts)


def stamp(df: DataFrame, **constants) -> DataFrame:
    """Add constant columns, such as the run date or report period, to every row."""
    return df.select("*", *[F.lit(v).alias(k) for k, v in constants.items()])
