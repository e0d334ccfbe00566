"""Reading the ledger tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LEDGER_TABLES = ("ft_posting_f", "ft_balance_f", "md_account_d", "md_exchange_rate_d",
                 "md_ledger_account_s", "extract_files")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Ledger:
    """The staging tables a mart or report reads."""

    postings: DataFrame
    balances: DataFrame
    accounts: DataFrame
    rates: DataFrame
    ledger: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Ledger":
        return cls(
            postings=read_table(spark, folder, "ft_posting_f"),
            balances=read_table(spark, folder, "ft_balance_f"),
            accounts=read_table(spark, folder, "md_account_d"),
            rates=read_table(spark, folder, "md_exchange_rate_d"),
            ledger=read_table(spark, folder, "md_ledger_account_s"),
        )


def register_views(spark: SparkSession, folder: str, names=LEDGER_TABLES) -> list[str]:
    """Register every ``<name>.parquet`` of ``folder`` as a temporary view under its own name."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)
    return list(names)


def query(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run SQL over registered tables or views, with named parameters (``:name``) bound from ``args``."""
    return spark.sql(text, args=args or {})
