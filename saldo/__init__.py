"""saldo: bank-ledger analytics on Apache Spark.

Loads delimited ledger extracts into validated staging tables, converts amounts
between currencies, builds daily turnover and running-balance marts over
effective-dated accounts, produces the monthly Form 101 statement of opening
balances, turnover and closing balances per ledger account, and exchanges the
results through CSV and JDBC.  Every operator is a DataFrame transformation
that processes a whole date range in one plan.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
